"""Versioned Parquet tables with atomic upserts and overwrites.

A table is range-partitioned into files by key. An upsert is copy-on-write: it merges its batch with
only the affected files and writes the result to a new directory. It then commits the next version
by atomically renaming a manifest into place. Only one concurrent writer can succeed; the others
retry the merge. As a result, no write is lost, a failed job leaves the table unchanged, and active
readers keep a consistent snapshot. Files are never overwritten or deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverline.functions.columns import count_leading_matches
from coverline.operators import merge
from coverline.operators.spec import TableSpec
from coverline.scratch import staged
from coverline.session import estimate_partitions
from coverline.sources.files import Location

ROWS_PER_FILE = 2_000_000
_MAX_WRITE_ATTEMPTS = 10
_MANIFEST_FILE = "files.json"


class WriteConflictError(RuntimeError):
    """Every commit attempt conflicted with a concurrent writer. No rows were committed."""


class ReplayableRows(NamedTuple):
    """A deterministic DataFrame that is cheap to recompute, so an upsert can skip staging it."""

    rows: DataFrame


class _DataFile(NamedTuple):
    """A manifest entry: the min and max of the first key column, and the table-relative path."""

    low: Any
    high: Any
    path: str


class _TableVersion(NamedTuple):
    number: int
    files: list[_DataFile]


class Warehouse:
    """Tables under one root directory. Requires a file system with atomic directory renames.

    Until its first commit, a table is read from ``<initial>/<table>.parquet``. This is used to
    migrate existing tables and to read landed inputs. ``initial`` defaults to the root.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: str | None = None,
        file_rows: int = ROWS_PER_FILE,
    ) -> None:
        self.spark = spark
        self._root = root.rstrip("/")
        self._initial = (initial or root).rstrip("/")
        self._file_rows = file_rows

    def path(self, name: str) -> str:
        """Return the table's directory."""
        return f"{self._root}/{name}"

    def plain_path(self, spec: TableSpec) -> str:
        """Return the unversioned Parquet path that is read until the table's first commit."""
        return f"{self._initial}/{spec.name}.parquet"

    def has_written(self, spec: TableSpec) -> bool:
        """Return whether the table has a committed version."""
        return self._has_version(spec.name, 1)

    def exists(self, spec: TableSpec) -> bool:
        """Return whether the table has a committed version or initial data."""
        return self.has_written(spec) or self._at(self.plain_path(spec)).exists()

    def read(self, spec: TableSpec, missing_ok: bool = False) -> DataFrame:
        """Read the table's current snapshot. Later writes are not visible in the result."""
        version = self._latest(spec.name)
        if version.number or (
            missing_ok and not self._at(self.plain_path(spec)).exists()
        ):
            return self._scan(spec, version.files).selectExpr(*spec.columns)
        return self.spark.read.schema(spec.ddl).parquet(self.plain_path(spec))

    def lookup(self, spec: TableSpec, keys_df: DataFrame) -> DataFrame:
        """Return the merged state of rows matching ``keys_df``, which holds leading key columns.

        Files whose key range cannot contain a match are pruned.
        """
        version = self._latest(spec.name)
        if version.number:
            state_df = self._scan(
                spec, _find_affected_files(keys_df, spec, version.files)
            )
        else:
            state_df = self._initial_state(spec)
        return state_df.join(keys_df.distinct(), keys_df.columns, "left_semi")

    def upsert(self, spec: TableSpec, source: DataFrame | ReplayableRows) -> None:
        """Merge rows into a table in ``seq`` order. Keys must not be null.

        On equal ``seq``, the last write wins, so a replay after a correction, such as a new slug
        fix, replaces the earlier output for the same input. Rows without a ``seq`` replace the
        stored rows and inherit their ``seq``, so that newer input still applies.
        """
        is_replayable = isinstance(source, ReplayableRows)
        source, staging_context = (
            (source.rows, nullcontext) if is_replayable else (source, staged)
        )
        merge_fn = merge.fold if merge.SEQ in source.columns else merge.settle
        for _ in range(_MAX_WRITE_ATTEMPTS):
            version = self._latest(spec.name)
            batch_df = merge.to_batch_state(source, spec, version.number + 1)
            if version.number:
                with staging_context(batch_df) as batch_df:
                    affected_files = _find_affected_files(batch_df, spec, version.files)
                    if not affected_files and (version.files or batch_df.isEmpty()):
                        return
                    retained_files = sorted(set(version.files) - set(affected_files))
                    stored_df = self._scan(spec, affected_files)
                    merged_df = merge_fn(stored_df.unionByName(batch_df), spec)
                    new_files = self._write(
                        spec, merged_df, estimate_partitions(stored_df), retained_files
                    )
            else:
                stored_df = self._initial_state(spec)
                skip_merge = (
                    self._uncontested(spec, stored_df, batch_df)
                    if is_replayable
                    else F.lit(False)
                )
                merged_df = merge_fn(
                    stored_df.filter(~skip_merge).unionByName(batch_df), spec
                )
                full_df = merged_df.unionByName(stored_df.filter(skip_merge))
                retained_files = []
                new_files = self._write(spec, full_df, estimate_partitions(stored_df))
            if self._claim(spec.name, version.number + 1, retained_files + new_files):
                return
        raise WriteConflictError(self.path(spec.name))

    def compact(self, spec: TableSpec) -> None:
        """Rewrite a table as evenly sized files in a single directory."""
        version = self._latest(spec.name)
        if len(version.files) > 1:
            stored_df = self._scan(spec, version.files)
            new_files = self._write(spec, stored_df, estimate_partitions(stored_df))
            if not self._claim(spec.name, version.number + 1, new_files):
                raise WriteConflictError(self.path(spec.name))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Commit ``df`` as a full replacement of the table and return it read back from storage."""
        data_dir = uuid.uuid4().hex
        df.write.parquet(f"{self.path(name)}/{data_dir}")
        for _ in range(_MAX_WRITE_ATTEMPTS):
            if self._claim(
                name, self._latest(name).number + 1, [_DataFile(None, None, data_dir)]
            ):
                return self.spark.read.schema(df.schema).parquet(
                    f"{self.path(name)}/{data_dir}"
                )
        raise WriteConflictError(self.path(name))

    def published(self, name: str) -> DataFrame:
        """Read the latest version of a table written by ``publish``."""
        if not (paths := self._paths(name, self._latest(name).files)):
            raise FileNotFoundError(f"{self.path(name)} holds no published table.")
        return self.spark.read.parquet(*paths)

    def stored_schema(self, spec: TableSpec) -> StructType:
        """Return the schema inferred from the table's files, excluding merge metadata columns."""
        version = self._latest(spec.name)
        paths = (
            self._paths(spec.name, version.files)
            if version.number
            else [self.plain_path(spec)]
        )
        stored_df = self.spark.read.parquet(*paths) if paths else self._scan(spec, [])
        metadata_columns = set(StructType.fromDDL(merge.state_ddl(spec)).names) - set(
            spec.columns
        )
        return stored_df.drop(*metadata_columns).schema

    def superseded(self) -> Iterator[str]:
        """Yield the paths referenced only by older versions, for a retention job to remove."""
        for name in self._at(self._root).children():
            latest = self._latest(name)
            previous_files = {
                file for n in range(1, latest.number) for file in self._files(name, n)
            }
            stale_paths = self._paths(name, previous_files - set(latest.files))
            yield from sorted(path for path in stale_paths if self._at(path).exists())

    def _write(
        self,
        spec: TableSpec,
        state_df: DataFrame,
        num_partitions: int | None,
        retained_files: Sequence[_DataFile] = (),
    ) -> list[_DataFile]:
        """Write state to new files sorted by key. No new file's key range spans a retained file."""
        data_dir = uuid.uuid4().hex
        leading_key = F.col(spec.key[0])
        output_path = f"{self.path(spec.name)}/{data_dir}"
        min_keys = _key_bounds_array(spec, [file.low for file in retained_files])
        repartition_args = (num_partitions, *spec.key) if num_partitions else spec.key
        (
            state_df.repartitionByRange(*repartition_args)
            .withColumn(
                "stretch",
                count_leading_matches(
                    min_keys, len(retained_files), lambda low: low < leading_key
                ),
            )
            .sortWithinPartitions("stretch", *spec.key)
            .write.option("maxRecordsPerFile", self._file_rows)
            .parquet(output_path, partitionBy="stretch")
        )
        file_stats_df = (
            self.spark.read.schema(f"{spec.ddl}, stretch int")
            .parquet(output_path)
            .groupBy("stretch", "_metadata.file_name")
            .agg(F.min(leading_key), F.max(leading_key))
        )
        return [
            _DataFile(
                *json.loads(json.dumps(bounds, default=str)),
                f"{data_dir}/stretch={partition}/{file_name}",
            )
            for partition, file_name, *bounds in file_stats_df.collect()
        ]

    def _claim(self, name: str, version_number: int, files: list[_DataFile]) -> bool:
        """Try to commit ``files`` as the given version. Return False on a write conflict."""
        staging_dir = f"{self.path(name)}/_drafts/{uuid.uuid4().hex}"
        self._at(f"{staging_dir}/{_MANIFEST_FILE}").write(
            json.dumps(sorted(files)).encode()
        )
        self._at(staging_dir).rename(self._at(self._version_path(name, version_number)))
        return self._files(name, version_number) == sorted(files)

    def _latest(self, name: str) -> _TableVersion:
        """Find the latest version by exponential search, as consecutive numbers need no listing."""
        upper_bound = 1
        while self._has_version(name, upper_bound):
            upper_bound *= 2
        version_number = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._has_version(name, n + 1),
        )
        return _TableVersion(
            version_number, self._files(name, version_number) if version_number else []
        )

    def _has_version(self, name: str, version_number: int) -> bool:
        return self._at(self._version_path(name, version_number)).exists()

    def _files(self, name: str, version_number: int) -> list[_DataFile]:
        manifest = self._at(
            f"{self._version_path(name, version_number)}/{_MANIFEST_FILE}"
        ).read()
        return [_DataFile(*entry) for entry in json.loads(manifest)]

    def _version_path(self, name: str, version_number: int) -> str:
        return f"{self.path(name)}/_versions/{version_number:08d}"

    def _paths(
        self, name: str, files: Sequence[_DataFile] | set[_DataFile]
    ) -> list[str]:
        return [f"{self.path(name)}/{file.path}" for file in files]

    def _scan(self, spec: TableSpec, files: Sequence[_DataFile]) -> DataFrame:
        if not files:
            return merge.empty_state(self.spark, spec)
        return self.spark.read.schema(merge.state_ddl(spec)).parquet(
            *self._paths(spec.name, files)
        )

    def _initial_state(self, spec: TableSpec) -> DataFrame:
        if not self._at(self.plain_path(spec)).exists():
            return merge.empty_state(self.spark, spec)
        stored_df = self.spark.read.schema(spec.ddl).parquet(self.plain_path(spec))
        return merge.to_baseline_state(stored_df, spec)

    def _uncontested(
        self, spec: TableSpec, stored_df: DataFrame, batch_df: DataFrame
    ) -> Column:
        """Build a predicate for initial rows outside the batch's key range, which need no merge.

        The predicate is always false if the table may contain duplicate keys.
        """
        if not self._at(self.plain_path(spec)).exists():
            return F.lit(False)
        if stored_df.groupBy(F.xxhash64(*spec.key)).count().filter("count > 1").count():
            return F.lit(False)
        leading_key = F.col(spec.key[0])
        key_type = spec.types[spec.key[0]]
        bounds = batch_df.select(
            F.min(leading_key).cast("string"), F.max(leading_key).cast("string")
        ).first()
        if bounds[0] is None:
            return F.lit(True)
        return leading_key.isNotNull() & ~leading_key.between(
            *(F.lit(bound).cast(key_type) for bound in bounds)
        )

    def _at(self, path: str) -> Location:
        return Location(self.spark, path)


def _find_affected_files(
    df: DataFrame, spec: TableSpec, files: list[_DataFile]
) -> list[_DataFile]:
    """Return files whose range covers a leading key in ``df``. Keys in gaps use an adjacent file."""
    if not files:
        return []
    leading_key = F.col(spec.key[0])
    min_keys, max_keys, _ = zip(*files, strict=True)
    start_index = count_leading_matches(
        _key_bounds_array(spec, max_keys), len(files), lambda high: high < leading_key
    )
    end_index = count_leading_matches(
        _key_bounds_array(spec, min_keys), len(files), lambda low: low <= leading_key
    )
    keys_df = df.select(leading_key).distinct()
    # Safe to collect: there are at most two distinct index ranges per file.
    index_ranges = (
        keys_df.select(start_index, F.greatest(end_index, F.lit(1)))
        .distinct()
        .collect()
    )
    return sorted(
        {
            file
            for start, end in index_ranges
            for file in files[min(start, end - 1) : end]
        }
    )


def _key_bounds_array(spec: TableSpec, values: Sequence) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{spec.types[spec.key[0]]}>")
