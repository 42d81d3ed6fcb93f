"""Raw response storage: an archive partitioned by feed and date, and one file per response."""

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverline.scratch import materialize
from coverline.session import (
    use_default_settings,
    get_shuffle_partitions,
    get_task_count,
)
from coverline.sources.files import Location
from coverline.sources.schemas import STATS_PAYLOADS

_ARCHIVE_SCHEMA = f"{STATS_PAYLOADS.ddl}, fetch_date date"
_PARTITION_COLUMNS = ["feed", "fetch_date"]
_DEDUP_KEY = [*_PARTITION_COLUMNS, "payload_id"]
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# The defaults would truncate timestamps to milliseconds and reject large backfill bodies.
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "maxStringLen": 2**31 - 1,
}

_FILE_NAME_PATTERN = (
    r"^(\d{8}T\d{6}\.\d{6})_(-?\d+)_([\d-]*)_([\d-]*)_(sportsbook|league-.*)\.json"
)
# Spark's readers skip zero-byte files, so an empty response gets a marker file with this suffix.
_EMPTY_SUFFIX = ".empty"
_SAVED_FILE_PATTERN = re.compile(
    f"{_FILE_NAME_PATTERN}({re.escape(_EMPTY_SUFFIX)})?", re.ASCII
)
_FILE_METADATA_COLUMNS = [
    "_metadata.file_path",
    "_metadata.file_name",
    "_metadata.file_modification_time",
]
_BATCH_BYTES = 4 * 2**20


def archive_payloads(payloads: DataFrame, archive_dir: str) -> None:
    """Append new payloads to the archive as JSON Lines, partitioned by feed and fetch_date.

    Only the incoming date range is scanned for deduplication. Range partitioning writes few files
    per day while still splitting a day that is too large for one task.
    """
    spark = payloads.sparkSession
    incoming = _add_missing_columns(payloads).withColumn(
        "fetch_date", F.to_date("fetched_at")
    )
    if Location(spark, archive_dir).exists():
        first_day, last_day = incoming.agg(
            F.min("fetch_date"), F.max("fetch_date")
        ).first()
        existing = read_archive(spark, archive_dir).filter(
            F.col("fetch_date").between(first_day, last_day)
        )
        incoming = incoming.join(existing, _DEDUP_KEY, "left_anti")
    (
        incoming.repartitionByRange(get_shuffle_partitions(spark), *_DEDUP_KEY)
        .dropDuplicates(_DEDUP_KEY)
        .write.partitionBy(*_PARTITION_COLUMNS)
        .options(**_JSON_OPTIONS)
        .json(archive_dir, mode="append")
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read archived payloads for ingestion. Filters on feed and fetch_date prune partitions."""
    reader = spark.read.schema(_ARCHIVE_SCHEMA).options(**_JSON_OPTIONS)
    with _limit_listing_parallelism(spark):
        return reader.json(archive_dir, mode="FAILFAST")


def write_response_files(payloads: DataFrame, landing_dir: str) -> None:
    """Deduplicate responses and write each non-null body verbatim to its own file.

    A null ``feed`` denotes the sportsbook. All response metadata is encoded in the file name:
    ``<day>/<fetch time>_<id>_<first day>_<last day>_<sportsbook or league-feed>.json``. Each file
    write is atomic and idempotent. ``landing_dir`` can be any path or URI that the executors can
    access with PyArrow.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(landing_dir)
        created_dirs = set()
        for batch in batches:
            for payload_id, feed, fetched_at, date_from, date_to, body in zip(
                *batch.to_pydict().values()
            ):
                escaped_feed = (
                    quote(feed or "", safe="").replace("~", "%7E").replace("%", "~")
                )
                source = "sportsbook" if feed is None else f"league-{escaped_feed}"
                name = f"{fetched_at:%Y%m%dT%H%M%S.%f}_{payload_id}_{date_from or ''}_{date_to or ''}_{source}.json"
                date_dir = f"{root}/{fetched_at.date()}"
                if date_dir not in created_dirs:
                    fs.create_dir(date_dir)
                    created_dirs.add(date_dir)
                contents = (
                    {name: body} if body else {name: "", name + _EMPTY_SUFFIX: "\n"}
                )
                for file_name, content in contents.items():
                    temp_path = f"{date_dir}/.{uuid4().hex}"
                    with fs.open_output_stream(temp_path) as stream:
                        stream.write(content.encode())
                    fs.move(temp_path, f"{date_dir}/{file_name}")
            yield batch.select(["payload_id"])

    fs, root = FileSystem.from_uri(landing_dir)
    fs.create_dir(root)
    responses = _add_missing_columns(payloads).filter("body IS NOT NULL")
    deduplicated = responses.dropDuplicates(["feed", "payload_id"])
    deduplicated.mapInArrow(write_partition, "payload_id bigint").write.save(
        format="noop", mode="append"
    )


def read_response_files(
    spark: SparkSession, landing_dir: str, feed: str | None = None
) -> DataFrame:
    """Read payloads from files that each contain one raw response.

    Metadata is parsed from file names produced by ``write_response_files``. Any other file is
    assigned to the league ``feed``, or to the sportsbook if none is given. Its modification time
    is used as the fetch time and hashed with its path to derive the ID. Sportsbook responses have
    a null ``feed``.

    A directory in the ``write_response_files`` layout is listed and read on the executors, and the
    driver lists only the date directories. Other layouts fall back to Spark's reader, which
    supports compression and all Hadoop file systems but holds the file listing on the driver.
    """
    if (paths := _list_saved_files(spark, landing_dir)) is not None:
        return _files_to_payloads(
            _read_file_contents(paths, Location(spark, landing_dir).uri()), feed
        )
    with _limit_listing_parallelism(spark):
        files = spark.read.text(landing_dir, wholetext=True, recursiveFileLookup=True)
    return _files_to_payloads(files.select("value", *_FILE_METADATA_COLUMNS), feed)


def read_response_stream(
    spark: SparkSession,
    landing_dir: str,
    feed: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming version of ``read_response_files``. Files are picked up regardless of age."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = spark.readStream.options(maxFileAge="36500d", **rate_limit)
    files = reader.text(landing_dir, wholetext=True, recursiveFileLookup=True)
    return _files_to_payloads(files.select("value", *_FILE_METADATA_COLUMNS), feed)


def _list_saved_files(spark: SparkSession, landing_dir: str) -> DataFrame | None:
    """List each response's ``file_path`` and ``file_name``, or return None for other layouts."""

    def list_visible_entries(fs: FileSystem, path: str) -> list[FileInfo]:
        entries = fs.get_file_info(FileSelector(path))
        return [entry for entry in entries if not entry.base_name.startswith(".")]

    def is_response_file(file: FileInfo) -> bool:
        name_match = file.is_file and _SAVED_FILE_PATTERN.fullmatch(file.base_name)
        return bool(name_match) and -(2**63) <= int(name_match[2]) < 2**63

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(uri)
        for date_dir in (
            path for batch in batches for path in batch["day"].to_pylist()
        ):
            if files := [
                entry for entry in list_visible_entries(fs, date_dir) if entry.size != 0
            ]:
                columns = zip(
                    *(
                        (file.path, file.base_name, is_response_file(file))
                        for file in files
                    )
                )
                yield pa.record_batch(
                    list(columns), names=["file_path", "file_name", "saved"]
                )

    uri = Location(spark, landing_dir).uri()
    try:
        date_dirs = list_visible_entries(*FileSystem.from_uri(uri))
    except (pa.ArrowException, OSError):
        return None
    if not date_dirs or any(entry.type != FileType.Directory for entry in date_dirs):
        return None
    listing = materialize(
        spark.createDataFrame(pa.table({"day": [entry.path for entry in date_dirs]}))
        .repartition(min(len(date_dirs), get_task_count(spark)))
        .mapInArrow(list_files, "file_path string, file_name string, saved boolean")
    )
    return listing.drop("saved") if listing.filter("NOT saved").isEmpty() else None


def _read_file_contents(paths: DataFrame, uri: str) -> DataFrame:
    """Add each file's content as ``value``, in batches of a few megabytes to limit task memory."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(uri)
        for batch in batches:
            bodies, buffered_bytes = [], 0
            for end, path in enumerate(batch["file_path"].to_pylist(), 1):
                with fs.open_input_file(path) as file:
                    bodies.append(file.read())
                buffered_bytes += len(bodies[-1])
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    yield batch[end - len(bodies) : end].append_column(
                        "value", pa.array(bodies)
                    )
                    bodies, buffered_bytes = [], 0

    return (
        paths.repartitionByRange(get_task_count(paths.sparkSession), "file_path")
        .mapInArrow(read_partition, "file_path string, file_name string, value binary")
        .withColumn("value", F.col("value").cast("string"))
        .withColumn("file_modification_time", F.lit(None).cast("timestamp"))
    )


def _files_to_payloads(files: DataFrame, feed: str | None) -> DataFrame:
    file_name = F.col("file_name")
    mtime_col = "file_modification_time"

    def extract_group(index: int) -> Column:
        return F.nullif(
            F.regexp_extract(file_name, _FILE_NAME_PATTERN, index), F.lit("")
        )

    parsed_time = F.to_timestamp_ntz(
        extract_group(1), F.lit("yyyyMMdd'T'HHmmss.SSSSSS")
    )
    mtime_sql = f"timestampadd(MICROSECOND, unix_micros({mtime_col}), TIMESTAMP_NTZ '1970-01-01')"
    league_feed = F.url_decode(
        F.translate(F.regexp_replace(extract_group(5), "^league-", ""), "~", "%")
    )
    source = F.when(extract_group(5).isNull(), feed).when(
        extract_group(5) != "sportsbook", league_feed
    )
    return files.select(
        F.coalesce(
            extract_group(2).try_cast("bigint"), F.xxhash64("file_path", mtime_col)
        ),
        source,
        F.coalesce(parsed_time, F.expr(mtime_sql)),
        extract_group(3).try_cast("date"),
        extract_group(4).try_cast("date"),
        F.when(file_name.endswith(_EMPTY_SUFFIX), "").otherwise(F.col("value")),
    ).toDF(*STATS_PAYLOADS.columns)


def _add_missing_columns(payloads: DataFrame) -> DataFrame:
    return payloads.selectExpr(
        *(
            name if name in payloads.columns else f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in STATS_PAYLOADS.types.items()
        )
    )


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Cap file listing parallelism. By default, Spark launches one task per date directory."""
    return use_default_settings(
        spark, {_LISTING_PARALLELISM_CONF: str(spark.sparkContext.defaultParallelism)}
    )
