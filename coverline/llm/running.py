"""Helpers for running corpus pipeline steps on a cluster."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coverline.scratch import materialize, new_scratch_path
from coverline.session import changed_settings
from coverline.sources.files import Location

Batches = Iterator[pa.RecordBatch]

_PACKAGE = __name__.partition(".")[0]
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_shipped_app_ids: set[str] = set()


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so Spark can clean up its shuffle files.

    A multi-step job then needs disk space for its largest shuffle rather than all shuffles
    combined, and losing an executor only affects the current step.
    """
    with changed_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize(df)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this library in case executors lack it."""

    def wrapper(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()

    ship_library(df.sparkSession)
    return df.mapInArrow(wrapper, schema)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the session's Python workers."""
    sc = spark.sparkContext
    if sc.applicationId not in _shipped_app_ids:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_modules(archive, files(_PACKAGE), _PACKAGE)
        zip_path = f"{new_scratch_path(spark, _PACKAGE)}.zip"
        Location(spark, zip_path).write(buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def _add_modules(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
