"""Spark session setup for the CLI, and helpers for running independent jobs concurrently."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Session config: approximate maximum rows per task when a load shuffles a stored table.
ROWS_PER_TASK_CONF = "spark.coverline.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = "1000000"

# These settings do not affect results; the library also works with an externally created session.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",  # A single micro-batch exceeds the default.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("coverline").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession) -> int:
    """Return the greater of the shuffle partition count and the default parallelism."""
    return max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def estimate_partitions(df: DataFrame) -> int | None:
    """Return the partition count needed to shuffle ``df``, or None if the session's is enough.

    Triggers a count, which is cheap for a Parquet scan.
    """
    spark = df.sparkSession
    shuffle_partitions = get_shuffle_partitions(spark)
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, _DEFAULT_ROWS_PER_TASK))
    multiplier = math.ceil(df.count() / (shuffle_partitions * rows_per_task))
    return shuffle_partitions * multiplier if multiplier > 1 else None


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Like ``changed_settings``, but apply only the settings that are not already set."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return changed_settings(spark, defaults)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps as concurrent Spark jobs.

    Waits for all steps to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()
