"""Streaming sources for landed Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession

from coverline.operators.spec import TableSpec
from coverline.scratch import new_scratch_path
from coverline.sources.warehouse import Warehouse


def read_folder_stream(
    spark: SparkSession,
    source_path: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(spec.ddl).options(**options).parquet(source_path)


def replay_as_stream(
    warehouse: Warehouse, spec: TableSpec, num_batches: int = 3
) -> DataFrame:
    """Replay an existing table unchanged as a stream of about ``num_batches`` micro-batches.

    A file is never split across batches, so a table with too few files is first copied into more.
    """
    spark, df = warehouse.spark, warehouse.read(spec)
    source_path = warehouse.plain_path(spec)
    files = df.inputFiles()
    if warehouse.has_written(spec) or len(files) < max(num_batches, 2):
        source_path = new_scratch_path(spark, spec.name)
        rows_per_file = math.ceil(df.count() / num_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(source_path)
        files = spark.read.schema(spec.ddl).parquet(source_path).inputFiles()
    return read_folder_stream(
        spark, source_path, spec, math.ceil(len(files) / num_batches)
    )
