"""Helpers for starting checkpointed streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coverline.session import use_default_settings
from coverline.sources.warehouse import Warehouse

# Late rows are never dropped, so no watermark evicts state. Use RocksDB to keep state on disk.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    checkpoint_name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, checkpointed in the warehouse under ``checkpoint_name``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes all
    available input and stops. State store settings already set on the session take precedence.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = warehouse.path(f"_streams/{checkpoint_name}")
    with use_default_settings(warehouse.spark, _STATE_STORE_SETTINGS):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )


def for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Pass each micro-batch's new or updated rows to ``process_batch``, which must be idempotent."""
    return stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
