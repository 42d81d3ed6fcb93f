"""Streaming health metrics for the league feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverline.feeds.league import parse_responses
from coverline.operators.spec import TableSpec
from coverline.sources.bodies import deduplicate_responses
from coverline.sources.warehouse import Warehouse
from coverline.streaming.runner import for_each_batch, start

FEED_HEALTH = TableSpec(
    "feed_health",
    {
        "feed": "string",
        "fetch_date": "date",
        **dict.fromkeys(("deliveries", "payloads", "unusable"), "bigint"),
        "last_good_at": "timestamp_ntz",
    },
    key=("feed", "fetch_date"),
)


def compute_feed_health(payloads: DataFrame) -> DataFrame:
    """Count total, distinct and unusable responses per feed and day, in batch or streaming mode."""
    validated_df = parse_responses(payloads).selectExpr(
        "payload_id", "feed", "fetched_at", "reason IS NULL AS usable"
    )
    deliveries_df = payloads.selectExpr("feed", "fetched_at", "true AS delivered")
    return (
        deduplicate_responses(validated_df)
        .unionByName(deliveries_df, allowMissingColumns=True)
        .groupBy("feed", F.expr("to_date(fetched_at) AS fetch_date"))
        .agg(
            F.expr("count(delivered) AS deliveries"),
            F.expr("count(payload_id) AS payloads"),
            F.expr("count_if(NOT usable) AS unusable"),
            F.expr("max(fetched_at) FILTER (WHERE usable) AS last_good_at"),
        )
    )


def stream_feed_health(
    payloads: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update the feed health table. Each micro-batch upserts only the days that changed."""
    writer = for_each_batch(
        compute_feed_health(payloads),
        lambda batch_df: warehouse.upsert(FEED_HEALTH, batch_df),
    )
    return start(writer, warehouse, FEED_HEALTH.name, every)
