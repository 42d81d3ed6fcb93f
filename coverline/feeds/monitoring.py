"""Daily volume metrics for the feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.feeds import league, sportsbook


def compute_daily_volume(payloads: DataFrame) -> DataFrame:
    """Count payloads, body characters and listed items per feed and day, for any mix of feeds."""
    is_sportsbook = F.col("feed") == sportsbook.FEED
    snapshots = sportsbook.parse_snapshots(payloads.filter(is_sportsbook))
    responses = league.parse_responses(payloads.filter(~is_sportsbook))
    return (
        snapshots.unionByName(responses, allowMissingColumns=True)
        .groupBy("feed", F.expr("to_date(fetched_at) AS fetch_date"))
        .agg(
            F.expr("count(*) AS payloads"),
            F.expr("sum(body_chars) AS body_chars"),
            F.expr("sum(listed_items) AS listed_items"),
        )
    )
