"""Single-pass approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from coverline.functions.dates import month_label

_QUANTILE_ACCURACY = 10_000  # Rank error is at most 0.01 percent.
_LG_NOMINAL_ENTRIES = 14  # Distinct counts have a standard error of 0.8 percent.
_MAX_TRACKED_EVENTS = 4_000  # Count error is less than 0.1 percent of a month's rows.


def estimate_line_error_quantiles(
    graded_sides: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of the home team's cover margin, per season and overall (``ALL``)."""
    estimates = F.percentile_approx(
        "cover_margin", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        graded_sides.filter("team_type = 'Home'")
        .rollup("season")
        .agg(F.expr("count(*) AS games"), estimates.alias("estimate"))
        .withColumn("pct", F.lit(list(percentiles)))
        .selectExpr("season", "games", "inline(arrays_zip(pct, estimate))")
        .selectExpr("coalesce(season, 'ALL') AS season", "pct", "games", "estimate")
    )


def estimate_distinct_quoted_events(updates: DataFrame) -> DataFrame:
    """Estimate the distinct count of quoted events per month. ``ALL`` merges the monthly sketches.

    A theta sketch keeps the smallest hashes, so row order and duplicates do not affect the estimate.
    """
    merged_sketch = F.theta_union_agg("events", _LG_NOMINAL_ENTRIES)
    return (
        _group_by_month(updates)
        .agg(
            F.expr("count(*) AS deliveries"),
            F.theta_sketch_agg("event_id", _LG_NOMINAL_ENTRIES).alias("events"),
        )
        .withColumn("fetch_month", month_label("month"))
        .rollup("fetch_month")
        .agg(
            F.expr("sum(deliveries) AS deliveries"),
            F.theta_sketch_estimate(merged_sketch).alias("events_estimate"),
        )
        .fillna("ALL")
    )


def find_most_quoted_events(updates: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all events with at least ``min_share`` of a month's updates, and none below half that share."""
    threshold = 0.75 * min_share
    top_k = int(2 / threshold)
    max_items_tracked = max(_MAX_TRACKED_EVENTS, 10 * top_k)
    return (
        _group_by_month(updates)
        .agg(
            F.expr("count(*) AS month_rows"),
            F.expr(f"approx_top_k(event_id, {top_k}, {max_items_tracked}) AS top"),
        )
        .select(
            month_label("month").alias("fetch_month"), "month_rows", F.inline("top")
        )
        .filter(F.col("count") >= threshold * F.col("month_rows"))
        .selectExpr(
            "fetch_month", "item AS event_id", "month_rows", "count AS rows_estimate"
        )
    )


def _group_by_month(updates: DataFrame) -> GroupedData:
    month = F.trunc("fetched_at", "month").alias("month")
    return updates.filter("event_id IS NOT NULL").groupBy(month)
