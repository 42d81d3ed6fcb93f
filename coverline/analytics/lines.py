"""Line movement reports built from the odds update log.

The log is the largest input and can be heavily skewed toward one popular event. Each report either
aggregates an event map-side or splits it across tasks; none sorts a whole event in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverline.functions.columns import finite, nan_to_null
from coverline.functions.dates import (
    MICROS_PER_HOUR,
    book_time_to_utc,
    epoch_micros,
    hour_start,
    hours,
    hours_between,
)
from coverline.operators.skew import SkewAwareWindow, salted_join
from coverline.scratch import checkpoint
from coverline.sources.schemas import ODDS_VALUES

SIDE_KEY = ["event_id", "team_type"]
UPDATE_ORDER = ["fetched_at", "update_id"]


def clean_side_updates(updates: DataFrame) -> DataFrame:
    """Keep updates with an event ID and a home or away side, converting NaN odds to null."""
    return updates.filter(
        "event_id IS NOT NULL AND team_type IN ('Home', 'Away')"
    ).withColumns({name: nan_to_null(name) for name in ODDS_VALUES})


def home_spread_quotes(updates: DataFrame) -> DataFrame:
    """Return the home-side updates that have an event ID and a finite spread."""
    return updates.filter(
        F.expr("event_id IS NOT NULL AND team_type = 'Home'")
        & finite("spread_line").isNotNull()
    ).select("event_id", *UPDATE_ORDER, "spread_line")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update row and the number of distinct updates per event and side."""
    valid_updates = updates.filter("event_id IS NOT NULL AND team_type IS NOT NULL")
    distinct_updates = valid_updates.select(
        *SIDE_KEY, *UPDATE_ORDER, *ODDS_VALUES
    ).distinct()
    latest_struct = F.max(F.struct(*UPDATE_ORDER, *ODDS_VALUES)).alias("last")
    latest_updates = distinct_updates.groupBy(*SIDE_KEY).agg(
        latest_struct, F.expr("count(*) AS versions")
    )
    return latest_updates.select(
        *SIDE_KEY,
        "last.update_id",
        "last.fetched_at",
        *(nan_to_null(f"last.{name}").alias(name) for name in ODDS_VALUES),
        "versions",
    )


def build_line_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each side's odds, with a validity interval per version.

    Duplicate updates change no values, so change detection drops them implicitly.
    """
    quotes = clean_side_updates(updates)
    side_window = SkewAwareWindow(quotes, SIDE_KEY, UPDATE_ORDER)
    changes = checkpoint(
        side_window.annotate(
            side_window.thin_copies(quotes),
            previous={f"old_{name}": name for name in ODDS_VALUES},
        )
        .withColumns(
            {name: F.expr(f"coalesce({name}, old_{name})") for name in ODDS_VALUES}
        )
        .filter(
            " OR ".join(f"{name} IS DISTINCT FROM old_{name}" for name in ODDS_VALUES)
        )
        .select(*quotes.columns)
    )
    return side_window.annotate(
        changes,
        following={"valid_to": "fetched_at"},
        earlier_sum={"earlier_versions": F.lit(1)},
    ).selectExpr(
        *SIDE_KEY,
        "earlier_versions + 1 AS version_no",
        "fetched_at AS valid_from",
        "valid_to",
        *ODDS_VALUES,
    )


def get_opening_closing_lines(updates: DataFrame, events: DataFrame) -> DataFrame:
    """Return each side's first and last spread, moneyline and total up to the event start."""
    market_cols = {
        "spread": "spread_line",
        "moneyline": "odds_moneyline",
        "total": "total_points_line",
    }
    pregame_quotes = (
        _join_start_times(clean_side_updates(updates), events)
        .filter("fetched_at <= start_utc")
        .select(
            *SIDE_KEY,
            *UPDATE_ORDER,
            *(finite(name).alias(name) for name in market_cols.values()),
        )
        .distinct()
    )
    open_close_aggs = [
        F.expr(f"{_ordered_agg_sql(agg_func, name)} AS {prefix}_{market}")
        for market, name in market_cols.items()
        for prefix, agg_func in (("open", "min_by"), ("close", "max_by"))
    ]
    return (
        pregame_quotes.groupBy(*SIDE_KEY)
        .agg(F.expr("count(*) AS quotes"), *open_close_aggs)
        .selectExpr(
            *SIDE_KEY,
            "quotes",
            "open_spread",
            "close_spread",
            "close_spread - open_spread AS spread_move",
            "open_moneyline",
            "close_moneyline",
            "open_total",
            "close_total",
        )
    )


def get_odds_as_of(
    updates: DataFrame, events: DataFrame, hours_before: Sequence[int] = (24, 6, 1)
) -> DataFrame:
    """Return each side's odds as of each ``hours_before`` cutoff, for every event.

    Each update is assigned only to the earliest cutoff it precedes. Values are then forward-filled
    across a side's cutoffs, so extra cutoffs neither rescan nor replicate the updates.
    """
    lead_hours = sorted(set(hours_before), reverse=True)
    lead_time = F.expr("start_utc - fetched_at")
    first_cutoff = F.coalesce(
        *(F.when(lead_time >= hours(lead), lead) for lead in lead_hours)
    )
    latest_per_cutoff = (
        _join_start_times(clean_side_updates(updates), events)
        .filter(lead_time >= hours(lead_hours[-1]))
        .groupBy(*SIDE_KEY, first_cutoff.alias("hours_before"))
        .agg(
            F.expr("max(fetched_at) AS last_fetched_at"),
            *(
                F.expr(f"{_ordered_agg_sql('max_by', name)} AS {name}")
                for name in ODDS_VALUES
            ),
        )
    )
    cutoffs = (
        events.withColumn("team_type", F.explode(F.lit(["Home", "Away"])))
        .withColumn("hours_before", F.explode(F.lit(lead_hours)))
        .withColumn(
            "cutoff", book_time_to_utc("start_date") - hours(F.col("hours_before"))
        )
        .select(*SIDE_KEY, "hours_before", "cutoff")
    )
    fill_window = Window.partitionBy(*SIDE_KEY).orderBy("cutoff")
    return cutoffs.join(
        latest_per_cutoff, [*SIDE_KEY, "hours_before"], "left"
    ).withColumns(
        {
            c: F.last(c, ignorenulls=True).over(fill_window)
            for c in ("last_fetched_at", *ODDS_VALUES)
        }
    )


def find_quote_gaps(updates: DataFrame, min_hours: float = 6) -> DataFrame:
    """Find gaps longer than ``min_hours`` between consecutive polls of an event.

    Such a gap cannot fit inside a ``min_hours`` time bucket, so only each bucket's first and last
    polls matter. The window processes one row per bucket regardless of polling frequency.
    """
    time_bucket = F.floor(epoch_micros("fetched_at") / (min_hours * MICROS_PER_HOUR))
    event_window = Window.partitionBy("event_id").orderBy("gap_end")
    return (
        updates.filter("event_id IS NOT NULL")
        .groupBy("event_id", time_bucket)
        .agg(
            F.expr("min(fetched_at) AS gap_end"), F.expr("max(fetched_at) AS last_poll")
        )
        .select(
            "event_id",
            F.lag("last_poll").over(event_window).alias("gap_start"),
            "gap_end",
        )
        .withColumn("gap_hours", hours_between("gap_start", "gap_end"))
        .filter(F.col("gap_hours") > min_hours)
    )


def build_hourly_bars(quotes: DataFrame) -> DataFrame:
    """Build hourly OHLC bars per event from deduplicated ``home_spread_quotes`` output."""
    return quotes.groupBy("event_id", hour_start("fetched_at").alias("hour_start")).agg(
        F.expr("count(*) AS quotes"),
        F.expr(f"{_ordered_agg_sql('min_by', 'spread_line')} AS open_line"),
        F.expr("max(spread_line) AS high_line"),
        F.expr("min(spread_line) AS low_line"),
        F.expr(f"{_ordered_agg_sql('max_by', 'spread_line')} AS close_line"),
    )


def _join_start_times(quotes: DataFrame, events: DataFrame) -> DataFrame:
    start_times = events.select(
        "event_id", book_time_to_utc("start_date").alias("start_utc")
    )
    return salted_join(quotes, start_times, ["event_id"], spread_by="update_id")


def _ordered_agg_sql(agg_func: str, col_name: str) -> str:
    """Build SQL for a group's first (``min_by``) or last (``max_by``) non-null value."""
    return f"{agg_func}({col_name}, if({col_name} IS NULL, NULL, struct(fetched_at, update_id)))"
