"""Streaming hourly OHLC bars and line movement alerts for each event's home spread."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverline.analytics.lines import (
    UPDATE_ORDER,
    home_spread_quotes,
    build_hourly_bars,
)
from coverline.functions.dates import hour_start
from coverline.operators.merge import SEQ, build_seq
from coverline.operators.skew import SkewAwareWindow
from coverline.operators.spec import TableSpec
from coverline.scratch import cached, materialize
from coverline.session import run_concurrently
from coverline.sources.warehouse import Warehouse
from coverline.streaming.runner import for_each_batch, start

HOURLY_BARS = TableSpec(
    "hourly_line_bars",
    {
        "event_id": "bigint",
        "hour_start": "timestamp_ntz",
        "quotes": "bigint",
        **dict.fromkeys(("open_line", "high_line", "low_line", "close_line"), "double"),
    },
    key=("hour_start", "event_id"),
)

_QUOTE_TYPES = {
    "update_id": "bigint",
    "event_id": "bigint",
    "fetched_at": "timestamp_ntz",
}
_DATED_QUOTE_TYPES = _QUOTE_TYPES | {"day": "date", "spread_line": "double"}
_EVENT_DAY_KEY = ["event_id", "day"]

# Quote history used to compute the bars, sorted by hour.
_HOURLY_QUOTES = TableSpec(
    "hourly_line_quotes",
    _QUOTE_TYPES | {"hour_start": "timestamp_ntz", "spread_line": "double"},
    key=("hour_start", "event_id", "update_id"),
)

# Quote history used to compute the alerts, sorted by day, and each event's daily closing quote.
_QUOTES = TableSpec(
    "home_spread_quotes", _DATED_QUOTE_TYPES, key=("day", "event_id", "update_id")
)
_CLOSING_QUOTES = TableSpec(
    "home_spread_closes", _DATED_QUOTE_TYPES, key=("event_id", "day")
)

# Withdrawn alerts are soft-deleted, so consumers that acted on one can see the retraction.
ALERTS = TableSpec(
    "line_move_alerts",
    _QUOTE_TYPES | {"old_line": "double", "new_line": "double", "withdrawn": "boolean"},
    key=("event_id", "update_id"),
)


def stream_hourly_bars(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update the hourly bars. Each micro-batch reads and writes only the affected hours."""
    quotes_df = home_spread_quotes(updates)
    writer = for_each_batch(
        quotes_df, lambda batch_df: _update_bars(batch_df, warehouse)
    )
    return start(writer, warehouse, HOURLY_BARS.name, every)


def stream_move_alerts(
    updates: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    points: float = 2,
) -> StreamingQuery:
    """Emit an alert for each quote that differs from the previous one by at least ``points``.

    Late quotes are inserted in event-time order, so they can add, update or withdraw alerts.
    """
    quotes_df = home_spread_quotes(updates)
    writer = for_each_batch(
        quotes_df, lambda batch_df: _update_alerts(batch_df, warehouse, points)
    )
    return start(writer, warehouse, ALERTS.name, every)


def read_active_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the alerts that have not been withdrawn by a late quote."""
    return (
        warehouse.read(ALERTS, missing_ok=True)
        .filter("NOT withdrawn")
        .drop("withdrawn")
    )


def _update_bars(batch_df: DataFrame, warehouse: Warehouse) -> None:
    """Upsert quotes and recompute the affected bars from storage, so replays are idempotent."""
    new_quotes_df = batch_df.withColumn("hour_start", hour_start("fetched_at"))
    warehouse.upsert(_HOURLY_QUOTES, new_quotes_df)
    quotes_df = warehouse.lookup(_HOURLY_QUOTES, new_quotes_df.select(*HOURLY_BARS.key))
    warehouse.upsert(HOURLY_BARS, build_hourly_bars(quotes_df))


def _update_alerts(batch_df: DataFrame, warehouse: Warehouse, points: float) -> None:
    """Upsert quotes and recompute alerts for the affected days, not an event's full history."""
    new_quotes_df = batch_df.withColumn("day", F.to_date("fetched_at"))
    run_concurrently(
        warehouse.spark,
        partial(warehouse.upsert, _QUOTES, new_quotes_df),
        partial(
            warehouse.upsert,
            _CLOSING_QUOTES,
            new_quotes_df.withColumn(SEQ, build_seq(*UPDATE_ORDER)),
        ),
    )
    event_ids_df = new_quotes_df.select("event_id")
    affected_days_df = materialize(
        _find_affected_days(
            new_quotes_df, warehouse.lookup(_CLOSING_QUOTES, event_ids_df)
        )
    )
    stored_df = warehouse.lookup(
        _QUOTES, affected_days_df.select(*_EVENT_DAY_KEY)
    ).select(*_QUOTES.columns)
    existing_alerts_df = warehouse.lookup(ALERTS, event_ids_df).selectExpr(
        "update_id", "true AS raised"
    )
    with cached(stored_df.join(affected_days_df, _EVENT_DAY_KEY)) as quotes_df:
        alerts_df = (
            SkewAwareWindow(quotes_df, _EVENT_DAY_KEY, UPDATE_ORDER)
            .annotate(quotes_df, previous={"line_before": "spread_line"})
            .selectExpr("*", "coalesce(line_before, last_close) AS old_line")
            .withColumnRenamed("spread_line", "new_line")
            .filter("old_line IS NOT NULL")
            .withColumn("withdrawn", F.expr("abs(new_line - old_line)") < points)
            .join(existing_alerts_df, "update_id", "left")
            .filter("raised OR NOT withdrawn")
        )
        warehouse.upsert(ALERTS, alerts_df)


def _find_affected_days(
    new_quotes_df: DataFrame, closing_quotes_df: DataFrame
) -> DataFrame:
    """Return each event's updated days and the next quoted day after each, with the prior close."""
    updated_days_df = new_quotes_df.selectExpr(
        *_EVENT_DAY_KEY, "true AS touched"
    ).distinct()
    event_window = Window.partitionBy("event_id").orderBy("day")
    return (
        closing_quotes_df.join(updated_days_df, _EVENT_DAY_KEY, "left")
        .withColumn("last_close", F.lag("spread_line").over(event_window))
        .withColumn("follows_touched", F.lag("touched").over(event_window))
        .filter("touched OR follows_touched")
        .select(*_EVENT_DAY_KEY, "last_close")
    )
