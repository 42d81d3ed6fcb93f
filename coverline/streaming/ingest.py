"""Streaming versions of the ingestion jobs.

Each micro-batch runs the batch job. Its merges are order-independent and idempotent, so late rows
are sequenced correctly and replaying a batch after a restart is a no-op. All state is stored in the
tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coverline.feeds.sportsbook import DEFAULT_SETTINGS, BookSettings
from coverline.ingest.odds import (
    apply_odds_updates,
    merge_snapshots,
    report_ambiguous_slugs,
)
from coverline.ingest.runs import ingest_responses
from coverline.ingest.stats import ingest_stats
from coverline.sources.warehouse import Warehouse
from coverline.streaming.runner import for_each_batch, start


def stream_snapshots(
    payloads: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    settings: BookSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Stream sportsbook snapshots into the odds and events tables."""
    report_ambiguous_slugs(warehouse, settings.league)
    writer = for_each_batch(
        payloads, lambda batch_df: merge_snapshots(batch_df, warehouse, settings)
    )
    return start(writer, warehouse, "snapshots", every)


def stream_league_responses(
    payloads: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream league responses into the schedule, team log and player log tables."""
    writer = for_each_batch(
        payloads, lambda batch_df: ingest_stats(batch_df, warehouse)
    )
    return start(writer, warehouse, "league_responses", every)


def stream_responses(
    responses: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    settings: BookSettings = DEFAULT_SETTINGS,
    checkpoint_name: str = "response_files",
) -> StreamingQuery:
    """Stream raw response files into all five tables. Each directory needs its own checkpoint."""
    writer = for_each_batch(
        responses, lambda batch_df: ingest_responses(batch_df, warehouse, settings)
    )
    return start(writer, warehouse, checkpoint_name, every)


def stream_odds_updates(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream updates into the odds table, handling partial, late and duplicate records."""
    writer = for_each_batch(
        updates, lambda batch_df: apply_odds_updates(batch_df, warehouse)
    )
    return start(writer, warehouse, "odds_updates", every)
