"""Queries that replay source tables through a streaming job and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coverline.operators.spec import TableSpec
from coverline.plans.common import (
    odds_overview,
    create_scratch_warehouse,
    stats_overview,
)
from coverline.sources.schemas import (
    BOOK_EVENTS,
    BOOK_PAYLOADS,
    LEAGUE_GAMES,
    ODDS_UPDATES,
    STATS_PAYLOADS,
    TEAM_GAME_LOGS,
    TEAM_ODDS,
)
from coverline.sources.warehouse import Warehouse
from coverline.streaming import games, health, ingest, lines
from coverline.streaming.sources import replay_as_stream


def stream_ingest_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sportsbook snapshots and return the odds joined to their events."""
    return odds_overview(
        _run_streaming_job(spark, data_dir, ingest.stream_snapshots, BOOK_PAYLOADS)
    )


def stream_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream league responses and return control totals per game."""
    return stats_overview(
        _run_streaming_job(
            spark, data_dir, ingest.stream_league_responses, STATS_PAYLOADS
        )
    )


def stream_upsert_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed updates into the odds table and return the table."""
    warehouse = _run_streaming_job(
        spark, data_dir, ingest.stream_odds_updates, ODDS_UPDATES
    )
    return warehouse.read(TEAM_ODDS)


def stream_event_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and games concurrently and return the matched pairs."""
    warehouse = _run_streaming_job(
        spark, data_dir, games.stream_links, BOOK_EVENTS, LEAGUE_GAMES
    )
    return games.read_streamed_links(warehouse)


def stream_team_beat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream final scores and return each team's season record against the spread."""
    warehouse = _run_streaming_job(
        spark, data_dir, games.stream_beat_rates, TEAM_GAME_LOGS
    )
    return warehouse.read(games.BEAT_RATES, missing_ok=True)


def stream_hourly_line_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream odds updates and return hourly bars for each home spread."""
    warehouse = _run_streaming_job(
        spark, data_dir, lines.stream_hourly_bars, ODDS_UPDATES
    )
    return warehouse.read(lines.HOURLY_BARS, missing_ok=True)


def stream_line_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream odds updates and return the active line move alerts, using a two-point threshold."""
    return lines.read_active_alerts(
        _run_streaming_job(spark, data_dir, lines.stream_move_alerts, ODDS_UPDATES)
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream league responses and return daily health metrics per feed."""
    warehouse = _run_streaming_job(
        spark, data_dir, health.stream_feed_health, STATS_PAYLOADS
    )
    return warehouse.read(health.FEED_HEALTH, missing_ok=True)


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    *streamed: TableSpec
) -> Warehouse:
    """Run a job to completion over the ``streamed`` tables and return its output warehouse."""
    source = Warehouse(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir)
    job(
        *(replay_as_stream(source, spec) for spec in streamed), warehouse
    ).awaitTermination()
    return warehouse
