"""Queries that run an ingestion job against a scratch warehouse and return its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverline.analytics.quality import aggregate_log_totals
from coverline.analytics.views import Views
from coverline.feeds import box_scores, slugs, sportsbook
from coverline.functions.dates import LEAGUE_ZONE
from coverline.ingest import odds, repair, runs, stats, upkeep
from coverline.plans.common import (
    events_overview,
    odds_overview,
    create_scratch_warehouse,
    stats_overview,
)
from coverline.scratch import new_scratch_path
from coverline.sources import landing
from coverline.sources.schemas import BOOK_EVENTS, LEAGUE_GAMES, SLUG_FIXES, TEAM_ODDS
from coverline.sources.warehouse import Warehouse


def ingest_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge snapshots into the odds and events tables, and return the odds joined to events."""
    source, warehouse = _open(spark, data_dir)
    odds.ingest_odds(source.book_payloads, warehouse)
    return odds_overview(warehouse)


def ingest_book_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge snapshots into the events table with normalized slugs, and return the table."""
    source, warehouse = _open(spark, data_dir)
    odds.ingest_odds(source.book_payloads, warehouse, tables=[BOOK_EVENTS])
    return warehouse.read(BOOK_EVENTS)


def upsert_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update log into the odds table and return the table."""
    source, warehouse = _open(spark, data_dir)
    odds.apply_odds_updates(source.updates, warehouse)
    return warehouse.read(TEAM_ODDS)


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge league responses into the three league tables and return control totals per game."""
    source, warehouse = _open(spark, data_dir)
    stats.ingest_stats(source.stats_payloads, warehouse)
    return stats_overview(warehouse)


def ingest_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge scoreboards into the schedule table and return the table."""
    source, warehouse = _open(spark, data_dir)
    stats.ingest_schedule(source.stats_payloads, warehouse)
    return warehouse.read(LEAGUE_GAMES)


def ingest_team_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both team feeds into the team game logs and return the table."""
    return _ingest_logs(spark, data_dir, box_scores.TEAMS)


def ingest_player_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both player feeds into the player game logs and return the table."""
    return _ingest_logs(spark, data_dir, box_scores.PLAYERS)


def ingest_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest odds and stats, and return a summary of changes per table."""
    source, warehouse = _open(spark, data_dir)
    return runs.ingest_all(source.book_payloads, source.stats_payloads, warehouse)


def ingest_response_files(
    spark: SparkSession,
    data_dir: str,
    category: str = sportsbook.GAME_LINES_CATEGORY,
    subcategory: int = sportsbook.GAME_LINES_SUBCATEGORY,
    zone: str | None = LEAGUE_ZONE,
) -> DataFrame:
    """Write responses as raw files, build all tables from those files, and return the events."""
    source = Views.of(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    landing_dir = new_scratch_path(spark, "responses")
    payloads = source.stats_payloads.unionByName(
        source.book_payloads, allowMissingColumns=True
    )
    landing.write_response_files(payloads, landing_dir)
    warehouse.upsert(SLUG_FIXES, source.slug_fixes)
    settings = sportsbook.BookSettings(
        category=category, subcategory=subcategory, zone=zone
    )
    runs.ingest_responses(
        landing.read_response_files(spark, landing_dir), warehouse, settings
    )
    return events_overview(warehouse)


def feeds_to_beat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw responses and return each team's beat rate with and without each player."""
    source, warehouse = _open(spark, data_dir)
    return runs.ingest_and_publish_beat_rates(
        source.book_payloads, source.stats_payloads, warehouse
    )


def backfill_game_logs(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = date(2023, 10, 20),
    last_day: date | None = date(2024, 1, 31),
    run_date: date | None = None,
) -> DataFrame:
    """Backfill logs for a date range and return per-game row counts before and after."""
    source, warehouse = _open(spark, data_dir)
    games = stats.backfill_logs(
        source.stats_payloads, warehouse, run_date or date.today(), first_day, last_day
    )
    target = Views(warehouse)
    return (
        games.select("game_id", "game_date", "season")
        .join(
            aggregate_log_totals(source.team_logs, "team_{}_before"), "game_id", "left"
        )
        .join(
            aggregate_log_totals(target.team_logs, "team_{}_after"), "game_id", "left"
        )
        .join(
            aggregate_log_totals(source.player_logs, "player_{}_before"),
            "game_id",
            "left",
        )
        .join(
            aggregate_log_totals(target.player_logs, "player_{}_after"),
            "game_id",
            "left",
        )
        .fillna(0)
    )


def repair_missing_logs(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 9, 1)
) -> DataFrame:
    """Backfill dates whose played games lack logs, and report why any game is still incomplete."""
    source, warehouse = _open(spark, data_dir)
    return repair.repair_logs(source.stats_payloads, warehouse, run_date)


def quarantine_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine empty and malformed responses, and return them with their rejection reasons."""
    source, warehouse = _open(spark, data_dir)
    return runs.quarantine_all(
        source.book_payloads, source.stats_payloads, warehouse
    ).drop("body")


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected rows separately, and return all constraint violations."""
    source, warehouse = _open(spark, data_dir)
    return runs.validate_all(source.book_payloads, source.stats_payloads, warehouse)


def seed_slug_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the lookup with known corrections and return it with new and ambiguous rows flagged."""
    source, warehouse = _open(spark, data_dir)
    upkeep.seed_slug_lookup(warehouse)
    return slugs.flag_ambiguous(
        slugs.flag_added(warehouse.read(SLUG_FIXES), source.slug_fixes)
    )


def copy_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy events into a new warehouse twice to exercise idempotency, and return the target."""
    events = Views.of(spark, data_dir).events
    target = create_scratch_warehouse(spark)
    for _ in range(2):
        upkeep.copy_table(events, BOOK_EVENTS, target)
    return target.read(BOOK_EVENTS)


def _open(spark: SparkSession, data_dir: str) -> tuple[Views, Warehouse]:
    return Views.of(spark, data_dir), create_scratch_warehouse(spark, data_dir)


def _ingest_logs(
    spark: SparkSession, data_dir: str, kind: box_scores.BoxScoreKind
) -> DataFrame:
    source, warehouse = _open(spark, data_dir)
    stats.ingest_logs(source.stats_payloads, warehouse, [kind])
    return warehouse.read(kind.table)
