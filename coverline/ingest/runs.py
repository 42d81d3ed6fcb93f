"""Ingestion jobs that cover both the sportsbook and league feeds."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from coverline.analytics.absences import compute_beat_rate_by_availability
from coverline.analytics.views import Views
from coverline.feeds.league import validate_log_rows, parse_responses
from coverline.feeds.sportsbook import DEFAULT_SETTINGS, BookSettings, parse_snapshots
from coverline.ingest import odds, stats
from coverline.ingest.quarantine import get_quarantine_spec, set_aside
from coverline.operators.constraints import get_valid_rows
from coverline.operators.merge import summarise_changes
from coverline.scratch import cached, staged
from coverline.session import run_concurrently, get_task_count
from coverline.sources.bodies import deduplicate_responses
from coverline.sources.schemas import (
    BOOK_PAYLOADS,
    MERGED_TABLES,
    SLUG_FIXES,
    STATS_PAYLOADS,
)
from coverline.sources.warehouse import Warehouse

BEAT_RATE_REPORT = "beat_rate_by_availability"
REJECTED_ROWS = "rejected_rows"


def ingest_all(
    book_payloads: DataFrame,
    stats_payloads: DataFrame,
    warehouse: Warehouse,
    settings: BookSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the full scheduled ingestion and summarise inserts and updates for all five tables."""
    before = [(spec, warehouse.read(spec, missing_ok=True)) for spec in MERGED_TABLES]
    _ingest_both_feeds(book_payloads, stats_payloads, warehouse, settings)
    changes = [
        summarise_changes(old_df, warehouse.read(spec), spec) for spec, old_df in before
    ]
    return reduce(DataFrame.unionByName, changes)


def ingest_responses(
    responses: DataFrame,
    warehouse: Warehouse,
    settings: BookSettings = DEFAULT_SETTINGS,
) -> None:
    """Merge both sources' responses, as returned by ``read_response_files``, into all tables."""
    # Coalesce, since Spark's file reader would otherwise start a task for every few dozen files.
    with staged(responses.coalesce(get_task_count(warehouse.spark))) as staged_df:
        book_df = staged_df.filter("feed IS NULL")
        league_df = staged_df.filter("feed IS NOT NULL")
        _ingest_both_feeds(book_df, league_df, warehouse, settings)


def ingest_and_publish_beat_rates(
    book_payloads: DataFrame,
    stats_payloads: DataFrame,
    warehouse: Warehouse,
    settings: BookSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest both feeds, then publish each team's beat rate with and without each player."""
    _ingest_both_feeds(book_payloads, stats_payloads, warehouse, settings)
    views = Views(warehouse)
    report = compute_beat_rate_by_availability(views.graded, views.appearances)
    return warehouse.publish(BEAT_RATE_REPORT, report)


def quarantine_all(
    book_payloads: DataFrame, stats_payloads: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Quarantine invalid responses from both feeds and return all quarantined records."""
    run_concurrently(
        warehouse.spark,
        lambda: set_aside(parse_snapshots(book_payloads), BOOK_PAYLOADS, warehouse),
        lambda: set_aside(parse_responses(stats_payloads), STATS_PAYLOADS, warehouse),
    )
    book_df, league_df = (
        warehouse.read(get_quarantine_spec(source)).selectExpr(
            f"'{source.name}' AS source_table", "*"
        )
        for source in (BOOK_PAYLOADS, STATS_PAYLOADS)
    )
    return book_df.unionByName(league_df)


def validate_all(
    book_payloads: DataFrame,
    stats_payloads: DataFrame,
    warehouse: Warehouse,
    settings: BookSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate both feeds as a dry run, publishing valid and rejected rows without merging.

    Returns one row per violation.
    """
    with (
        cached(
            deduplicate_responses(parse_snapshots(book_payloads).drop("offer_groups"))
        ) as snapshots,
        cached(deduplicate_responses(parse_responses(stats_payloads))) as responses,
    ):
        slug_fixes = warehouse.read(SLUG_FIXES, missing_ok=True)
        events = odds.validate_events(snapshots, slug_fixes, settings)
        games = stats.validate_games(responses)
        log_rows = validate_log_rows(responses)
        rejects = (
            odds.get_event_rejects(events)
            .unionByName(stats.get_game_rejects(games))
            .unionByName(stats.get_log_rejects(log_rows))
        )
        run_concurrently(
            warehouse.spark,
            partial(warehouse.publish, "valid_events", get_valid_rows(events)),
            partial(warehouse.publish, "valid_games", get_valid_rows(games)),
            partial(
                warehouse.publish,
                "valid_log_rows",
                get_valid_rows(log_rows).drop("cells"),
            ),
            partial(warehouse.publish, REJECTED_ROWS, rejects),
        )
    return warehouse.published(REJECTED_ROWS).selectExpr(
        "feed", "source_id AS payload_id", "row_pos", "inline(violations)"
    )


def _ingest_both_feeds(
    book_payloads: DataFrame,
    stats_payloads: DataFrame,
    warehouse: Warehouse,
    settings: BookSettings,
) -> None:
    run_concurrently(
        warehouse.spark,
        partial(odds.ingest_odds, book_payloads, warehouse, settings),
        partial(stats.ingest_stats, stats_payloads, warehouse),
    )
