"""Ingest sportsbook data into the odds and events tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from coverline.feeds import slugs, sportsbook
from coverline.feeds.sportsbook import DEFAULT_SETTINGS, BookSettings
from coverline.ingest.quarantine import (
    to_reject_rows,
    record_struct_sql,
    get_rejects_spec,
    set_aside,
)
from coverline.operators.constraints import get_valid_rows, check_constraints
from coverline.operators.merge import SEQ, build_seq
from coverline.operators.spec import TableSpec
from coverline.scratch import staged
from coverline.session import run_concurrently
from coverline.sources.schemas import (
    BOOK_EVENTS,
    BOOK_PAYLOADS,
    ODDS_UPDATES,
    SLUG_FIXES,
    TEAM_ODDS,
)
from coverline.sources.warehouse import Warehouse

AMBIGUOUS_SLUGS = "ambiguous_slugs"
SPORTSBOOK_TABLES = (TEAM_ODDS, BOOK_EVENTS)


def ingest_odds(
    payloads: DataFrame,
    warehouse: Warehouse,
    settings: BookSettings = DEFAULT_SETTINGS,
    tables: Sequence[TableSpec] = SPORTSBOOK_TABLES,
) -> None:
    """Run the sportsbook ingestion job: merge snapshots and report ambiguous slugs."""
    run_concurrently(
        warehouse.spark,
        partial(merge_snapshots, payloads, warehouse, settings, tables),
        partial(report_ambiguous_slugs, warehouse, settings.league),
    )


def merge_snapshots(
    payloads: DataFrame,
    warehouse: Warehouse,
    settings: BookSettings = DEFAULT_SETTINGS,
    tables: Sequence[TableSpec] = SPORTSBOOK_TABLES,
) -> None:
    """Merge snapshots into the odds table, the events table or both, parsing each body once.

    Only upcoming games are read, so stored odds are not updated after a game's last pre-game line.
    """
    with staged(sportsbook.parse_snapshots(payloads, settings)) as snapshots:
        steps = [partial(set_aside, snapshots, BOOK_PAYLOADS, warehouse)]
        if TEAM_ODDS in tables:
            steps.append(partial(_merge_odds, snapshots, warehouse))
        if BOOK_EVENTS in tables:
            steps.append(partial(_merge_events, snapshots, warehouse, settings))
        run_concurrently(warehouse.spark, *steps)


def report_ambiguous_slugs(warehouse: Warehouse, league: str) -> DataFrame:
    """Publish the league's corrections that are ignored because a slug maps to multiple teams."""
    fixes = slugs.get_league_fixes(warehouse.read(SLUG_FIXES, missing_ok=True), league)
    ambiguous = slugs.flag_ambiguous(fixes).filter("ambiguous").drop("ambiguous")
    return warehouse.publish(AMBIGUOUS_SLUGS, ambiguous)


def apply_odds_updates(updates: DataFrame, warehouse: Warehouse) -> None:
    """Upsert single-side updates into the odds table. Missing values never replace stored ones."""
    validated = check_constraints(updates, TEAM_ODDS)
    valid_updates = get_valid_rows(validated).withColumn(
        SEQ, build_seq("fetched_at", "update_id")
    )
    rejects = to_reject_rows(
        validated,
        source_id="update_id",
        feed=f"'{ODDS_UPDATES.name}'",
        row_pos="0",
        record=record_struct_sql(ODDS_UPDATES),
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.upsert, TEAM_ODDS, valid_updates),
        partial(warehouse.upsert, get_rejects_spec(ODDS_UPDATES), rejects),
    )


def validate_events(
    snapshots: DataFrame, fixes: DataFrame, settings: BookSettings
) -> DataFrame:
    """Extract upcoming events, map their slugs and validate them against the events table spec."""
    events = sportsbook.extract_upcoming_events(snapshots, settings)
    return check_constraints(
        slugs.translate_slugs(events, fixes, settings.league), BOOK_EVENTS
    )


def get_event_rejects(validated: DataFrame) -> DataFrame:
    """Return the rows rejected by ``validate_events``, in the rejects table schema."""
    return to_reject_rows(
        validated,
        feed=f"'{sportsbook.FEED}'",
        row_pos="event_pos",
        record=record_struct_sql(BOOK_EVENTS),
    )


def _merge_odds(snapshots: DataFrame, warehouse: Warehouse) -> None:
    odds = sportsbook.extract_side_odds(snapshots)
    warehouse.upsert(
        TEAM_ODDS, odds.withColumn(SEQ, build_seq("fetched_at", "payload_id"))
    )


def _merge_events(
    snapshots: DataFrame, warehouse: Warehouse, settings: BookSettings
) -> None:
    fixes = warehouse.read(SLUG_FIXES, missing_ok=True)
    validated = validate_events(
        sportsbook.filter_snapshots_with_offers(snapshots), fixes, settings
    )
    valid_events = get_valid_rows(validated).withColumn(
        SEQ, build_seq("fetched_at", "payload_id", "event_pos")
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.upsert, BOOK_EVENTS, valid_events),
        partial(
            warehouse.upsert,
            get_rejects_spec(BOOK_PAYLOADS),
            get_event_rejects(validated),
        ),
    )
