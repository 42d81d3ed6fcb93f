"""Ingest league responses into the schedule, team log and player log tables."""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.analytics.schedule import filter_games_between
from coverline.feeds import box_scores, league
from coverline.feeds.box_scores import BoxScoreKind
from coverline.functions.dates import resolve_date_bound
from coverline.ingest.quarantine import (
    to_reject_rows,
    record_struct_sql,
    get_rejects_spec,
    set_aside,
)
from coverline.operators.constraints import get_valid_rows, check_constraints
from coverline.operators.merge import SEQ, build_seq
from coverline.scratch import staged
from coverline.session import run_concurrently
from coverline.sources.schemas import LEAGUE_GAMES, STATS_PAYLOADS
from coverline.sources.warehouse import ReplayableRows, Warehouse

_REJECTS = get_rejects_spec(STATS_PAYLOADS)


def ingest_stats(payloads: DataFrame, warehouse: Warehouse) -> None:
    """Merge all five league feeds into their three tables, parsing each response body once."""
    merge_responses(league.parse_responses(payloads), warehouse)


def ingest_schedule(payloads: DataFrame, warehouse: Warehouse) -> None:
    """Merge only the scoreboards. A rescheduled game's existing row is updated to the new time."""
    scoreboards = league.filter_by_feeds(payloads, league.SCOREBOARD)
    merge_responses(league.parse_responses(scoreboards), warehouse, kinds=())


def ingest_logs(
    payloads: DataFrame,
    warehouse: Warehouse,
    kinds: Sequence[BoxScoreKind] = box_scores.KINDS,
    only_games: DataFrame | None = None,
) -> None:
    """Merge only team logs, player logs or both, optionally filtered to ``only_games``."""
    logs = league.filter_by_feeds(
        payloads, *(feed.name for kind in kinds for feed in kind.feeds)
    )
    responses = league.parse_responses(logs)
    merge_responses(
        responses, warehouse, schedule=False, kinds=kinds, only_games=only_games
    )


def merge_responses(
    responses: DataFrame,
    warehouse: Warehouse,
    schedule: bool = True,
    kinds: Sequence[BoxScoreKind] = box_scores.KINDS,
    only_games: DataFrame | None = None,
) -> None:
    """Merge parsed responses into the schedule, log tables or both, and quarantine invalid ones.

    Each response is parsed once, and its log rows are decoded and validated in the same pass.
    Tables with no incoming rows are not rewritten.
    """
    is_log = F.col("feed").isin([feed.name for kind in kinds for feed in kind.feeds])
    with ExitStack() as stack:
        non_log_df = stack.enter_context(
            staged(responses.filter(~is_log.eqNullSafe(True)))
        )
        combined_df, tasks, rejects = non_log_df, [], []
        if schedule:
            games = validate_games(non_log_df)
            tasks.append(partial(_merge_schedule, games, warehouse))
            rejects.append(get_game_rejects(games))
        for kind in kinds:
            unpacked_df = stack.enter_context(
                staged(league.unpack_logs(responses, kind.feeds))
            )
            combined_df = combined_df.unionByName(unpacked_df, allowMissingColumns=True)
            rows = unpacked_df.filter("reason IS NULL")
            tasks.append(
                partial(_merge_logs, get_valid_rows(rows), kind, warehouse, only_games)
            )
            rejects.append(get_log_rejects(rows))
        tasks.append(partial(set_aside, combined_df, STATS_PAYLOADS, warehouse))
        tasks.append(
            partial(warehouse.upsert, _REJECTS, reduce(DataFrame.unionByName, rejects))
        )
        run_concurrently(warehouse.spark, *tasks)


def backfill_logs(
    payloads: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Merge logs only for the games in a date range, and return those games.

    A missing bound defaults to the day before ``run_date``. Logs have no date, so the schedule is
    updated first and used to select the games in the range.
    """
    ingest_schedule(payloads, warehouse)
    start, end = (
        resolve_date_bound(F.lit(d), F.lit(run_date)) for d in (first_day, last_day)
    )
    games = filter_games_between(warehouse.read(LEAGUE_GAMES), start, end)
    ingest_logs(payloads, warehouse, only_games=games)
    return games


def validate_games(responses: DataFrame) -> DataFrame:
    """Extract scoreboard games and validate them against the schedule table's constraints."""
    return check_constraints(league.extract_scoreboard_games(responses), LEAGUE_GAMES)


def get_game_rejects(checked: DataFrame) -> DataFrame:
    """Return the rejected rows from the output of ``validate_games``."""
    return to_reject_rows(
        checked,
        feed=f"'{league.SCOREBOARD}'",
        row_pos="game_pos",
        record=record_struct_sql(LEAGUE_GAMES),
    )


def get_log_rejects(checked: DataFrame) -> DataFrame:
    """Return the log rows that failed validation, each with its raw cells."""
    return to_reject_rows(checked, feed="feed", row_pos="row_pos", record="cells")


def _merge_schedule(checked: DataFrame, warehouse: Warehouse) -> None:
    seq = build_seq("fetched_at", "payload_id", "game_pos")
    warehouse.upsert(
        LEAGUE_GAMES, ReplayableRows(get_valid_rows(checked).withColumn(SEQ, seq))
    )


def _merge_logs(
    rows: DataFrame,
    kind: BoxScoreKind,
    warehouse: Warehouse,
    only_games: DataFrame | None,
) -> None:
    """Stage new box score halves, then upsert keys that have both, from this or earlier runs."""
    if only_games is not None:
        rows = rows.join(only_games, "game_id", "left_semi")
    warehouse.upsert(
        kind.halves, ReplayableRows(box_scores.to_staging_updates(rows, kind))
    )
    staging_df = warehouse.lookup(kind.halves, rows.select("game_id"))
    warehouse.upsert(
        kind.table, ReplayableRows(box_scores.get_complete_box_scores(staging_df, kind))
    )
