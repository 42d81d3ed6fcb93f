"""Backfill the log tables from responses that have already landed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.analytics.quality import add_log_coverage
from coverline.analytics.schedule import add_game_dates
from coverline.feeds import box_scores, league
from coverline.ingest.stats import ingest_schedule, merge_responses
from coverline.operators.spec import TableSpec
from coverline.scratch import materialize, staged
from coverline.sources.schemas import LEAGUE_GAMES
from coverline.sources.warehouse import Warehouse

REPAIR_REPORT = "log_repairs"
DAYS_TO_REQUEST = "days_to_request"

# Persisted before any logs are merged, so a run interrupted between the two table writes can be
# completed on retry.
_PLANNED_DAYS = TableSpec(
    "log_repair_days",
    {"run_date": "date", "game_date": "date"},
    key=("run_date", "game_date"),
)
_IS_INCOMPLETE_SQL = "logged_sides < 2 OR lineup_sides < 2"


def repair_logs(payloads: DataFrame, warehouse: Warehouse, run_date: date) -> DataFrame:
    """Backfill every day before ``run_date`` on which a game is missing a team's score or lineup.

    Publishes the days that still need to be requested. Also publishes and returns a report with
    one row per game that was incomplete. Its ``status`` is ``repaired``, ``not_landed`` (no rows
    have landed for the game), ``unpaired`` (a base or advanced row has no match in the other feed)
    or ``unusable`` (the landed rows could not complete the logs).
    """

    def add_current_coverage(games: DataFrame) -> DataFrame:
        logs = (
            warehouse.read(kind.table, missing_ok=True) for kind in box_scores.KINDS
        )
        return add_log_coverage(games, *logs)

    ingest_schedule(payloads, warehouse)
    past_games = add_game_dates(warehouse.read(LEAGUE_GAMES)).filter(
        F.col("game_date") < run_date
    )
    incomplete_games = materialize(
        add_current_coverage(past_games)
        .filter(_IS_INCOMPLETE_SQL)
        .select(past_games.columns)
    )
    warehouse.upsert(
        _PLANNED_DAYS, incomplete_games.withColumn("run_date", F.lit(run_date))
    )
    planned_days = warehouse.read(_PLANNED_DAYS).filter(F.col("run_date") == run_date)

    log_payloads = league.filter_by_feeds(payloads, *league.LOG_FEED_NAMES)
    with staged(league.parse_responses(log_payloads)) as responses:
        backfill_games = past_games.join(planned_days, "game_date", "left_semi")
        merge_responses(responses, warehouse, schedule=False, only_games=backfill_games)
        report = warehouse.publish(
            REPAIR_REPORT,
            _diagnose_missing_logs(add_current_coverage(incomplete_games), responses),
        )

    unrepaired_games = incomplete_games.join(
        report.filter("status != 'repaired'"), "game_id", "left_semi"
    )
    days_to_request = unrepaired_games.groupBy("game_date", "season").agg(
        F.expr("count(*) AS games")
    )
    warehouse.publish(DAYS_TO_REQUEST, days_to_request)
    return report


def _diagnose_missing_logs(games: DataFrame, responses: DataFrame) -> DataFrame:
    landed = league.extract_log_rows(responses, columns=["game_id"]).filter(
        "NOT ragged"
    )
    unpaired = box_scores.find_unpaired_rows(responses)
    status_expr = f"""CASE WHEN NOT ({_IS_INCOMPLETE_SQL}) THEN 'repaired' WHEN landed IS NULL THEN 'not_landed'
                      WHEN unpaired THEN 'unpaired' ELSE 'unusable' END AS status"""
    return (
        games.join(
            landed.selectExpr("game_id", "true AS landed").distinct(), "game_id", "left"
        )
        .join(
            unpaired.selectExpr("game_id", "true AS unpaired").distinct(),
            "game_id",
            "left",
        )
        .selectExpr("game_id", "game_date", "logged_sides", "lineup_sides", status_expr)
    )
