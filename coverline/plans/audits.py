"""Data quality checks on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from coverline.analytics import lines, quality
from coverline.analytics.views import Views
from coverline.feeds import box_scores, league
from coverline.operators import merge
from coverline.sources.schemas import PLAYER_GAME_LOGS
from coverline.sources.warehouse import Warehouse


def stored_table_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored table's size, key uniqueness, missing values and dangling references."""
    return quality.check_table_health(Warehouse(spark, data_dir))


def box_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games in which player statistics do not sum to the team totals."""
    views = Views.of(spark, data_dir)
    return quality.reconcile_box_scores(views.team_logs, views.player_logs)


def box_score_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find box scores that are internally inconsistent or do not match the final score."""
    views = Views.of(spark, data_dir)
    return quality.check_box_score_rules(views.team_logs, views.player_logs)


def game_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each scheduled game for a missing event, spread, score or lineup."""
    views = Views.of(spark, data_dir)
    return quality.check_game_completeness(
        views.games, views.events, views.odds, views.team_logs, views.player_logs
    )


def odds_side_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose stored home and away odds are inconsistent."""
    return quality.find_odds_side_mismatches(Views.of(spark, data_dir).odds)


def stale_stored_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored odds that differ from the closing line, to show which line grading uses."""
    views = Views.of(spark, data_dir)
    closing_lines = lines.get_opening_closing_lines(views.updates, views.events)
    return quality.find_stale_stored_odds(views.odds, closing_lines)


def refetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges to refetch and backfill so that every scheduled game has its logs."""
    views = Views.of(spark, data_dir)
    return quality.find_refetch_windows(views.games, views.team_logs, views.player_logs)


def stat_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored player statistics that the landed responses would overwrite."""
    views = Views.of(spark, data_dir)
    responses = league.parse_responses(views.stats_payloads)
    scores = box_scores.get_latest_box_scores(responses, box_scores.PLAYERS)
    return quality.find_stat_corrections(
        views.player_logs, merge.reduce_to_state(scores, PLAYER_GAME_LOGS)
    )
