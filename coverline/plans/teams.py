"""Queries about teams and their results against betting lines."""

from pyspark.sql import DataFrame, SparkSession

from coverline.analytics import absences, production, sketches, spreads
from coverline.analytics.views import Views
from coverline.plans.common import create_scratch_warehouse


def grade_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each team's game as a cover, push or loss against the stored spread."""
    return Views.of(spark, data_dir).graded.select(*spreads.GRADE_COLUMNS)


def team_beat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each team beat the spread in each season."""
    return spreads.compute_team_beat_rate(Views.of(spark, data_dir).graded)


def beat_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 90% bootstrap confidence interval for each team's season beat rate."""
    return spreads.compute_beat_rate_intervals(team_beat_rate(spark, data_dir))


def beat_rate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return beat rates by season, venue and standing, with all subtotals."""
    return spreads.compute_beat_rate_splits(Views.of(spark, data_dir).graded)


def beat_rate_by_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return beat rates by days of rest."""
    views = Views.of(spark, data_dir)
    return spreads.compute_beat_rate_by_rest(views.graded, views.games)


def rolling_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's last ten results against the spread and its streak before each game."""
    views = Views.of(spark, data_dir)
    return spreads.rolling_team_form(views.graded, views.games)


def team_over_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each team's games went over the total points line."""
    return spreads.compute_team_over_rate(Views.of(spark, data_dir).sides)


def flat_stake_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return from betting one unit per game on each team."""
    return spreads.compute_flat_stake_returns(Views.of(spark, data_dir).sides)


def moneyline_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare moneyline-implied home win probabilities with actual results."""
    return spreads.compute_moneyline_calibration(Views.of(spark, data_dir).sides)


def approx_line_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the error between the spread and the final margin."""
    return sketches.estimate_line_error_quantiles(Views.of(spark, data_dir).graded)


def team_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's pace, ratings per 100 possessions and shooting stats by season."""
    views = Views.of(spark, data_dir)
    return production.compute_team_efficiency(views.games, views.team_logs)


def team_game_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a denormalized team-game fact table for analysts."""
    views = Views.of(spark, data_dir)
    facts = absences.build_team_game_facts(views.sides, views.shortfall)
    return create_scratch_warehouse(spark).publish("team_game_facts", facts)
