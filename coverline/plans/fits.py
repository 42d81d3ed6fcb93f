"""Queries that fit a model to the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverline.analytics.rosters import MEMBERSHIP_KEY, known_roster
from coverline.analytics.schedule import GAME_ORDER
from coverline.analytics.views import Views
from coverline.models import causes, forecasts, linking, profiles, ratings
from coverline.plans.players import player_season_rates
from coverline.scratch import materialize

# Training cutoff: models train on earlier seasons and predict games on or after this date.
FIRST_FORECAST_DAY = date(2022, 9, 1)


def team_power_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's opponent-adjusted rating, in points, for each season."""
    views = Views.of(spark, data_dir)
    return ratings.compute_power_ratings(views.games, views.team_logs)


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's weekly Elo rating."""
    views = Views.of(spark, data_dir)
    return ratings.compute_elo_ratings(views.games, views.team_logs)


def adjusted_player_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of each player's absence in points against the spread."""
    views = Views.of(spark, data_dir)
    return ratings.estimate_player_impact(views.graded, views.appearances)


def cover_probability_model(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Predict the probability that the home team covers the spread, given player availability."""
    views = Views.of(spark, data_dir)
    return forecasts.predict_cover_probability(views.graded, views.shortfall, first_day)


def total_points_model(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Predict each game's total points from earlier box scores."""
    views = Views.of(spark, data_dir)
    return forecasts.predict_total_points(views.games, views.team_logs, first_day)


def player_availability_model(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Predict the probability that each player appears in their team's next game."""
    return forecasts.predict_availability(
        Views.of(spark, data_dir).known_roster, first_day
    )


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five nearest neighbours by season statistics."""
    return profiles.find_similar_players(player_season_rates(spark, data_dir))


def player_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four roles by their box-score rates."""
    return profiles.cluster_player_roles(player_season_rates(spark, data_dir))


def absence_cause_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each absence spell as an injury, rest, benching or release."""
    _, absence_spells = _get_roster_and_absence_causes(Views.of(spark, data_dir))
    return absence_spells.drop("spell_no")


def beat_rate_by_absence_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often teams with absent players beat the spread, by absence cause."""
    views = Views.of(spark, data_dir)
    return causes.beat_rate_by_cause(
        views.graded, *_get_roster_and_absence_causes(views)
    )


def fuzzy_event_matching(
    spark: SparkSession, data_dir: str, max_days: int = 14
) -> DataFrame:
    """Find the most likely game, with a confidence score, for each event that no rule matches."""
    views = Views.of(spark, data_dir)
    return linking.link_unmatched_events(views.events, views.games, max_days)


def _get_roster_and_absence_causes(views: Views) -> tuple[DataFrame, DataFrame]:
    raw_appearances = views.appearances.select(
        *MEMBERSHIP_KEY, *GAME_ORDER, "game_date", "mins", "pts"
    )
    appearances = materialize(
        causes.fix_misattributed_teams(raw_appearances, views.games)
    )
    roster = materialize(known_roster(views.games, appearances))
    return roster, causes.infer_absence_causes(roster, appearances)
