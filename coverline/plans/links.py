"""Queries that link sportsbook events to league games."""

from pyspark.sql import DataFrame, SparkSession

from coverline.analytics import matching
from coverline.analytics.views import Views
from coverline.plans.common import create_scratch_warehouse


def team_event_crosswalk(
    spark: SparkSession, data_dir: str, team: str = "VEX"
) -> DataFrame:
    """Map one team's events to league games using the SQL table function."""
    views = Views.of(spark, data_dir)
    matching.register_crosswalk_function(views.events, views.games)
    return spark.sql(
        f"SELECT * FROM {matching.CROSSWALK_FUNCTION}(:team)", args={"team": team}
    )


def event_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event-to-game crosswalk for all teams, with relisted games flagged."""
    views = Views.of(spark, data_dir)
    crosswalk = matching.build_event_crosswalk(views.events, views.games)
    return create_scratch_warehouse(spark).publish("event_crosswalk", crosswalk)


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which games appear in the schedule, the sportsbook or both."""
    views = Views.of(spark, data_dir)
    return matching.compute_feed_coverage(views.events, views.games)


def rematch_moved_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match games to events that were postponed or listed with home and away swapped."""
    views = Views.of(spark, data_dir)
    return matching.rematch_moved_events(views.events, views.games)


def suggest_slug_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections that are missing from the slug lookup."""
    views = Views.of(spark, data_dir)
    return matching.suggest_slug_fixes(views.events, views.games)


def eastern_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correct Eastern start times and flag events stored under the wrong date."""
    return matching.compute_local_start_times(Views.of(spark, data_dir).events)
