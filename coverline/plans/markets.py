"""Queries over the odds update log."""

from pyspark.sql import DataFrame, SparkSession

from coverline.analytics import lines, sketches
from coverline.analytics.views import Views
from coverline.plans.common import create_scratch_warehouse


def latest_odds_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entire latest update record for each event and side."""
    return lines.get_latest_updates(Views.of(spark, data_dir).updates)


def line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change history of each side's odds, with validity periods."""
    history = lines.build_line_history(Views.of(spark, data_dir).updates)
    return create_scratch_warehouse(spark).publish("line_history", history)


def opening_closing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each side's opening and closing lines and the spread movement."""
    views = Views.of(spark, data_dir)
    return lines.get_opening_closing_lines(views.updates, views.events)


def odds_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the odds as of 24 hours, 6 hours and 1 hour before each event starts."""
    views = Views.of(spark, data_dir)
    return lines.get_odds_as_of(views.updates, views.events)


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polling gaps longer than six hours for each event."""
    return lines.find_quote_gaps(Views.of(spark, data_dir).updates)


def approx_quoted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of quoted events, per month and overall."""
    return sketches.estimate_distinct_quoted_events(Views.of(spark, data_dir).updates)


def approx_most_quoted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that account for at least 1% of a month's updates."""
    return sketches.find_most_quoted_events(Views.of(spark, data_dir).updates)
