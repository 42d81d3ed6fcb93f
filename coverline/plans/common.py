"""Shared helpers for the named queries that write to a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverline.analytics.matching import MATCH_KEY, add_event_dates
from coverline.analytics.quality import compute_game_totals, aggregate_log_totals
from coverline.analytics.views import Views
from coverline.scratch import new_scratch_path
from coverline.sources.warehouse import Warehouse


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str | None = None
) -> Warehouse:
    """Create a warehouse in the shared scratch directory, seeded with ``data_dir``'s tables."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), initial=data_dir)


def odds_overview(warehouse: Warehouse) -> DataFrame:
    """Return the odds table with each event's start time and teams, where available."""
    views = Views(warehouse)
    events = views.events.select(
        "event_id", "start_date", "away_team_slug", "home_team_slug"
    )
    return views.odds.join(events, "event_id", "left")


def stats_overview(warehouse: Warehouse) -> DataFrame:
    """Aggregate the three league tables per game."""
    views = Views(warehouse)
    return compute_game_totals(views.games, views.team_logs, views.player_logs)


def events_overview(warehouse: Warehouse) -> DataFrame:
    """Return each event with its home lines, first matching game, and that game's logged points."""
    views = Views(warehouse)
    first_games = views.games.groupBy(*MATCH_KEY).agg(F.expr("min(game_id) AS game_id"))
    return (
        add_event_dates(views.events)
        .join(views.odds.filter("team_type = 'Home'"), "event_id", "left")
        .join(first_games, MATCH_KEY, "left")
        .join(
            aggregate_log_totals(views.team_logs, "team_{}", ["pts"]), "game_id", "left"
        )
        .join(
            aggregate_log_totals(views.player_logs, "player_{}", ["pts"]),
            "game_id",
            "left",
        )
        .selectExpr(
            "event_id",
            "start_date",
            "away_team_slug",
            "home_team_slug",
            "spread_line",
            "total_points_line",
            "game_id",
            "coalesce(team_pts, 0) AS team_pts",
            "coalesce(player_pts, 0) AS player_pts",
        )
    )
