"""Schedule transformations: game dates, seasons and per-team game rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverline.functions.dates import season_of
from coverline.operators.skew import SkewAwareWindow, hint_shuffle_join
from coverline.scratch import checkpoint

GAME_ORDER = ["game_et", "game_id"]
TEAM_SEASON_KEY = ["season", "team_id"]
TEAM_GAME_KEY = ["game_id", "team_id"]


def add_game_dates(games: DataFrame) -> DataFrame:
    """Add ``game_date`` and ``season`` columns to the schedule."""
    return games.withColumns(
        {"game_date": F.to_date("game_et"), "season": season_of("game_et")}
    )


def filter_games_between(
    games: DataFrame,
    start_date: date | Column,
    end_date: date | Column,
    season: str | None = None,
) -> DataFrame:
    """Filter games to an inclusive date range and, optionally, a single season."""
    games_in_range = add_game_dates(games).filter(
        F.col("game_date").between(start_date, end_date)
    )
    return (
        games_in_range.filter(F.col("season") == season) if season else games_in_range
    )


def add_log_dates(logs: DataFrame, games: DataFrame) -> DataFrame:
    """Inner join logs to dated games to add the start time, date and season."""
    game_dates = games.select("game_id", "game_et", "game_date", "season")
    return logs.join(hint_shuffle_join(game_dates), "game_id")


def explode_team_games(games: DataFrame) -> DataFrame:
    """Explode each dated game into one row per participating team."""
    return games.selectExpr(
        "game_id",
        "explode(array_distinct(array(home_team_id, away_team_id))) AS team_id",
        "game_et",
        "game_date",
        "season",
    )


def build_season_timeline(games: DataFrame) -> SkewAwareWindow:
    """Build a team-season window in game order. Skew splits use the schedule, which is cheap to scan."""
    return SkewAwareWindow(explode_team_games(games), TEAM_SEASON_KEY, GAME_ORDER)


def join_team_stats(
    games: DataFrame,
    team_logs: DataFrame,
    stat_columns: Sequence[str] = ("pts",),
    how: str = "inner",
) -> DataFrame:
    """Join team stats as ``home`` and ``away`` structs, keeping only games between distinct teams."""
    games = games.filter("home_team_id != away_team_id")
    for side in ("home", "away"):
        team_id_column = f"{side}_team_id"
        side_stats = team_logs.selectExpr(
            "game_id",
            f"team_id AS {team_id_column}",
            f"struct({', '.join(stat_columns)}) AS {side}",
        )
        games = games.join(
            hint_shuffle_join(side_stats), ["game_id", team_id_column], how
        )
    return games


def explode_game_sides(games_with_stats: DataFrame) -> DataFrame:
    """Unpivot each game into one row per team, with ``own`` and ``opponent`` stats."""
    return games_with_stats.selectExpr(
        "*",
        """stack(2, 'Home', home_team_id, away_team_id, home, away,
                    'Away', away_team_id, home_team_id, away, home)
           AS (team_type, team_id, opponent_id, own, opponent)""",
    )


def build_start_time_history(scoreboard_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each game's start time from valid scoreboard rows."""
    order_columns = ["fetched_at", "payload_id", "game_pos"]
    start_times = checkpoint(
        scoreboard_rows.select("game_id", "game_et", *order_columns)
    )
    game_window = SkewAwareWindow(start_times, ["game_id"], order_columns)
    with_previous_time = game_window.annotate(
        game_window.thin_copies(start_times), previous={"earlier_et": "game_et"}
    )
    changes = with_previous_time.filter("game_et IS DISTINCT FROM earlier_et")
    return game_window.annotate(
        changes,
        following={"valid_to": "fetched_at"},
        earlier_sum={"earlier_versions": F.lit(1)},
    ).selectExpr(
        "game_id",
        "int(earlier_versions + 1) AS version_no",
        "game_et",
        "fetched_at AS valid_from",
        "valid_to",
        "datediff(game_et, earlier_et) AS days_moved",
    )
