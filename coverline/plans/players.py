"""Queries about players, their absences and the impact of those absences."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverline.analytics import (
    absences,
    backtest,
    lines,
    production,
    rosters,
    schedule,
    teammates,
)
from coverline.analytics.views import Views


def filter_date_window(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2022, 8, 1),
    last_day: date = date(2023, 1, 31),
    season: str | None = "2022-23",
) -> DataFrame:
    """Return the player logs for a date range within a season."""
    views = Views.of(spark, data_dir)
    games = schedule.filter_games_between(views.games, first_day, last_day, season)
    return schedule.add_log_dates(views.player_logs, games).select(
        "game_id",
        "player_id",
        "team_id",
        "game_date",
        "season",
        "wl",
        "mins",
        "pts",
        "poss",
    )


def player_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each rostered player played or was absent in each game."""
    return Views.of(spark, data_dir).roster.select(*rosters.AVAILABILITY_COLUMNS)


def player_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's stints with a team."""
    return rosters.find_player_stints(Views.of(spark, data_dir).appearances)


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's streaks of consecutive missed games."""
    return rosters.find_absence_spells(Views.of(spark, data_dir).roster).select(
        *rosters.SPELL_COLUMNS
    )


def lineup_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineup shortfall caused by absences for each team and game."""
    return Views.of(spark, data_dir).shortfall


def player_season_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's stats per 100 possessions by season."""
    return production.compute_player_season_rates(Views.of(spark, data_dir).appearances)


def beat_rate_by_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each team beats the spread with and without each of its players."""
    views = Views.of(spark, data_dir)
    return absences.compute_beat_rate_by_availability(views.graded, views.appearances)


def most_missed_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three players per team-season whose absence most clearly lowers the beat rate."""
    return absences.rank_players_by_absence_impact(
        beat_rate_by_availability(spark, data_dir)
    )


def beat_rate_by_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league-wide beat rates by number of absent regulars on a team and its opponent."""
    views = Views.of(spark, data_dir)
    return absences.compute_beat_rate_by_absences(views.graded, views.shortfall)


def line_move_by_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line movement and opening and closing beat rates by number of absent regulars."""
    views = Views.of(spark, data_dir)
    line_moves = lines.get_opening_closing_lines(views.updates, views.events)
    return absences.compute_line_move_by_absences(
        views.graded, views.shortfall, line_moves
    )


def backtest_availability_bets(
    spark: SparkSession, data_dir: str, min_games: int = 5
) -> DataFrame:
    """Backtest betting on both teams' absences, using only what was known before each game."""
    views = Views.of(spark, data_dir)
    return backtest.availability_bets(views.sides, views.appearances, min_games)


def teammate_pair_beat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's beat rate when both, one or neither of two teammates played."""
    views = Views.of(spark, data_dir)
    return teammates.compute_pair_beat_rate(
        views.graded, views.appearances, views.games
    )


def teammate_output_without_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare teammates' minutes and points with and without each player."""
    views = Views.of(spark, data_dir)
    return teammates.compute_teammate_splits(views.appearances, views.games)
