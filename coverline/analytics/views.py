"""Warehouse tables and derived views shared across reports."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from coverline.analytics import rosters, schedule, spreads
from coverline.sources import schemas
from coverline.sources.warehouse import Warehouse


class Views:
    """Lazy DataFrames over a warehouse. Each table is opened on first access."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Views":
        """Create views over a warehouse folder or a folder of ``<table>.parquet`` inputs."""
        return cls(Warehouse(spark, path))

    @cached_property
    def book_payloads(self) -> DataFrame:
        """Raw sportsbook responses."""
        return self.warehouse.read(schemas.BOOK_PAYLOADS)

    @cached_property
    def stats_payloads(self) -> DataFrame:
        """Raw league responses."""
        return self.warehouse.read(schemas.STATS_PAYLOADS)

    @cached_property
    def updates(self) -> DataFrame:
        """The log of odds updates."""
        return self.warehouse.read(schemas.ODDS_UPDATES)

    @cached_property
    def slug_fixes(self) -> DataFrame:
        """Lookup table of sportsbook slug corrections."""
        return self.warehouse.read(schemas.SLUG_FIXES)

    @cached_property
    def events(self) -> DataFrame:
        """Sportsbook events."""
        return self.warehouse.read(schemas.BOOK_EVENTS)

    @cached_property
    def odds(self) -> DataFrame:
        """The latest pre-game odds for each side of an event."""
        return self.warehouse.read(schemas.TEAM_ODDS)

    @cached_property
    def games(self) -> DataFrame:
        """The schedule with the date and season columns that every ``games`` argument expects."""
        return schedule.add_game_dates(self.warehouse.read(schemas.LEAGUE_GAMES))

    @cached_property
    def team_logs(self) -> DataFrame:
        """Team box scores."""
        return self.warehouse.read(schemas.TEAM_GAME_LOGS)

    @cached_property
    def player_logs(self) -> DataFrame:
        """Player box scores."""
        return self.warehouse.read(schemas.PLAYER_GAME_LOGS)

    @cached_property
    def sides(self) -> DataFrame:
        """One row per game and team, with odds and scores where available."""
        return spreads.build_priced_sides(
            self.games, self.events, self.odds, self.team_logs
        )

    @cached_property
    def graded(self) -> DataFrame:
        """The sides that could be graded against the spread."""
        return spreads.filter_graded_sides(self.sides)

    @cached_property
    def appearances(self) -> DataFrame:
        """Player logs for scheduled games in which the player recorded playing time."""
        return rosters.appearances(self.games, self.player_logs)

    @cached_property
    def roster(self) -> DataFrame:
        """Each team's roster per game, with player availability."""
        return rosters.build_game_rosters(
            schedule.explode_team_games(self.games), self.appearances
        )

    @cached_property
    def known_roster(self) -> DataFrame:
        """Rosters for the games in which the team's lineup is known."""
        return rosters.known_roster(self.games, self.appearances)

    @cached_property
    def shortfall(self) -> DataFrame:
        """Absence counts and missing minutes per game and team."""
        return rosters.compute_lineup_shortfall(self.roster)
