"""Team and player season rates. Each is a ratio of season totals, so longer games weigh more."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.analytics.rosters import PLAYER_SEASON_KEY
from coverline.analytics.schedule import (
    TEAM_SEASON_KEY,
    explode_game_sides,
    join_team_stats,
)

REGULATION_MINUTES = 48
PER_POSSESSION_STATS = ("pts", "fg3a", "reb", "ast", "stl", "blk")

# Standard estimate of the fraction of free throws that end a possession.
_SHOTS_PER_FREE_THROW = 0.44


def compute_team_efficiency(games: DataFrame, team_logs: DataFrame) -> DataFrame:
    """Compute pace, offensive and defensive ratings, eFG% and OREB% per team and season."""
    stats = ("pts", "poss", "mins", "fgm", "fga", "fg3m", "oreb", "dreb")
    game_stats = join_team_stats(
        games, team_logs.filter("poss > 0 AND mins > 0"), stats
    )
    ratios = {
        "pace": (f"{REGULATION_MINUTES} * sum(own.poss)", "sum(own.mins)"),
        "off_rating": ("100 * sum(own.pts)", "sum(own.poss)"),
        "def_rating": ("100 * sum(opponent.pts)", "sum(opponent.poss)"),
        "effective_fg": ("sum(own.fgm) + 0.5D * sum(own.fg3m)", "sum(own.fga)"),
        "oreb_share": ("sum(own.oreb)", "sum(own.oreb) + sum(opponent.dreb)"),
    }
    return (
        explode_game_sides(game_stats)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.expr("count(*) AS games"),
            *(
                F.expr(f"try_divide({numerator}, {denominator}) AS {name}")
                for name, (numerator, denominator) in ratios.items()
            ),
        )
    )


def compute_player_season_rates(appearances: DataFrame) -> DataFrame:
    """Compute each player's season stats per 100 possessions, across all their teams."""
    true_shot_attempts = f"sum(fga) + {_SHOTS_PER_FREE_THROW}D * sum(fta)"
    return (
        appearances.filter("poss > 0")
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.expr("count(*) AS games"),
            F.expr("sum(mins) AS total_mins"),
            F.expr("sum(poss) AS total_poss"),
            *(
                F.expr(f"100 * sum({stat}) / sum(poss) AS {stat}_100")
                for stat in PER_POSSESSION_STATS
            ),
            F.expr(
                f"try_divide(sum(pts), 2 * ({true_shot_attempts})) AS true_shooting"
            ),
        )
    )
