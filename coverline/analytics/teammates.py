"""Pairwise teammate reports.

Results are aggregated per pair, but self-joining each game's lineup would generate every pair once
per game. Instead, a team's season is split into blocks of 64 games, and each player's participation
in a block is encoded as bitmasks. A pair is generated once per block in which it shares games, and
those games are counted with bitwise operations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.analytics.rosters import build_game_rosters
from coverline.analytics.schedule import (
    TEAM_SEASON_KEY,
    build_season_timeline,
    explode_team_games,
)
from coverline.functions.betting import compute_win_rate
from coverline.operators.skew import hint_shuffle_join
from coverline.scratch import checkpoint

_BLOCK_KEY = [*TEAM_SEASON_KEY, "block"]


def compute_pair_beat_rate(
    graded_sides: DataFrame, player_appearances: DataFrame, games: DataFrame
) -> DataFrame:
    """Compute a team's beat rate for each pair of players when both, one or neither of them plays."""
    player_masks = checkpoint(
        build_game_rosters(_assign_game_bits(graded_sides, games), player_appearances)
        .groupBy(*_BLOCK_KEY, "player_id")
        .agg(
            F.expr("bit_or(if(available, bit, 0)) AS played"),
            F.expr("bit_or(if(available, 0, bit)) AS missed"),
            F.expr("bit_or(if(grade = 'cover', bit, 0)) AS covered"),
            F.expr("bit_or(if(grade = 'loss', bit, 0)) AS lost"),
        )
    )
    lineups_expr = """stack(4, 'both', a.played & b.played, 'only_a', a.played & b.missed,
                          'only_b', a.missed & b.played, 'neither', a.missed & b.missed)
                 AS (lineup, shared)"""
    return (
        player_masks.alias("a")
        .join(hint_shuffle_join(player_masks.alias("b")), _BLOCK_KEY)
        .filter("a.player_id < b.player_id")
        .selectExpr(
            *TEAM_SEASON_KEY,
            "a.player_id AS player_a",
            "b.player_id AS player_b",
            "a.covered",
            "a.lost",
            lineups_expr,
        )
        .filter("shared != 0")
        .groupBy(*TEAM_SEASON_KEY, "player_a", "player_b", "lineup")
        .agg(
            F.expr("sum(bit_count(shared)) AS games"),
            F.expr("sum(bit_count(shared & covered)) AS covers"),
            F.expr("sum(bit_count(shared & lost)) AS losses"),
        )
        .withColumn("beat_rate", compute_win_rate("covers", "losses"))
    )


def compute_teammate_splits(
    player_appearances: DataFrame, games: DataFrame
) -> DataFrame:
    """Compute each teammate's mean minutes and points in games with and without a player."""
    player_masks = checkpoint(
        build_game_rosters(
            _assign_game_bits(explode_team_games(games), games), player_appearances
        )
        .groupBy(*_BLOCK_KEY, "player_id")
        .agg(
            F.expr("bit_or(if(available, bit, 0)) AS played"),
            F.expr("bit_or(if(available, 0, bit)) AS missed"),
            F.expr("""collect_list(struct(bit, last_mins AS mins, last_pts AS pts))
                   FILTER (WHERE available) AS output"""),
        )
    )
    metrics = {"games": "count(*)", "mins": "avg(mins)", "pts": "avg(pts)"}
    split_aggs = [
        F.expr(f"{agg_expr} FILTER (WHERE bit & {mask} != 0) AS {name}_{suffix}")
        for name, agg_expr in metrics.items()
        for suffix, mask in (("with", "played"), ("without", "missed"))
    ]
    teammates = player_masks.selectExpr(
        *_BLOCK_KEY, "player_id AS teammate_id", "played AS on_court", "output"
    )
    return (
        player_masks.drop("output")
        .join(teammates, _BLOCK_KEY)
        .filter("player_id != teammate_id AND on_court & (played | missed) != 0")
        .selectExpr("*", "inline(output)")
        .groupBy(*TEAM_SEASON_KEY, "player_id", "teammate_id")
        .agg(*split_aggs)
        .filter("games_without > 0")
    )


def _assign_game_bits(team_games: DataFrame, games: DataFrame) -> DataFrame:
    """Assign each game in a team's season a ``block`` and a unique ``bit`` within that block."""
    numbered = build_season_timeline(games).annotate(
        team_games, earlier_sum={"game_no": F.lit(1)}
    )
    return numbered.selectExpr(
        "*", "game_no DIV 64 AS block", "shiftleft(1L, int(game_no % 64)) AS bit"
    )
