"""Walk-forward backtest of a betting strategy based on the past impact of player absences."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverline.analytics.rosters import MEMBERSHIP_KEY, build_game_rosters
from coverline.analytics.schedule import GAME_ORDER, TEAM_GAME_KEY, TEAM_SEASON_KEY
from coverline.functions.betting import payout, compute_win_rate, usable_price
from coverline.scratch import materialize

_PLAYER_DAY_KEY = [*MEMBERSHIP_KEY, "game_date"]
_SIDE_COLUMNS = ["opponent_id", "game_date", "grade", "odds_spread"]


def availability_bets(
    sides: DataFrame, appearances: DataFrame, min_games: int = 5
) -> DataFrame:
    """Simulate a one-unit spread bet on each team with a lower absence cost than its opponent.

    An absent player's cost is the gap between the team's beat rates with and without them on
    earlier days of the season, once both rates have at least ``min_games`` decided games. ``edge``
    is the opponent's cost minus the team's, so it never depends on the game's own score or on later
    games. ``season_profit`` is the season's cumulative profit up to and including the game date.
    """
    roster = materialize(
        build_game_rosters(
            sides.select(*TEAM_SEASON_KEY, *GAME_ORDER, *_SIDE_COLUMNS), appearances
        )
    )
    absence_costs = materialize(
        roster.join(
            _compute_prior_beat_rate_gaps(roster, min_games), _PLAYER_DAY_KEY, "left"
        )
        .groupBy(*TEAM_GAME_KEY, "season", *_SIDE_COLUMNS)
        .agg(
            F.expr("coalesce(sum(gap) FILTER (WHERE NOT available), 0) AS cost"),
            F.expr("any(available) AS lineup_known"),
        )
        .filter("lineup_known")
    )
    opponent_costs = absence_costs.select(*TEAM_GAME_KEY, "cost").toDF(
        "game_id", "opponent_id", "opponent_cost"
    )
    is_win = F.col("grade") == "cover"
    is_loss = F.col("grade") == "loss"
    bets = (
        absence_costs.join(opponent_costs, ["game_id", "opponent_id"])
        .withColumn("edge", F.expr("round(opponent_cost - cost, 9)"))
        .filter(
            F.expr("edge > 0 AND grade IS NOT NULL")
            & usable_price("odds_spread").isNotNull()
        )
        .withColumn(
            "profit",
            F.when(is_win, payout("odds_spread")).when(is_loss, -1.0).otherwise(0.0),
        )
    )
    cumulative_profit = F.sum(F.sum("profit")).over(
        Window.partitionBy("season").orderBy("game_date")
    )
    season_profit_by_day = bets.groupBy("season", "game_date").agg(
        F.round(cumulative_profit, 9).alias("season_profit")
    )
    return bets.join(season_profit_by_day, ["season", "game_date"]).select(
        *TEAM_GAME_KEY,
        "season",
        "game_date",
        "edge",
        "grade",
        "profit",
        "season_profit",
    )


def _compute_prior_beat_rate_gaps(roster: DataFrame, min_games: int) -> DataFrame:
    """Compute the beat rate ``gap`` as of the start of each day a player was absent.

    Requires at least ``min_games`` prior decided games both with and without the player.
    """
    count_exprs = {
        f"{grade}_{suffix}": f"count_if({condition} AND grade = '{grade}')"
        for suffix, condition in (("with", "available"), ("without", "NOT available"))
        for grade in ("cover", "loss")
    }
    # Aggregate by day first, which caps each player-season window partition at 366 rows.
    daily_counts = roster.groupBy(*_PLAYER_DAY_KEY).agg(
        F.expr("any(NOT available) AS absent"),
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
    )
    cumulative_window = Window.partitionBy(*MEMBERSHIP_KEY).orderBy("game_date")
    prior_counts = daily_counts.withColumns(
        {
            name: F.sum(name).over(cumulative_window) - F.col(name)
            for name in count_exprs
        }
    )
    sample_size = F.expr("least(cover_with + loss_with, cover_without + loss_without)")
    gap = compute_win_rate("cover_with", "loss_with") - compute_win_rate(
        "cover_without", "loss_without"
    )
    eligible_absences = prior_counts.filter(
        F.col("absent") & (sample_size >= min_games)
    )
    return eligible_absences.select(*_PLAYER_DAY_KEY, gap.alias("gap"))
