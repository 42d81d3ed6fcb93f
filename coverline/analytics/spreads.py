"""Evaluate game results against stored betting lines: grades, beat rates and returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverline.analytics.matching import MATCH_KEY, deduplicate_events
from coverline.analytics.schedule import (
    TEAM_GAME_KEY,
    TEAM_SEASON_KEY,
    explode_game_sides,
    build_season_timeline,
    explode_team_games,
    join_team_stats,
)
from coverline.functions.betting import (
    beat_record_aggs,
    grade_cover_margin,
    implied_probability,
    payout,
    compute_win_rate,
    usable_price,
)
from coverline.functions.columns import finite
from coverline.functions.probability import binomial_quantile
from coverline.operators.skew import hint_shuffle_join
from coverline.sources.schemas import ODDS_VALUES

GRADE_COLUMNS = [
    "game_id",
    "team_id",
    "team_type",
    "event_id",
    "game_date",
    "season",
    "spread_line",
    "margin",
    "cover_margin",
    "grade",
]


def build_priced_sides(
    games: DataFrame, events: DataFrame, odds: DataFrame, team_logs: DataFrame
) -> DataFrame:
    """Return one row per game and team with its odds, score and grade, each null if unknown.

    The feeds are joined only here; the reports below filter and aggregate the result.
    """
    games_with_events = games.join(
        hint_shuffle_join(deduplicate_events(events)), MATCH_KEY, "left"
    )
    return (
        explode_game_sides(join_team_stats(games_with_events, team_logs, how="left"))
        .join(hint_shuffle_join(odds), ["event_id", "team_type"], "left")
        .selectExpr(
            "game_id",
            "team_id",
            "opponent_id",
            "team_type",
            "game_et",
            "game_date",
            "season",
            "event_id",
            *(f"nanvl({name}, NULL) AS {name}" for name in ODDS_VALUES),
            "own.pts",
            "opponent.pts AS opponent_pts",
            "bigint(own.pts) - opponent.pts AS margin",
        )
        .withColumn("cover_margin", F.col("margin") + finite("spread_line"))
        .withColumn("grade", grade_cover_margin("cover_margin"))
    )


def filter_graded_sides(sides: DataFrame) -> DataFrame:
    """Filter ``build_priced_sides`` output to rows with both a final score and a spread."""
    return sides.filter("cover_margin IS NOT NULL")


def compute_team_beat_rate(graded_sides: DataFrame) -> DataFrame:
    """Compute each team's record against the spread per season."""
    return graded_sides.groupBy(*TEAM_SEASON_KEY).agg(*beat_record_aggs())


def compute_beat_rate_splits(graded_sides: DataFrame) -> DataFrame:
    """Compute beat rates by season, venue and favourite/underdog status, with all subtotals."""
    standing_expr = """CASE WHEN spread_line < 0 THEN 'favourite'
                       WHEN spread_line > 0 THEN 'underdog' ELSE 'even' END"""
    return (
        graded_sides.withColumn("standing", F.expr(standing_expr))
        .cube("season", "team_type", "standing")
        .agg(*beat_record_aggs())
        .fillna("ALL")
    )


def compute_beat_rate_by_rest(
    graded_sides: DataFrame, games: DataFrame, max_rest_days: int = 3
) -> DataFrame:
    """Compute beat rates by rest days since the team's previous game of the season, graded or not."""
    rest_days_expr = (
        f"least(greatest(datediff(game_date, last_played) - 1, 0), {max_rest_days:d})"
    )
    team_rest_days = (
        build_season_timeline(games)
        .annotate(explode_team_games(games), previous={"last_played": "game_date"})
        .filter("last_played IS NOT NULL")
        .selectExpr(*TEAM_GAME_KEY, f"{rest_days_expr} AS rest_days")
    )
    sides_with_rest = graded_sides.join(
        hint_shuffle_join(team_rest_days), TEAM_GAME_KEY
    )
    return sides_with_rest.groupBy("team_type", "rest_days").agg(*beat_record_aggs())


def rolling_team_form(
    graded_sides: DataFrame, games: DataFrame, lookback: int = 10
) -> DataFrame:
    """Compute each team's pre-game cover streak and record over its last ``lookback`` graded games."""
    season_window = build_season_timeline(games)
    numbered = season_window.annotate(graded_sides, earlier_sum={"game_no": F.lit(1)})
    with_last_miss = season_window.annotate(
        numbered, previous={"last_miss": F.expr("if(grade = 'cover', NULL, game_no)")}
    )
    # The rolling window is partitioned by block. Copy each block's last games into the next as overlap.
    block_size = 100 * lookback
    current_block = f"game_no DIV {block_size}"
    next_block = f"(game_no + {lookback}) DIV {block_size}"
    rolling_window = (
        Window.partitionBy(*TEAM_SEASON_KEY, "block")
        .orderBy("game_no")
        .rowsBetween(-lookback, -1)
    )
    covers, losses = (
        F.expr(f"count_if(grade = '{grade}')").over(rolling_window)
        for grade in ("cover", "loss")
    )
    return (
        with_last_miss.withColumn(
            "block", F.expr(f"explode(sequence({current_block}, {next_block}))")
        )
        .withColumns(
            {
                "prior_beat_rate": compute_win_rate(covers, losses),
                "prior_mean_cover_margin": F.avg("cover_margin").over(rolling_window),
            }
        )
        .filter(f"block = {current_block}")
        .selectExpr(
            *TEAM_GAME_KEY,
            "season",
            f"int(least(game_no, {lookback})) AS prior_games",
            "prior_beat_rate",
            "prior_mean_cover_margin",
            "int(game_no - coalesce(last_miss + 1, 0)) AS cover_streak",
        )
    )


def compute_beat_rate_intervals(
    beat_rates: DataFrame, confidence: float = 0.9
) -> DataFrame:
    """Compute a bootstrap confidence interval for each rate from ``compute_team_beat_rate``.

    When games are resampled with replacement, the cover count is binomial, so the bounds are exact
    quantiles of that distribution and no sampling is needed.
    """
    tail_prob = (1 - confidence) / 2
    decided_games = F.expr("covers + losses")
    lower, upper = (
        binomial_quantile(decided_games, "beat_rate", q) / decided_games
        for q in (tail_prob, 1 - tail_prob)
    )
    return beat_rates.filter("beat_rate IS NOT NULL").select(
        *TEAM_SEASON_KEY,
        decided_games.alias("decided"),
        "beat_rate",
        lower.alias("rate_low"),
        upper.alias("rate_high"),
    )


def compute_team_over_rate(sides: DataFrame) -> DataFrame:
    """Compute how often each team's games went over the total points line, per season."""
    overs = F.expr("count_if(excess > 0)")
    unders = F.expr("count_if(excess < 0)")
    over_margin = F.expr("bigint(pts) + opponent_pts") - finite("total_points_line")
    return (
        sides.withColumn("excess", over_margin)
        .filter("excess IS NOT NULL")
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.expr("count(*) AS games"),
            overs.alias("overs"),
            F.expr("count_if(excess = 0) AS pushes"),
            unders.alias("unders"),
            compute_win_rate(overs, unders).alias("over_rate"),
            F.expr("avg(excess) AS mean_excess"),
        )
    )


def compute_flat_stake_returns(sides: DataFrame) -> DataFrame:
    """Compute spread and moneyline returns from staking one unit per game on each team."""
    bets = sides.selectExpr(
        *TEAM_SEASON_KEY,
        """stack(2, 'Spread', odds_spread, cover_margin,
                    'Moneyline', odds_moneyline, double(margin))
           AS (market, price, won_by)""",
    ).filter(usable_price("price").isNotNull() & F.col("won_by").isNotNull())
    profit = F.when(F.col("won_by") > 0, payout("price")).otherwise(F.signum("won_by"))
    return bets.groupBy(*TEAM_SEASON_KEY, "market").agg(
        F.expr("count(*) AS bets"),
        F.expr("count_if(won_by > 0) AS wins"),
        F.round(F.sum(profit), 9).alias("profit"),
        F.round(F.avg(profit), 9).alias("return_per_bet"),
    )


def compute_moneyline_calibration(sides: DataFrame) -> DataFrame:
    """Compare home win rates with no-vig moneyline implied probabilities, in ten equal-width bins."""
    return (
        sides.filter("margin IS NOT NULL")
        .withColumn("implied", implied_probability(usable_price("odds_moneyline")))
        .groupBy("game_id")
        .agg(
            F.expr("max(implied) FILTER (WHERE team_type = 'Home') AS home"),
            F.expr("max(implied) FILTER (WHERE team_type = 'Away') AS away"),
            F.expr("count_if(team_type = 'Home' AND margin > 0) AS home_wins"),
        )
        .filter("home IS NOT NULL AND away IS NOT NULL")
        .withColumn("chance", F.expr("home / (home + away)"))
        .groupBy(F.expr("int(least(floor(round(10 * chance, 9)), 9)) AS band"))
        .agg(
            F.expr("count(*) AS games"),
            F.expr("avg(chance) AS mean_probability"),
            F.expr("avg(home_wins) AS home_win_rate"),
            F.expr("avg(home + away - 1) AS mean_overround"),
        )
    )
