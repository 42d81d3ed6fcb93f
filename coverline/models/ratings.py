"""Team ratings from game results, and player impact estimates from missed games."""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverline.analytics.rosters import get_known_lineups, build_game_rosters
from coverline.analytics.schedule import (
    GAME_ORDER,
    TEAM_GAME_KEY,
    TEAM_SEASON_KEY,
    explode_game_sides,
    join_team_stats,
)
from coverline.functions.dates import season_start, week_number, week_start
from coverline.operators.ridge import fit_ridge
from coverline.scratch import materialize

AVERAGE_POWER_RATING = 100
INITIAL_ELO = 1500
ELO_SCALE = 400

# Number of weeks chained into one query plan before the ratings are materialized.
_WEEKS_PER_QUERY = 4


def compute_power_ratings(
    games: DataFrame, team_logs: DataFrame, tolerance: float = 0.004
) -> DataFrame:
    """Compute each team's per-season strength in points, adjusted for home advantage and opponents.

    Strength is the mean of adjusted margin plus opponent strength, with one pseudo-game at zero.
    This is equivalent to a ridge regression of margins on teams with a penalty of 1.
    """
    team_games = explode_game_sides(join_team_stats(games, team_logs)).selectExpr(
        "game_id",
        *TEAM_SEASON_KEY,
        "if(team_type = 'Home', 1, -1) AS value",
        "bigint(home.pts) - away.pts AS home_margin",
    )
    season_means = team_games.groupBy("season").agg(
        F.expr("avg(home_margin) AS home_edge")
    )
    home_advantage = F.broadcast(materialize(season_means))
    design_matrix = team_games.join(home_advantage, "season").withColumn(
        "target", F.expr("home_margin - home_edge")
    )
    strengths = fit_ridge(
        design_matrix, "game_id", TEAM_SEASON_KEY, penalty=1, tolerance=tolerance
    )
    return strengths.join(home_advantage, "season").selectExpr(
        *TEAM_SEASON_KEY,
        "observations AS games",
        "home_edge",
        f"{AVERAGE_POWER_RATING} + weight AS rating",
    )


def estimate_player_impact(
    graded_games: DataFrame,
    appearances: DataFrame,
    penalty: float = 50,
    tolerance: float = 0.008,
) -> DataFrame:
    """Estimate the cover margin lost to each player's absence, controlling for other absences.

    Fits a ridge regression of the home team's cover margin on absence indicators for both teams.
    """
    lineups = get_known_lineups(appearances)
    team_games = (
        graded_games.filter("team_type = 'Home'")
        .join(lineups, TEAM_GAME_KEY)
        .join(lineups.toDF("game_id", "opponent_id"), ["game_id", "opponent_id"])
        .selectExpr(
            *GAME_ORDER,
            "season",
            "cover_margin AS target",
            "stack(2, team_id, -1, opponent_id, 1) AS (team_id, value)",
        )
    )
    design_matrix = build_game_rosters(team_games, appearances).filter("NOT available")
    return fit_ridge(design_matrix, "game_id", ["player_id"], penalty, tolerance).toDF(
        "player_id", "games_absent", "impact"
    )


def compute_elo_ratings(
    games: DataFrame, team_logs: DataFrame, k_factor: float = 20
) -> DataFrame:
    """Compute each team's Elo rating before and after every week in which it played.

    Weeks are sequential but seasons are independent, so each iteration processes the same week for
    all seasons and teams. Iterations are bounded by the weeks in a year, regardless of data volume.
    Results are materialized every few weeks, and only the ratings are carried forward.
    """
    matchups = materialize(
        explode_game_sides(join_team_stats(games, team_logs))
        .withColumn("week_start", week_start("game_date"))
        .withColumn(
            "week", week_number("game_date") - week_number(season_start("game_date"))
        )
        .groupBy("week", "week_start", *TEAM_SEASON_KEY, "opponent_id")
        .agg(
            F.expr("count(*) AS games"),
            F.expr(
                "sum((1 + sign(bigint(opponent.pts) - own.pts)) / 2) AS opponent_score"
            ),
        )
        .sortWithinPartitions("week")
    )
    weeks = sorted(row.week for row in matchups.select("week").distinct().collect())
    entry_schema = "struct<week_start date, games bigint, rating_before double, rating_after double>"
    ratings = (
        matchups.select(*TEAM_SEASON_KEY)
        .distinct()
        .selectExpr("*", f"{INITIAL_ELO}D AS rating")
    )
    batch_results = []
    for week_batch in list(batched(weeks, _WEEKS_PER_QUERY)) or [()]:
        ratings = ratings.withColumn(
            "unwritten", F.expr(f"CAST(array() AS array<{entry_schema}>)")
        )
        for week in week_batch:
            ratings = _apply_weekly_elo_update(
                ratings, matchups.filter(f"week = {week}"), k_factor
            )
        ratings = materialize(ratings)
        batch_results.append(ratings.selectExpr(*TEAM_SEASON_KEY, "inline(unwritten)"))
    return reduce(DataFrame.union, batch_results)


def _apply_weekly_elo_update(
    ratings: DataFrame, matchups: DataFrame, k_factor: float
) -> DataFrame:
    """Update Elo by message passing: teams keep their state and send their rating to opponents."""
    messages = (
        ratings.join(matchups, TEAM_SEASON_KEY, "left")
        .selectExpr(
            "season",
            """stack(2, team_id, rating, unwritten, NULL,
                        opponent_id, NULL, NULL,
                        struct(week_start, games, opponent_score AS score, rating AS against))
               AS (team_id, rating, unwritten, met)""",
        )
        .filter("team_id IS NOT NULL")
        .withColumn(
            "rating", F.expr("max(rating)").over(Window.partitionBy(*TEAM_SEASON_KEY))
        )
    )
    expected_score = f"met.games / (1 + pow(10, (met.against - rating) / {ELO_SCALE}))"
    week_sql = f"""struct(
        max(met.week_start) AS week_start, sum(met.games) AS games, max(rating) AS rating_before,
        max(rating) + {k_factor} * coalesce(sum(met.score - {expected_score}), 0) AS rating_after)"""
    return (
        messages.groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.expr(f"{week_sql} AS week"),
            F.expr("any_value(unwritten, true) AS unwritten"),
        )
        .selectExpr(
            *TEAM_SEASON_KEY,
            "week.rating_after AS rating",
            "if(week.games IS NULL, unwritten, array_append(unwritten, week)) AS unwritten",
        )
    )
