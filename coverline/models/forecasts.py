"""Forecasts trained on games before a cutoff date and scored on games from that date onwards.

Features use only data available at tip-off, so each model can be evaluated without leakage.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.analytics.rosters import build_player_timeline
from coverline.analytics.schedule import (
    GAME_ORDER,
    TEAM_GAME_KEY,
    TEAM_SEASON_KEY,
    explode_game_sides,
    join_team_stats,
)
from coverline.models.learning import fit_logistic_regression, fit_linear_regression
from coverline.operators.skew import SkewAwareWindow
from coverline.scratch import materialize

# Smooth each team's scoring history with this many pseudo-games at the league average.
_PRIOR_GAMES = 8


def predict_cover_probability(
    graded_games: DataFrame, shortfall: DataFrame, cutoff_date: date
) -> DataFrame:
    """Predict the home team's cover probability from the difference in the teams' absences.

    If either lineup is unknown, the difference is treated as zero.
    """
    absence_cols = ("missing_mins", "absent_regulars", "absent_players")
    absences = shortfall.selectExpr(
        *TEAM_GAME_KEY, f"struct({', '.join(absence_cols)}) AS home"
    )
    games = (
        graded_games.filter("team_type = 'Home' AND grade != 'push'")
        .selectExpr(
            *TEAM_GAME_KEY, "opponent_id", "game_date", "grade = 'cover' AS covered"
        )
        .join(absences, TEAM_GAME_KEY, "left")
        .join(
            absences.toDF("game_id", "opponent_id", "away"),
            ["game_id", "opponent_id"],
            "left",
        )
    )
    train_df, test_df = _train_test_split(games, cutoff_date)
    features = [f"coalesce(home.{name} - away.{name}, 0)" for name in absence_cols]
    p_cover = fit_logistic_regression(train_df, "covered", features, shrinkage=0.02)
    return test_df.select("game_id", "game_date", "covered", p_cover.alias("p_cover"))


def predict_total_points(
    games: DataFrame, team_logs: DataFrame, cutoff_date: date
) -> DataFrame:
    """Predict each game's total points from both teams' scoring and pace in earlier games."""
    team_games = materialize(
        explode_game_sides(
            join_team_stats(games, team_logs, ("pts", "poss"))
        ).selectExpr(
            *TEAM_SEASON_KEY,
            *GAME_ORDER,
            "game_date",
            "bigint(own.pts) + opponent.pts AS total_pts",
            "if(own.poss > 0, own.poss, NULL) AS poss",
        )
    )
    mean_pts, mean_poss = (
        team_games.filter(F.col("game_date") < cutoff_date)
        .selectExpr("coalesce(avg(total_pts), 0)", "coalesce(avg(poss), 0)")
        .first()
    )
    # Aggregate by tip-off time so a team's simultaneous games don't leak into each other's history.
    history = team_games.groupBy(*TEAM_SEASON_KEY, "game_et").agg(
        F.expr("count(*) AS games"),
        F.expr(f"sum(total_pts - {mean_pts}D) AS pts"),
        F.expr(f"sum(poss - {mean_poss}D) AS pace"),
    )
    partition_keys = {"ever": ["team_id"], "season": TEAM_SEASON_KEY}
    for scope, keys in partition_keys.items():
        running_sums = {f"{scope}_{name}": name for name in ("games", "pts", "pace")}
        history = SkewAwareWindow(team_games, keys, ["game_et"]).annotate(
            history, earlier_sum=running_sums
        )
    features = {
        f"{scope}_{name}": f"sum({scope}_{name} / ({scope}_games + {_PRIOR_GAMES}))"
        for scope in partition_keys
        for name in ("pts", "pace")
    }
    matchups = (
        team_games.join(history, [*TEAM_SEASON_KEY, "game_et"])
        .groupBy("game_id", "game_date", "total_pts")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in features.items()))
    )
    train_df, test_df = _train_test_split(matchups, cutoff_date)
    prediction = fit_linear_regression(
        train_df, "total_pts", list(features), shrinkage=1.0
    )
    return test_df.select(
        "game_id", "game_date", "total_pts", prediction.alias("predicted_pts")
    )


def predict_availability(roster: DataFrame, cutoff_date: date) -> DataFrame:
    """Predict the probability that a player appears, from their role and recent absences.

    ``roster`` must contain only games with known lineups. A player's first game for a team is
    excluded, since it is what puts them on the roster. Role and time out interact with missing the
    previous game: a starter who missed it is probably injured, while a reserve probably is not.
    """
    output_cols = [*TEAM_GAME_KEY, "player_id", "available"]
    timeline = build_player_timeline(roster)
    lag_features = {
        "was_out": F.expr("int(NOT available)"),
        "role": F.expr("ln(1 + mean_mins)"),
        "last_played": F.expr("if(available, game_date, NULL)"),
    }
    counts = {"played": F.expr("int(available)"), "listed": F.lit(1)}
    history = timeline.annotate(
        roster, previous=lag_features, earlier_sum=counts, within=["team_id"]
    )
    examples = (
        timeline.annotate(
            history, previous={"was_out_before": "was_out"}, within=["team_id"]
        )
        .filter("listed > 0")
        .fillna({"was_out_before": 0})
        .selectExpr(
            *output_cols,
            "game_date",
            *lag_features,
            "was_out_before",
            "played / listed AS share",
        )
    )
    train_df, test_df = _train_test_split(examples, cutoff_date)
    base_features = ["role", "share", "was_out_before"]
    log_days_out = "ln(1 + coalesce(datediff(game_date, last_played), 0))"
    features = [
        *base_features,
        *(f"was_out * {term}" for term in ("1", log_days_out, *base_features)),
    ]
    p_available = fit_logistic_regression(
        train_df, "available", features, shrinkage=0.001
    )
    return test_df.select(*output_cols, p_available.alias("p_available"))


def _train_test_split(
    examples: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Materialize the examples, then split into train (before ``cutoff_date``) and test sets."""
    examples = materialize(examples)
    is_train = F.col("game_date") < cutoff_date
    return examples.filter(is_train), examples.filter(~is_train)
