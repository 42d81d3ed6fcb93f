"""Test that forecasts beat a constant baseline on held-out games and have no target leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from coverline.plans import fits, players
from tests import building as b
from tests import unruly
from tests.comparing import assert_tables_equal, collect_sorted_rows


def test_cover_model_beats_chance_on_auc_and_log_loss(spark, large):
    predictions = fits.cover_probability_model(spark, large).toPandas()
    covers = predictions.covered.sum()
    losses = (~predictions.covered).sum()
    rank_sum = predictions.p_cover.rank()[predictions.covered].sum()
    auc = (rank_sum - covers * (covers + 1) / 2) / (covers * losses)
    assert len(predictions) >= 1000
    assert auc >= 0.54
    assert -np.log(
        np.where(predictions.covered, predictions.p_cover, 1 - predictions.p_cover)
    ).mean() < np.log(2)


def test_total_points_model_beats_historical_mean(spark, large):
    train_games = pd.read_parquet(f"{large}/league_games.parquet").query(
        "game_et < '2022-09-01'"
    )
    logs = pd.read_parquet(f"{large}/team_game_logs.parquet")
    historical_mean = (
        logs[logs.game_id.isin(train_games.game_id)]
        .groupby("game_id")
        .pts.sum(min_count=2)
        .mean()
    )
    predictions = fits.total_points_model(spark, large).toPandas()
    model_error = np.linalg.norm(predictions.total_pts - predictions.predicted_pts)
    baseline_error = np.linalg.norm(predictions.total_pts - historical_mean)
    assert len(predictions) >= 1000
    assert model_error <= 0.98 * baseline_error


def test_availability_model_beats_constant_baseline_and_skips_only_first_games(
    spark, medium
):
    predictions = fits.player_availability_model(spark, medium).toPandas()
    labeled_df = players.player_availability(spark, medium).join(
        players.lineup_shortfall(spark, medium), ["game_id", "team_id"], "left_semi"
    )
    holdout = labeled_df.where("game_date >= '2022-09-01'").toPandas()
    assert (
        len(predictions) == holdout.duplicated(["season", "team_id", "player_id"]).sum()
    )
    assert (
        (predictions.p_available - predictions.available) ** 2
    ).mean() <= 0.9 * predictions.available.var(ddof=0)


@pytest.mark.parametrize(
    ("model", "forecast"),
    [
        (fits.cover_probability_model, "p_cover"),
        (fits.total_points_model, "predicted_pts"),
    ],
)
def test_current_and_future_results_do_not_leak_into_forecasts(folder, model, forecast):
    unruly.populate_tables(folder, seed=3)
    games = pd.read_parquet(f"{folder.path}/league_games.parquet")
    cutoff = pd.Timestamp("2023-09-08 19:30")
    game_ids_through_cutoff = list(games.game_id[games.game_et <= cutoff])
    assert (games.game_et == cutoff).any()

    def get_predictions():
        predictions_df = folder.run(model, first_day=pd.Timestamp("2023-09-01").date())
        return (
            predictions_df.where(predictions_df.game_id.isin(game_ids_through_cutoff))
            .select("game_id", forecast)
            .toArrow()
        )

    before = get_predictions()
    for table in ("team_game_logs", "player_game_logs"):
        logs = pd.read_parquet(f"{folder.path}/{table}.parquet")
        logs.loc[
            logs.game_id.isin(games.game_id[games.game_et >= cutoff]), ["pts", "poss"]
        ] += 40
        folder.put(**{table: logs.to_dict("records")})
    assert before.num_rows > 10
    assert_tables_equal(get_predictions(), before)


def test_current_and_future_lineups_do_not_leak_into_forecasts(folder):
    def get_predictions(plays_from_cutoff):
        logs = [
            b.make_player_log(n, 1, player, 5 * player + n % 3)
            for n in range(40)
            for player in range(1, 8)
            if player == 1 or (plays_from_cutoff if n >= 30 else (n * player) % 7 < 5)
        ]
        folder.put(
            league_games=[b.game(n, day=n) for n in range(40)], player_game_logs=logs
        )
        predictions_df = folder.run(
            fits.player_availability_model, first_day=date(2023, 1, 24)
        )
        return predictions_df.where("game_id <= '0030'").drop("available").toArrow()

    before = get_predictions(plays_from_cutoff=True)
    assert before.num_rows == 77 and len(before["p_available"].unique()) > 10
    assert_tables_equal(get_predictions(plays_from_cutoff=False), before)


def test_models_predict_without_prior_seasons(folder):
    folder.put(
        league_games=[b.game(1), b.game(2, day=2)],
        book_events=[b.event(1)],
        team_odds=[b.odds(1, "Home", 1.5)],
        team_game_logs=[b.make_team_log(1, 1), b.make_team_log(1, 2)],
        player_game_logs=[b.make_player_log(1, 1, 10), b.make_player_log(2, 1, 11)],
    )
    assert collect_sorted_rows(folder.run(fits.cover_probability_model), "p_cover") == [
        (0.5,)
    ]
    assert collect_sorted_rows(folder.run(fits.player_availability_model)) == [
        ("0002", 1, 10, False, 0.5)
    ]
    assert np.isfinite(folder.run(fits.total_points_model).first().predicted_pts)
