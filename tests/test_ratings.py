"""Tests for iterative ratings, checked against single-node reference implementations."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from coverline.plans import fits, players, teams


@pytest.fixture
def results(unruly_league):
    """Return results for games between two distinct teams that both have a game log."""
    schedule_pdf = pd.read_parquet(f"{unruly_league}/league_games.parquet")
    logs_pdf = pd.read_parquet(f"{unruly_league}/team_game_logs.parquet")
    games_pdf = schedule_pdf.query("home_team_id != away_team_id")
    points = logs_pdf.set_index(["game_id", "team_id"]).pts
    for side in ("home", "away"):
        games_pdf = games_pdf.join(
            points.rename(side), ["game_id", f"{side}_team_id"], how="inner"
        )
    start_years = games_pdf.game_et.dt.year - (games_pdf.game_et.dt.month < 9)
    return games_pdf.assign(
        season=[f"{year}-{(year + 1) % 100}" for year in start_years],
        week=games_pdf.game_et.dt.to_period("W").dt.start_time.dt.date,
        margin=games_pdf.home - games_pdf.away,
    )


def test_power_ratings_match_linear_system_solution(spark, unruly_league, results):
    actual_pdf = fits.team_power_ratings(spark, unruly_league).toPandas()
    assert set(actual_pdf.season) == set(results.season)
    for season, games_pdf in results.groupby("season"):
        ratings_pdf = actual_pdf[actual_pdf.season == season].set_index("team_id")
        coefficients = pd.DataFrame(
            np.eye(len(ratings_pdf)), ratings_pdf.index, ratings_pdf.index
        )
        margins = pd.Series(0.0, ratings_pdf.index)
        for game in games_pdf.itertuples():
            home, away = game.home_team_id, game.away_team_id
            for team, opponent, sign in ((home, away, 1), (away, home, -1)):
                coefficients.loc[team, [team, opponent]] += [1, -1]
                margins[team] += sign * (game.margin - games_pdf.margin.mean())
        strengths = np.linalg.solve(coefficients, margins)
        assert list(ratings_pdf.rating) == pytest.approx(100 + strengths, abs=0.004)
        assert list(ratings_pdf.games) == list(np.diag(coefficients) - 1)
        assert ratings_pdf.home_edge.to_numpy() == pytest.approx(
            games_pdf.margin.mean()
        )


def test_elo_matches_sequential_weekly_updates(spark, unruly_league, results):
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for (season, week), games_pdf in results.groupby(["season", "week"]):
        residuals = defaultdict(list)
        for game in games_pdf.itertuples():
            home, away = game.home_team_id, game.away_team_id
            for team, opponent, margin in (
                (home, away, game.margin),
                (away, home, -game.margin),
            ):
                expected_score = 1 / (
                    1
                    + 10 ** ((ratings[season, opponent] - ratings[season, team]) / 400)
                )
                residuals[team].append((1 + np.sign(margin)) / 2 - expected_score)
        for team, team_residuals in residuals.items():
            rating_before = ratings[season, team]
            ratings[season, team] += 20 * sum(team_residuals)
            rating_after = ratings[season, team]
            expected[season, team, week] = pytest.approx(
                (len(team_residuals), rating_before, rating_after), rel=1e-12
            )
    actual = fits.elo_ratings(spark, unruly_league).collect()
    assert {row[:3]: row[3:] for row in actual} == expected


def test_player_impacts_match_closed_form_ridge_solution(spark, unruly_league):
    lineup_counts = (
        players.lineup_shortfall(spark, unruly_league).toPandas().game_id.value_counts()
    )
    games_pdf = (
        teams.grade_spreads(spark, unruly_league).where("team_type = 'Home'").toPandas()
    )
    games_pdf = games_pdf[
        games_pdf.game_id.isin(lineup_counts[lineup_counts == 2].index)
    ].set_index("game_id")
    absences_pdf = (
        players.player_availability(spark, unruly_league)
        .where("NOT available")
        .toPandas()
    )
    absences_pdf = absences_pdf.join(
        games_pdf.team_id.rename("home"), "game_id", how="inner"
    )
    signed_pdf = absences_pdf.assign(
        sign=np.where(absences_pdf.team_id == absences_pdf.home, -1, 1)
    )
    design_matrix = signed_pdf.pivot(
        index="game_id", columns="player_id", values="sign"
    ).fillna(0)
    normal_matrix = design_matrix.T @ design_matrix + 50 * np.eye(
        design_matrix.shape[1]
    )
    expected_impacts = np.linalg.solve(
        normal_matrix, design_matrix.T @ games_pdf.cover_margin[design_matrix.index]
    )

    actual_pdf = (
        fits.adjusted_player_impact(spark, unruly_league)
        .toPandas()
        .sort_values("player_id")
    )
    assert list(actual_pdf.player_id) == list(design_matrix.columns)
    assert list(actual_pdf.games_absent) == list(design_matrix.abs().sum())
    assert list(actual_pdf.impact) == pytest.approx(expected_impacts, abs=0.008)
