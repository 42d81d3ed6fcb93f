"""Tests for the player absence reports against hand-computed results for one short season."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from coverline.analytics.rosters import (
    MEMBERSHIP_KEY,
    build_game_rosters,
    count_roster_games,
)
from coverline.analytics.schedule import explode_team_games
from coverline.analytics.views import Views
from coverline.plans import players, teams
from coverline.plans.catalog import sql_definitions
from tests import building as b
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql


@pytest.fixture
def season(folder):
    """Team 1 hosts team 2 five times as a 3-point favourite: cover, loss, push, loss, cover.

    Player 10 misses games 2 and 4. Player 11 plays them all. Player 12 plays game 1, misses game 2,
    and plays for team 2 from game 3 on. Player 20 always plays for team 2.
    """
    margins = {1: 10, 2: -5, 3: 3, 4: 1, 5: 4}
    logs = [
        b.make_player_log(n, 1, 10, mins) for n, mins in {1: 30, 3: 20, 5: 40}.items()
    ]
    logs += [b.make_player_log(n, 1, 11, 10 * n, pts=n * n) for n in margins]
    logs += [
        b.make_player_log(n, team, 12, 8)
        for n, team in {1: 1, 3: 2, 4: 2, 5: 2}.items()
    ]
    return folder.put(
        league_games=[b.game(n, day=n) for n in margins],
        book_events=[b.event(n, day=n) for n in margins],
        team_odds=[b.odds(n, "Home", -3, -200, price=-125) for n in margins]
        + [b.odds(n, "Away", 3, 50, price=150) for n in margins],
        team_game_logs=[
            b.make_team_log(n, 1, 100 + margin) for n, margin in margins.items()
        ]
        + [b.make_team_log(n, 2, 100) for n in margins],
        player_game_logs=logs + [b.make_player_log(n, 2, 20) for n in margins],
    )


def test_beat_rates_with_an_absence_a_push_and_a_trade(season):
    assert collect_sorted_rows(season.run(players.beat_rate_by_availability)) == [
        ("2022-23", 1, 10, 3, 2, 0, 2, 0, 2, 1.0, 0.0, 1.0),
        ("2022-23", 1, 11, 5, 2, 2, 0, 0, 0, 0.5, None, None),
        ("2022-23", 1, 12, 1, 1, 0, 1, 0, 1, 1.0, 0.0, 1.0),
        ("2022-23", 2, 12, 3, 1, 1, 0, 0, 0, 0.5, None, None),
        ("2022-23", 2, 20, 5, 2, 2, 0, 0, 0, 0.5, None, None),
    ]


def test_shortfall_weights_absent_players_by_prior_minutes(season):
    shortfall_df = season.run(players.lineup_shortfall).filter("team_id = 1")
    assert collect_sorted_rows(shortfall_df.drop("season", "team_id")) == [
        ("0001", 3, 0, 0, 0),
        ("0002", 3, 2, 1, 38),
        ("0003", 2, 0, 0, 0),
        ("0004", 2, 1, 0, 25),
        ("0005", 2, 0, 0, 0),
    ]
    assert collect_sorted_rows(season.run(players.beat_rate_by_absences)) == [
        (0, 0, 8, 3, 2, 3, 0.5, 0),
        (0, 1, 1, 1, 0, 0, 1.0, 8),
        (1, 0, 1, 0, 0, 1, 0.0, -8),
    ]


def test_teammate_pairs_count_only_overlapping_stints(season):
    assert collect_sorted_rows(
        season.run(players.teammate_pair_beat_rate).drop("season")
    ) == [
        (1, 10, 11, "both", 3, 2, 0, 1.0),
        (1, 10, 11, "only_b", 2, 0, 2, 0.0),
        (1, 10, 12, "both", 1, 1, 0, 1.0),
        (1, 10, 12, "neither", 1, 0, 1, 0.0),
        (1, 11, 12, "both", 1, 1, 0, 1.0),
        (1, 11, 12, "only_a", 1, 0, 1, 0.0),
        (2, 12, 20, "both", 3, 1, 1, 0.5),
    ]


def test_teammate_output_with_and_without_player(season):
    assert collect_sorted_rows(
        season.run(players.teammate_output_without_player).drop("season")
    ) == [
        (1, 10, 11, 3, 2, 30, 30, 35 / 3, 10),
        (1, 12, 11, 1, 1, 10, 20, 1, 4),
    ]


def test_flat_stake_returns_skip_invalid_odds(season):
    assert collect_sorted_rows(season.run(teams.flat_stake_returns).drop("season")) == [
        (1, "Moneyline", 5, 4, 1.0, 0.2),
        (1, "Spread", 5, 2, -0.4, -0.08),
        (2, "Spread", 5, 2, 1.0, 0.2),
    ]


def test_backtest_has_no_lookahead_bias(season):
    bets_df = season.run(players.backtest_availability_bets, min_games=1)
    assert collect_sorted_rows(bets_df) == [
        ("0004", 2, "2022-23", date(2023, 1, 8), 1.0, "cover", 1.5, 1.5)
    ]
    assert season.run(players.backtest_availability_bets, min_games=2).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        players.player_availability,
        players.player_stints,
        players.absence_spells,
        players.lineup_shortfall,
    ],
)
def test_query_matches_sql_with_skewed_team_and_player_keys(
    folder, split_hot_keys, query
):
    game_numbers = range(900)
    logs = [
        b.make_player_log(n, 2 if n % 97 > 90 else 1, 10, n % 40)
        for n in game_numbers
        if n % 5
    ]
    folder.put(
        league_games=[b.game(n, 1, 2 + n % 3, day=n // 2 / 100) for n in game_numbers],
        player_game_logs=[
            *logs,
            b.make_player_log(0, 1, 11),
            b.make_player_log(700, 3, 11),
        ],
    )
    assert_tables_equal(
        folder.run(query), run_sql(sql_definitions()[query.__name__], folder.path)
    )


def test_counts_from_stint_boundaries_match_full_roster_aggregation(
    spark, folder, split_hot_keys
):
    game_numbers = range(900)
    logs = [
        b.make_player_log(n, 2 if n % 97 > 90 else 1, 10, n % 40)
        for n in game_numbers
        if n % 5
    ]
    folder.put(
        league_games=[b.game(n, 1, 2 + n % 3, day=n // 2 / 100) for n in game_numbers],
        player_game_logs=[
            *logs,
            b.make_player_log(0, 1, 11),
            b.make_player_log(700, 9, 11),
        ],
    )
    views = Views.of(spark, folder.path)
    team_games_df = explode_team_games(views.games).filter("int(game_id) % 7 > 0")
    is_even_game = "int(game_id) % 2 = 0"
    expected_df = (
        build_game_rosters(team_games_df, views.appearances)
        .groupBy(*MEMBERSHIP_KEY)
        .agg(
            F.expr(f"count_if(available AND {is_even_game}) AS even_with"),
            F.expr(f"count_if(NOT available AND {is_even_game}) AS even_without"),
        )
    )
    assert_tables_equal(
        count_roster_games(team_games_df, views.appearances, {"even": is_even_game}),
        expected_df,
    )
