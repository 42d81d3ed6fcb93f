"""Tests for spread grading, rosters and event matching, checked against hand-computed results."""

from datetime import date

from coverline.plans import links, players, teams
from coverline.plans.catalog import sql_definitions
from tests import building as b
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql


def test_crosswalk_sql_function_is_parameterized_by_team(spark, folder):
    folder.put(
        book_events=[b.event(1), b.event(2, 3, 4), b.event(3, day=1)],
        league_games=[b.game(1), b.game(2, 3, 4)],
    )
    away_team_df = folder.run(links.team_event_crosswalk, team="T02")
    assert collect_sorted_rows(away_team_df) == [(1, "0001", date(2023, 1, 4))]
    assert collect_sorted_rows(
        spark.sql("SELECT event_id FROM team_event_crosswalk('T03')")
    ) == [(2,)]
    assert folder.run(links.team_event_crosswalk, team="' OR ''='").isEmpty()


def test_grades_only_latest_listing_per_game(folder):
    folder.put(
        league_games=[b.game(1)],
        book_events=[b.event(1), b.event(2)],
        team_odds=[
            b.odds(1, "Away", 9),
            b.odds(2, "Home", -4),
            b.odds(2, "Away", b.NAN),
        ],
        team_game_logs=[b.make_team_log(1, 1, 104), b.make_team_log(1, 2, 100)],
    )
    grades_df = folder.run(teams.grade_spreads)
    assert collect_sorted_rows(grades_df, "team_id", "event_id", "grade") == [
        (1, 2, "push")
    ]
    assert collect_sorted_rows(folder.run(teams.team_beat_rate)) == [
        ("2022-23", 1, 1, 0, 1, 0, None)
    ]


def test_player_is_assigned_to_team_of_latest_appearance(folder):
    games = [b.game(n, 1, 9, day=n) for n in (1, 2, 3, 5, 6, 7, 300)] + [
        b.game(4, 2, 9, day=4)
    ]
    logs = [b.make_player_log(n, team, 10) for n, team in ((2, 1), (4, 2), (6, 1))]
    logs.append(b.make_player_log(3, 1, 10, mins=0))
    folder.put(league_games=games, player_game_logs=logs)

    assert collect_sorted_rows(
        folder.run(players.player_availability), "game_id", "team_id", "available"
    ) == [
        ("0002", 1, True),
        ("0003", 1, False),
        ("0004", 2, True),
        ("0006", 1, True),
        ("0007", 1, False),
    ]
    stints = collect_sorted_rows(
        folder.run(players.player_stints), "stint_no", "team_id", "next_team_id"
    )
    assert stints == [(1, 1, 2), (2, 2, 1), (3, 1, None)]
    absence_spells = collect_sorted_rows(
        folder.run(players.absence_spells), "first_game_id", "return_date"
    )
    assert absence_spells == [("0003", date(2023, 1, 10)), ("0007", None)]


def test_rolling_form_matches_sql_across_block_boundaries(folder, split_hot_keys):
    game_ids = range(2100)
    folder.put(
        league_games=[b.game(n, day=n / 10) for n in game_ids],
        book_events=[b.event(day, day=day) for day in range(212)],
        team_odds=[b.odds(day, "Home", day % 5) for day in range(212)],
        team_game_logs=[
            b.make_team_log(n, t, 100 + n * t % 7) for n in game_ids for t in (1, 2)
        ],
    )
    expected = run_sql(sql_definitions()["rolling_team_form"], folder.path)
    assert expected.num_rows == 2100
    assert_tables_equal(folder.run(teams.rolling_team_form), expected)
