"""Test data quality audits on a small invalid dataset against hand-computed results."""

from datetime import date

import pytest

from coverline.plans import audits
from tests import building as b
from tests.comparing import collect_sorted_rows


@pytest.fixture
def faulty(folder):
    """Game 1 is complete. Games 2 to 5 are missing a lineup, score, spread and event, respectively."""
    team_results = [
        (1, 1, 4, "W"),
        (1, 2, 2, "L"),
        (2, 1, 2, "W"),
        (2, 2, 4, "W"),
        (3, 1, 2, "W"),
    ]
    odds = [b.odds(n, "Home", -3, total=200) for n in (1, 2, 3, 4)]
    odds += [
        b.odds(1, "Away", 3),
        b.odds(2, "Away", 2.5),
        b.odds(3, "Away", 3, total=201),
    ]
    return folder.put(
        league_games=[
            b.game(n, day=day) for n, day in {1: 1, 2: 2, 3: 3, 4: 4, 5: 9}.items()
        ],
        book_events=[b.event(n, day=n) for n in (1, 2, 3, 4)],
        team_odds=[*odds, b.odds(9, "Home", 1, 100, 200, 100)],
        team_game_logs=[
            b.make_team_log(n, t, pts, fgm=pts // 2, fga=2, wl=wl)
            for n, t, pts, wl in team_results
        ],
        player_game_logs=[
            b.make_player_log(1, 1, 10, pts=4, fgm=2, fga=2),
            b.make_player_log(1, 2, 20, pts=2, fgm=1, fga=2),
            b.make_player_log(1, 2, 21, pts=1, reb=1),
            b.make_player_log(8, 1, 10, pts=2, fgm=1),
        ],
    )


def test_game_completeness_reports_first_missing_input(faulty):
    assert collect_sorted_rows(faulty.run(audits.game_completeness)) == [
        ("0001", 1, 1, 2, 2, 2, "complete"),
        ("0002", 1, 2, 2, 2, 0, "no_lineup"),
        ("0003", 1, 3, 2, 1, 0, "no_score"),
        ("0004", 1, 4, 1, 0, 0, "no_spread"),
        ("0005", 0, None, 0, 0, 0, "no_event"),
    ]


def test_refetch_windows_group_consecutive_days(faulty):
    assert collect_sorted_rows(faulty.run(audits.refetch_windows).drop("season")) == [
        ("player_game_logs", date(2023, 1, 6), date(2023, 1, 8), 3),
        ("player_game_logs", date(2023, 1, 13), date(2023, 1, 13), 1),
        ("team_game_logs", date(2023, 1, 7), date(2023, 1, 8), 2),
        ("team_game_logs", date(2023, 1, 13), date(2023, 1, 13), 1),
    ]


def test_detects_odds_side_mismatches(faulty):
    assert collect_sorted_rows(faulty.run(audits.odds_side_mismatches)) == [
        (2, "spread", -3, 2.5),
        (3, "total", 200, 201),
        (4, "one_side", None, None),
        (9, "one_side", None, None),
    ]


def test_reconciliation_flags_player_sums_that_differ_from_team_totals(faulty):
    mismatches_df = faulty.run(audits.box_score_reconciliation)
    assert collect_sorted_rows(mismatches_df.filter("game_id = '0001'")) == [
        ("0001", 2, "pts", 2, 3, 2),
        ("0001", 2, "reb", 0, 1, 2),
    ]
    counts_per_game = collect_sorted_rows(mismatches_df.groupBy("game_id").count())
    assert counts_per_game[1:] == [("0002", 32), ("0003", 16), ("0008", 16)]


def test_detects_box_score_rule_violations(faulty):
    assert collect_sorted_rows(faulty.run(audits.box_score_rule_checks)) == [
        ("player_game_logs", "0001", 21, "points"),
        ("player_game_logs", "0001", 21, "rebounds"),
        ("player_game_logs", "0008", 10, "shots"),
        ("team_game_logs", "0002", 1, "winner"),
    ]


def test_readback_counts_incomplete_and_orphan_rows(faulty):
    assert collect_sorted_rows(faulty.run(audits.stored_table_readback)) == [
        ("book_events", 4, 4, 0, 0),
        ("league_games", 5, 5, 0, 0),
        ("player_game_logs", 4, 4, 0, 1),
        ("slug_fixes", 0, 0, 0, 0),
        ("team_game_logs", 5, 5, 0, 0),
        ("team_odds", 8, 8, 7, 1),
    ]


def test_stat_corrections_exclude_new_keys_and_reverted_values(folder):
    stored_log = b.make_player_log(1, 1, 10)
    new_log = b.make_player_log(1, 1, 11)
    payloads = [
        b.make_log_response(1, "player_base", stored_log | {"ast": 5}, new_log),
        b.make_log_response(2, "player_base", stored_log | {"pts": 12}),
        b.make_log_response(3, "player_advanced", stored_log | {"poss": 90}, new_log),
    ]
    folder.put(player_game_logs=[stored_log], stats_payloads=payloads)
    corrections_df = folder.run(audits.stat_corrections)
    assert collect_sorted_rows(corrections_df) == [
        ("0001", 10, "poss", 95, 90),
        ("0001", 10, "pts", 10, 12),
    ]
