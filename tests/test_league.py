"""Tests for parsing league API responses, checked against hand-computed results."""

from datetime import date, datetime

from coverline.plans import feeds, loads
from tests import building as b
from tests.comparing import collect_sorted_rows


def test_scoreboard_preserves_leading_zeros_and_wall_clock_times(folder):
    incomplete_game = b.make_scoreboard_game(
        "0002", "TBD", awayTeam={"teamId": "7", "teamTricode": "T07"}
    )
    folder.put(
        stats_payloads=[
            b.make_scoreboard(1, b.make_scoreboard_game("0001"), incomplete_game)
        ]
    )
    columns = "game_id", "game_et", "away_team_id", "away_team_name"
    assert collect_sorted_rows(folder.run(feeds.scoreboard_games), *columns) == [
        ("0001", datetime(2023, 1, 4, 19, 30), 2, "T02 Club"),
        ("0002", None, 7, None),
    ]


def test_result_set_columns_are_resolved_by_header(folder):
    result_sets = {
        1: (["TEAM_ID", "PTS", "GAME_ID", "POSS"], [[1, 9, "01", 98]]),
        2: (["POSS", "GAME_ID", "TEAM_ID"], [["98"], ["98", "01", "1"]]),
        3: (["poss", "GAME_ID", "TEAM_ID"], [[98, "01", 1]]),
    }
    folder.put(
        stats_payloads=[
            b.make_result_set(n, "team_advanced", *t) for n, t in result_sets.items()
        ]
    )
    columns = "payload_id", "row_pos", "game_id", "team_id", "pts", "poss"
    assert collect_sorted_rows(folder.run(feeds.decode_result_set), *columns) == [
        (1, 0, "01", 1, None, 98),
        (2, 1, "01", 1, None, 98),
    ]
    violations_df = folder.run(loads.enforce_constraints)
    assert collect_sorted_rows(violations_df) == [
        ("team_advanced", 2, 0, "*", "ragged")
    ]
    quarantined_df = folder.run(loads.quarantine_payloads)
    assert collect_sorted_rows(quarantined_df, "payload_id", "reason") == [
        (3, "bad_headers")
    ]


def test_non_array_rows_do_not_affect_parsing_of_other_rows(folder):
    headers = ["GAME_ID", "TEAM_ID", "POSS"]
    rows = [["01", 1, 98.0], ["01", 2, 97]]
    row_sets = {1: rows, 2: [*rows, 5, {"a": []}]}
    folder.put(
        stats_payloads=[
            b.make_result_set(n, "team_advanced", headers, t)
            for n, t in row_sets.items()
        ]
    )
    actual = collect_sorted_rows(folder.run(feeds.decode_result_set), "team_id", "poss")
    assert actual == [(1, None)] * 2 + [(2, 97)] * 2


def test_minutes_must_fit_int_range_after_truncation(folder):
    minutes = [2**31 - 0.5, 2**31, -(2**31) - 0.5, -(2**31) - 1]
    logs = [b.make_team_log(1, 1, mins=mins) for mins in minutes]
    folder.put(stats_payloads=[b.make_log_response(1, "team_base", *logs)])
    violations = collect_sorted_rows(
        folder.run(loads.enforce_constraints), "row_pos", "violation"
    )
    assert violations == [(1, "too_large"), (3, "too_large")]


def test_box_score_uses_latest_valid_base_and_advanced_rows(folder):
    folder.put(
        stats_payloads=[
            b.make_log_response(
                1, "team_base", b.make_team_log(1, 1, 90), b.make_team_log(1, 2)
            ),
            b.make_log_response(2, "team_advanced", b.make_team_log(1, 1, poss=80)),
            b.make_log_response(3, "team_base", b.make_team_log(1, 1, 91, mins=47.98)),
            b.make_log_response(
                4, "team_base", b.make_team_log(1, 1, 92, wl="Won", ast="n/a")
            ),
        ]
    )
    scores_df = folder.run(feeds.team_box_scores)
    unpaired_df = folder.run(feeds.unpaired_log_rows)
    assert collect_sorted_rows(scores_df, "team_id", "pts", "mins", "poss") == [
        (1, 91, 47, 80)
    ]
    assert collect_sorted_rows(unpaired_df) == [
        ("team_advanced", "0001", 2, 2, 1, b.fetch_time(1))
    ]
    violations = collect_sorted_rows(
        folder.run(loads.enforce_constraints), "column_name", "violation"
    )
    assert violations == [("ast", "missing"), ("wl", "too_long")]


def test_missing_request_dates_default_to_fetch_date_or_previous_day(folder):
    overnight_fetch = {"fetched_at": datetime(2023, 9, 2, 4, 59)}
    payloads = b.make_payload(1, None, "scoreboard"), b.make_payload(2, "", "team_base")
    folder.put(stats_payloads=[payload | overnight_fetch for payload in payloads])
    assert collect_sorted_rows(
        folder.run(feeds.request_windows), "window_from", "window_days", "season"
    ) == [
        (date(2023, 8, 31), 1, "2022-23"),
        (date(2023, 9, 1), 1, "2023-24"),
    ]
