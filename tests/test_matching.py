"""Tests for matching sportsbook events to league games, checked against hand-computed results."""

from datetime import date, datetime

import pytest

from coverline.plans import feeds, links
from tests import building as b
from tests.comparing import collect_sorted_rows

FOURTH, SIXTH = date(2023, 1, 4), date(2023, 1, 6)


@pytest.fixture
def listed(folder):
    """Game 1 is listed twice, game 2 early with teams swapped, and game 3 with an unknown slug."""
    return folder.put(
        league_games=[b.game(1), b.game(2, 3, 4, day=2), b.game(3, 5, 6)],
        book_events=[
            b.event(1),
            b.event(2),
            b.event(3, 4, 3),
            b.event(4, 5, 6, home_team_slug="t05"),
        ],
    )


def test_crosswalk_selects_latest_listing(listed):
    assert collect_sorted_rows(listed.run(links.event_crosswalk)) == [
        (1, "0001", FOURTH, 2, False),
        (2, "0001", FOURTH, 2, True),
    ]


def test_coverage_joins_on_away_slug_and_keeps_duplicates(listed):
    assert collect_sorted_rows(listed.run(links.feed_coverage)) == [
        ("T02", FOURTH, True, FOURTH, True),
        ("T02", FOURTH, True, FOURTH, True),
        ("T03", None, None, FOURTH, True),
        ("T04", SIXTH, True, None, None),
        ("T06", FOURTH, True, FOURTH, True),
    ]


def test_rematches_rescheduled_event_with_swapped_teams(listed):
    rematched_df = listed.run(links.rematch_moved_events)
    assert collect_sorted_rows(rematched_df) == [
        (3, "0002", 2, True),
        (4, None, None, None),
    ]


def test_slug_fix_is_inferred_from_opponents_game(listed):
    assert collect_sorted_rows(listed.run(links.suggest_slug_fixes)) == [
        ("t05", "T05", 1, 1)
    ]


def test_reverted_start_time_creates_new_schedule_version(folder):
    original = datetime(2023, 1, 4, 19, 30)
    rescheduled = datetime(2023, 1, 7, 1)
    start_times = enumerate([original, original, rescheduled, original], start=1)
    scoreboards = [
        b.make_scoreboard(n, b.make_scoreboard_game("01", f"{start.isoformat()}Z"))
        for n, start in start_times
    ]
    folder.put(
        stats_payloads=[
            *scoreboards,
            scoreboards[2],
            b.make_scoreboard(9, b.make_scoreboard_game("01", "TBD")),
        ]
    )
    assert collect_sorted_rows(folder.run(feeds.schedule_history)) == [
        ("01", 1, original, b.fetch_time(1), b.fetch_time(3), None),
        ("01", 2, rescheduled, b.fetch_time(3), b.fetch_time(4), 3),
        ("01", 3, original, b.fetch_time(4), None, -3),
    ]
