"""Tests for line movement on a small set of updates, checked against hand-computed results."""

import pytest

from coverline.plans import audits, markets
from tests import building as b
from tests.comparing import collect_sorted_rows


@pytest.fixture
def quoted(folder):
    """The event starts at hour 24. Updates 3 and 4 share a timestamp; update 2 is duplicated."""
    updates = [
        b.update(6, 25, spread=-9),
        b.update(1, 0, spread=-3, total=b.NAN),
        *[b.update(2, 6, spread=-3)] * 2,
        b.update(4, 18, spread=-5),
        b.update(3, 18, spread=-4, moneyline=-150),
        b.update(5, 24, total=210),
        b.update(7, 1, side="home", spread=1),
        b.update(8, 90, event_id=None, spread=1),
    ]
    return folder.put(book_events=[b.event(1)], odds_updates=updates)


def test_latest_update_does_not_merge_values_across_rows(quoted):
    assert collect_sorted_rows(quoted.run(markets.latest_odds_update)) == [
        (1, "Home", 6, b.fetch_time(25), None, None, -9, None, 6),
        (1, "home", 7, b.fetch_time(1), None, None, 1, None, 1),
    ]


def test_line_history_has_one_version_per_change(quoted):
    assert collect_sorted_rows(
        quoted.run(markets.line_history).drop("event_id", "team_type")
    ) == [
        (1, b.fetch_time(0), b.fetch_time(18), None, None, -3, None),
        (2, b.fetch_time(18), b.fetch_time(18), -150, None, -4, None),
        (3, b.fetch_time(18), b.fetch_time(24), -150, None, -5, None),
        (4, b.fetch_time(24), b.fetch_time(25), -150, None, -5, 210),
        (5, b.fetch_time(25), None, -150, None, -9, 210),
    ]


def test_closing_line_is_last_value_at_or_before_event_start(quoted):
    lines_df = quoted.run(markets.opening_closing_lines)
    assert collect_sorted_rows(lines_df) == [
        (1, "Home", 5, -3, -5, -2, -150, -150, 210, 210)
    ]


def test_odds_as_of_includes_update_at_cutoff(quoted):
    assert collect_sorted_rows(
        quoted.run(markets.odds_as_of).drop("event_id", "odds_spread")
    ) == [
        ("Away", 1, b.fetch_time(23), None, None, None, None),
        ("Away", 6, b.fetch_time(18), None, None, None, None),
        ("Away", 24, b.fetch_time(0), None, None, None, None),
        ("Home", 1, b.fetch_time(23), b.fetch_time(18), -150, -5, None),
        ("Home", 6, b.fetch_time(18), b.fetch_time(18), -150, -5, None),
        ("Home", 24, b.fetch_time(0), b.fetch_time(0), None, -3, None),
    ]


def test_quote_gaps_exclude_interval_of_exactly_six_hours(quoted):
    assert collect_sorted_rows(quoted.run(markets.quote_gaps)) == [
        (1, b.fetch_time(6), b.fetch_time(18), 12)
    ]


def test_stale_odds_report_difference_magnitude(quoted):
    quoted.put(team_odds=[b.odds(1, "Home", spread=-3.5, moneyline=100, total=b.NAN)])
    assert collect_sorted_rows(
        quoted.run(audits.stale_stored_odds).drop("event_id", "team_type")
    ) == [
        ("moneyline", 100, -150, pytest.approx(10)),
        ("spread", -3.5, -5, 1.5),
        ("total", None, 210, None),
    ]
