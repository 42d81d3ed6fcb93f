"""Tests for parsing sportsbook snapshots, checked against hand-computed results."""

import json
from datetime import datetime

from coverline.plans import feeds, loads
from tests import building as b
from tests.comparing import collect_sorted_rows

HOME, AWAY = b.name(1), b.name(2)
ODDS_COLUMNS = ("event_id", "team_type", *b.schemas.ODDS_VALUES)


def test_snapshot_is_parsed_into_events_and_odds(folder):
    events = [
        b.make_event_listing("101", teamShortName1="LONG"),
        b.make_event_listing(102, 3, 4),
        b.make_event_listing(103, state="STARTED"),
    ]
    offer_groups = [
        [
            b.make_spread_offer("101", -5.5),
            b.make_offer(
                "101", "Total", ("Over", "-110", 221.5), ("Under", "-110", 222.5)
            ),
            b.make_offer("101", "Moneyline", (AWAY, "+185"), (HOME, -10000, 3)),
        ],
        [b.make_spread_offer("102", -3, 3, 4)],
        [b.make_spread_offer("103", 9)],
    ]
    slug_fix = {"league_slug": "HOOP", "book_slug": "LONG", "team_slug": "T02"}
    folder.put(
        book_payloads=[b.make_snapshot(1, events, offer_groups)] * 2,
        slug_fixes=[slug_fix],
    )

    start_time = datetime(2023, 1, 4, 19, 30)
    assert collect_sorted_rows(folder.run(loads.ingest_odds)) == [
        (101, "Away", 185, -108, 5.5, 221.5, start_time, "T02", "T01"),
        (101, "Home", -10000, -112, -5.5, 221.5, start_time, "T02", "T01"),
        (102, "Away", None, -108, 3, None, start_time, "T04", "T03"),
        (102, "Home", None, -112, -3, None, start_time, "T04", "T03"),
    ]
    assert folder.run(feeds.odds_long).count() == 10
    assert collect_sorted_rows(folder.run(feeds.count_offers)) == [(1, 3, 2, 3, True)]
    assert collect_sorted_rows(folder.run(feeds.integer_moneylines)) == [
        (1, 101, 185, -10000)
    ]


def test_events_are_validated_independently(folder):
    events = [
        b.make_event_listing(1, nameIdentifier="A vs B"),
        "no object",
        b.make_event_listing("x", nameIdentifier=" A\t @  B @ C", startDate="TBD"),
        b.make_event_listing(4, eventStatus=None),
    ]
    events_df = folder.put(book_payloads=[b.make_snapshot(1, events, [])]).run(
        feeds.sportsbook_events
    )
    columns = "event_pos", "event_id", "start_date", "away_team_name", "home_team_name"
    assert collect_sorted_rows(events_df, *columns) == [(2, None, None, "A", "B")]


def test_uses_only_first_matching_category_subcategory_and_offer(folder):
    categories = [
        b.category([[b.make_spread_offer(1, 1)]], title="Quarters"),
        b.category(
            [[b.make_spread_offer(1, 2), b.make_spread_offer(1, 3)]], subcategory="4511"
        ),
        b.category([[b.make_spread_offer(1, 4)]]),
    ]
    body = {
        "eventGroup": {
            "events": [b.make_event_listing(1)],
            "offerCategories": categories,
        }
    }
    odds_df = folder.put(book_payloads=[b.make_payload(1, body)]).run(feeds.odds_long)
    assert collect_sorted_rows(odds_df, "line") == [(-2,), (2,)]


def test_drops_market_without_lines_and_keeps_other_markets(folder):
    offers = [
        b.make_offer(1, "Spread", (HOME, "-110")),
        b.make_offer(None, "Moneyline", (HOME, "-200")),
    ]
    folder.put(
        book_payloads=[b.make_snapshot(1, [b.make_event_listing(1)], [None, offers])]
    )
    odds_df = folder.run(feeds.odds_wide)
    assert collect_sorted_rows(odds_df, *ODDS_COLUMNS) == [
        (1, "Home", -200, None, None, None)
    ]


def test_misspelt_home_label_defaults_to_away_and_is_reported(folder):
    offers = [
        b.make_offer(1, "Spread", (AWAY, "-108", 5.5), ("T01 Clup", "EVEN", -5.5))
    ]
    folder.put(book_payloads=[b.make_snapshot(1, [b.make_event_listing(1)], [offers])])
    assert collect_sorted_rows(folder.run(feeds.odds_wide), *ODDS_COLUMNS) == [
        (1, "Away", None, -108, -5.5, None)
    ]
    problems = collect_sorted_rows(
        folder.run(feeds.suspect_outcomes), "outcome_pos", "problem"
    )
    assert problems == [(1, "bad_price"), (1, "unknown_label")]


def test_malformed_entries_do_not_affect_other_rows(folder):
    def build_snapshot(payload_id, *bad_entries):
        spread = b.make_offer(1, "Spread", (HOME, -110.0, 1e1), (AWAY, "+1.50", "2"))
        spread["outcomes"] += bad_entries
        return b.make_snapshot(
            payload_id,
            [b.make_event_listing(1), *bad_entries],
            [[spread, *bad_entries], *bad_entries],
        )

    malformed_snapshot = build_snapshot(
        2, 7, "text", [[]], {"outcomes": 1, "eventStatus": [], "label": None}
    )
    folder.put(book_payloads=[build_snapshot(1), malformed_snapshot])
    outcomes_df = folder.run(feeds.odds_long).filter("outcome_pos < 2")
    assert (
        collect_sorted_rows(outcomes_df, "price_text", "line")
        == [("+1.50", 2)] * 2 + [("-110.0", 10)] * 2
    )
    assert collect_sorted_rows(folder.run(feeds.count_offers)) == [
        (1, 1, 1, 1, True),
        (2, 5, 1, 5, True),
    ]


def test_payload_must_be_single_complete_json_object(folder):
    valid_body = b.make_snapshot(0, [b.make_event_listing(1)], [])["body"]
    # The malformed bodies below are intentional test inputs.
    reason_by_body = {
        None: "no_body",
        "": "no_body",
        **dict.fromkeys(
            [" ", "<html>", "null", "3", f"[{valid_body}]", valid_body[:-1]], "bad_json"
        ),
        **dict.fromkeys(
            [
                valid_body + "}",
                valid_body + " x",
                valid_body * 2,
                f"{valid_body},{valid_body}",
            ],
            "bad_json",
        ),
        **dict.fromkeys(
            [valid_body.replace('"', "'"), '{"eventGroup": NaN}', valid_body + "]}"],
            "bad_json",
        ),
        **dict.fromkeys(
            [valid_body + '],"x":[1', valid_body + '],"closed":true}<html>'], "bad_json"
        ),
        **dict.fromkeys(
            [json.dumps(valid_body), valid_body + ",{}]}", '{"eventGroup": 1} x'],
            "bad_json",
        ),
        '{"x": 1, "x": 2, "eventGroup": {"events": [3, {}]}}': None,
        **dict.fromkeys(
            ["{}", '{"eventGroup": 1}', '{"eventGroup": {"events": {}}}'], "no_list"
        ),
        '{"eventGroup": {"events": []}}': "no_items",
        f"\n{json.dumps(json.loads(valid_body), indent=2)}\r\n": None,
    }
    folder.put(
        book_payloads=[b.make_payload(n, body) for n, body in enumerate(reason_by_body)]
    )
    expected = [
        (n, reason) for n, reason in enumerate(reason_by_body.values()) if reason
    ]
    assert (
        collect_sorted_rows(
            folder.run(loads.quarantine_payloads), "payload_id", "reason"
        )
        == expected
    )
