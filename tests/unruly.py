"""Generate a small random league dataset with frequent edge cases and malformed records.

The only constraints enforced are those the tables guarantee: their keys and required columns.
All data, including the deliberately malformed responses, is synthetic.
"""

import json
import random

from coverline.feeds.league import LOG_FEED_NAMES
from tests import building as b

_EDGE_CASE_NUMBERS = [None, b.NAN, float("inf"), 0.0, -0.0]

# Day offsets from the default tip-off that span a DST transition and a season boundary.
_DAY_OFFSETS = [*range(60, 72), *range(225, 255)]


def populate_tables(folder: b.Folder, seed: int) -> b.Folder:
    """Populate all nine tables with random data generated from the seed."""
    rng = random.Random(seed)
    return folder.put(
        **_generate_stored_tables(rng),
        odds_updates=_simulate_redelivery(
            rng, [_generate_odds_update(rng, n) for n in range(4000)]
        ),
        book_payloads=_simulate_redelivery(
            rng, [_generate_snapshot(rng, n) for n in range(80)]
        ),
        stats_payloads=_simulate_redelivery(
            rng, [_generate_response(rng, n) for n in range(160)]
        ),
    )


def _pick_typical_or_edge_case(rng: random.Random, typical, *edge_cases):
    return typical if rng.random() < 0.85 else rng.choice(edge_cases)


def _simulate_redelivery(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _generate_odds_values(rng: random.Random) -> dict:
    return {
        "spread": _pick_typical_or_edge_case(
            rng, rng.randint(-6, 6) / 2, *_EDGE_CASE_NUMBERS
        ),
        "total": _pick_typical_or_edge_case(
            rng, rng.randint(400, 408) / 2, *_EDGE_CASE_NUMBERS
        ),
        "moneyline": _pick_typical_or_edge_case(
            rng, rng.choice([-250, -100, 100, 180]), 40, *_EDGE_CASE_NUMBERS
        ),
        "price": _pick_typical_or_edge_case(
            rng, rng.choice([-115, 105]), *_EDGE_CASE_NUMBERS
        ),
    }


def _generate_stats(rng: random.Random) -> dict:
    counts = {stat: rng.randint(0, 3) for stat in b.schemas.BOX_STATS if stat != "pts"}
    poss = _pick_typical_or_edge_case(rng, rng.randint(60, 99), 0)
    return counts | {"wl": rng.choice("WLw"), "poss": poss}


def _generate_stored_tables(rng: random.Random) -> dict[str, list[dict]]:
    games = []
    events = []
    odds = []
    team_logs = {}
    player_logs = {}
    for game_index in range(400):
        # Skew the data toward team 1, which can also have simultaneous games or play itself.
        home, away = (rng.choice([1, 1, 1, *range(1, 9)]) for _ in range(2))
        day_offset = rng.choice(_DAY_OFFSETS) + rng.choice([0, 0, 0.2, 7 / 24])
        if rng.random() < 0.95:
            games.append(b.game(game_index, home, away, day_offset))
        for _ in range(_pick_typical_or_edge_case(rng, 1, 0, 2)):
            teams = _pick_typical_or_edge_case(
                rng, (home, away), (away, home), (90, away), (home, 91), (92, 93)
            )
            events.append(
                b.event(
                    len(events),
                    *teams,
                    day_offset + _pick_typical_or_edge_case(rng, 0, -7, 1, 8),
                )
            )
            sides = _pick_typical_or_edge_case(
                rng, ["Home", "Away"], ["Home"], ["Away", "home"], []
            )
            odds += [
                b.odds(len(events), side, **_generate_odds_values(rng))
                for side in sides
            ]
        for team in _pick_typical_or_edge_case(
            rng, [home, away], [home], [home, away, 9], []
        ):
            pts = rng.randint(99, 103)
            team_logs[game_index, team] = b.make_team_log(
                game_index, team, pts, **_generate_stats(rng)
            )
            for roster_slot in rng.sample(
                range(5), _pick_typical_or_edge_case(rng, 3, 0, 5)
            ):
                player = (
                    10 * _pick_typical_or_edge_case(rng, team, team, team, 2)
                    + roster_slot
                )
                mins = _pick_typical_or_edge_case(
                    rng, rng.choice([8.5, 24, 31.25]), 0, b.NAN, float("inf")
                )
                player_logs[game_index, player] = b.make_player_log(
                    game_index,
                    team,
                    player,
                    mins,
                    pts=rng.randint(0, 9),
                    **_generate_stats(rng),
                )
    fixes = [("HOOP", "LONG", "T01"), ("HOOP", "T02", "T03"), ("HOOP", "T03", "T04")]
    fixes += [
        ("HOOP", "TWO", "T05"),
        ("HOOP", "TWO", "T06"),
        ("hoop", "T01", "T07"),
        fixes[0],
    ]
    return {
        "league_games": games,
        "book_events": events,
        "team_odds": odds,
        "team_game_logs": list(team_logs.values()),
        "player_game_logs": list(player_logs.values()),
        "slug_fixes": [
            dict(zip(b.SPECS["slug_fixes"].columns, fix, strict=True)) for fix in fixes
        ],
    }


def _generate_odds_update(rng: random.Random, update_index: int) -> dict:
    event_id = rng.choice(
        [7, _pick_typical_or_edge_case(rng, rng.randrange(120), None, 9999)]
    )
    side = _pick_typical_or_edge_case(
        rng, rng.choice(["Home", "Away"]), None, "home", "Neutral"
    )
    hours = 24 * rng.choice(_DAY_OFFSETS) + rng.randrange(0, 48, 2)
    return b.update(update_index, hours, event_id, side, **_generate_odds_values(rng))


def _fuzz_payload(rng: random.Random, payload: dict) -> dict:
    body = payload["body"]
    pretty_body = json.dumps(json.loads(body), indent=1)
    malformed_bodies = [
        None,
        "",
        " ",
        "<html>",
        "null",
        f"[{body}]",
        body[:-9],
        body + "}",
        '{"fault": 1}',
    ]
    return payload | {
        "body": _pick_typical_or_edge_case(
            rng, rng.choice([body, pretty_body]), *malformed_bodies
        ),
        "fetched_at": b.fetch_time(24 * 67 + rng.randrange(0, 60, 2)),
    }


def _generate_event_id(rng: random.Random):
    valid_id = rng.choice([1, 2, 3, 5_000_000_000])
    return _pick_typical_or_edge_case(rng, str(valid_id), valid_id, None, "ev-1", "1.5")


def _generate_event_listing(rng: random.Random):
    edge_case_names = " T01 Club\t @ \u00a0T02 Club @ X", "A@B", "é" * 31 + " @ B"
    listing = b.make_event_listing(
        _generate_event_id(rng),
        state=_pick_typical_or_edge_case(rng, "NOT_STARTED", "STARTED", None),
        startDate=_pick_typical_or_edge_case(
            rng, "2023-03-12T07:30:00.1234560Z", "2023-03-12T02:30:00Z", "TBD"
        ),
        teamShortName1=_pick_typical_or_edge_case(
            rng, "T02", "LONG", "LONGER", "TWO", "ÑÖÉ", None
        ),
        nameIdentifier=_pick_typical_or_edge_case(
            rng, "T02 Club @ T01 Club", *edge_case_names
        ),
    )
    return _pick_typical_or_edge_case(
        rng, listing, listing | {"eventStatus": "soon"}, None, 5
    )


def _generate_offer(rng: random.Random) -> dict:
    market = rng.choice(["Spread", "Moneyline", "Total", "Other"])
    labels = ["Over", "Under"] if market == "Total" else [b.name(1), b.name(2)]
    outcomes = [
        (
            _pick_typical_or_edge_case(
                rng, rng.choice(labels), "T01 Clup", "Over", None
            ),
            _pick_typical_or_edge_case(
                rng, f"{rng.randint(-300, 300):+d}", 150, "110.5", "EVEN", "−110", None
            ),
            _pick_typical_or_edge_case(
                rng, rng.randint(-9, 9) / 2, "+3.5", "NaN", None
            ),
        )
        for _ in range(rng.randint(0, 3))
    ]
    return b.make_offer(_generate_event_id(rng), market, *outcomes)


def _generate_snapshot(rng: random.Random, payload_index: int) -> dict:
    events = [_generate_event_listing(rng) for _ in range(rng.randint(0, 6))]
    offer_groups = [
        _pick_typical_or_edge_case(
            rng, [_generate_offer(rng) for _ in range(5)], None, []
        )
        for _ in range(rng.randint(0, 5))
    ]
    events = _pick_typical_or_edge_case(rng, events, events, None, "none")
    return _fuzz_payload(rng, b.make_snapshot(payload_index, events, offer_groups))


def _generate_game_id(rng: random.Random) -> str | None:
    return _pick_typical_or_edge_case(
        rng, f"{rng.choice([1, 1, 2, 3, 900, 901]):04d}", None, "9" * 26, "0777"
    )


def _generate_scheduled_game(rng: random.Random) -> dict:
    game_et = _pick_typical_or_edge_case(
        rng, f"2023-10-{rng.randint(19, 21)}T19:30:00Z", "TBD", None
    )
    malformed_team = {"teamId": "3", "teamTricode": "FOUR", "teamName": None}
    overrides = _pick_typical_or_edge_case(
        rng, {}, {"awayTeam": malformed_team}, {"homeTeam": 1}
    )
    return b.make_scoreboard_game(_generate_game_id(rng), game_et, **overrides)


def _generate_result_set_row(rng: random.Random, columns: list[str]):
    log = b.make_player_log(
        0, rng.randint(1, 3), rng.choice([10, 11]), 47.98, **_generate_stats(rng)
    )
    corrupted_field = {
        rng.choice(columns): rng.choice([None, "n/a", "31:20", "7", 2.5, 2**40])
    }
    log |= {"game_id": _generate_game_id(rng), "tov": rng.choice([1, 2.75])}
    log |= _pick_typical_or_edge_case(rng, {}, corrupted_field)
    row = [log[column] for column in columns]
    return _pick_typical_or_edge_case(rng, row, row[1:], [*row, 1], None, "row")


def _generate_result_set(rng: random.Random, payload_index: int) -> dict:
    columns = b.SPECS["player_game_logs"].columns
    rng.shuffle(columns)
    headers = ["MIN" if column == "mins" else column.upper() for column in columns]
    headers[0] = _pick_typical_or_edge_case(
        rng, headers[0], None, "PTS", "a--b_c2d", "_"
    )
    rows = [_generate_result_set_row(rng, columns) for _ in range(rng.randint(0, 8))]
    return b.make_result_set(payload_index, rng.choice(LOG_FEED_NAMES), headers, rows)


def _generate_response(rng: random.Random, payload_index: int) -> dict:
    if rng.random() < 0.2:
        response = b.make_scoreboard(
            payload_index,
            *(_generate_scheduled_game(rng) for _ in range(rng.randint(0, 9))),
        )
    else:
        response = _generate_result_set(rng, payload_index)
    for bound in ("date_from", "date_to"):
        response[bound] = rng.choice(
            [None, b.fetch_time(24 * rng.choice(_DAY_OFFSETS)).date()]
        )
    return _fuzz_payload(rng, response) | _pick_typical_or_edge_case(
        rng, {}, {}, {}, {"feed": "injuries"}
    )
