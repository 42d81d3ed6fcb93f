"""Table specs for the raw inputs and the six warehouse tables."""

from coverline.operators.spec import TableSpec

ODDS_VALUES = ("odds_moneyline", "odds_spread", "spread_line", "total_points_line")

# The 17 counting statistics of a box score.
BOX_STATS = tuple(
    "pts fgm fga fg3m fg3a ftm fta oreb dreb reb ast tov stl blk blka pf pfd".split()
)

_ODDS_TYPES = dict.fromkeys(ODDS_VALUES, "double")
_BOX_TYPES = dict.fromkeys(BOX_STATS, "int")

# Maximum string lengths, in characters, allowed in the warehouse tables.
_TEAM_MAX_LENGTHS = {
    "away_team_slug": 3,
    "home_team_slug": 3,
    "away_team_name": 30,
    "home_team_name": 30,
}
_LOG_MAX_LENGTHS = {"game_id": 25, "wl": 1}

BOOK_PAYLOADS = TableSpec(
    "book_payloads",
    {"payload_id": "bigint", "fetched_at": "timestamp_ntz", "body": "string"},
    key=("payload_id",),
)

STATS_PAYLOADS = TableSpec(
    "stats_payloads",
    {
        "payload_id": "bigint",
        "feed": "string",
        "fetched_at": "timestamp_ntz",
        "date_from": "date",
        "date_to": "date",
        "body": "string",
    },
    key=("payload_id",),
)

ODDS_UPDATES = TableSpec(
    "odds_updates",
    {
        "update_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "event_id": "bigint",
        "team_type": "string",
        **_ODDS_TYPES,
    },
    key=("update_id",),
)

SLUG_FIXES = TableSpec(
    "slug_fixes",
    {"league_slug": "string", "book_slug": "string", "team_slug": "string"},
    key=("league_slug", "book_slug", "team_slug"),
    max_chars={"league_slug": 5, "book_slug": 5, "team_slug": 5},
)

BOOK_EVENTS = TableSpec(
    "book_events",
    {
        "event_id": "bigint",
        "start_date": "timestamp_ntz",
        "away_team_slug": "string",
        "home_team_slug": "string",
        "away_team_name": "string",
        "home_team_name": "string",
        "league_slug": "string",
    },
    key=("event_id",),
    max_chars={**_TEAM_MAX_LENGTHS, "league_slug": 10},
)

TEAM_ODDS = TableSpec(
    "team_odds",
    {"event_id": "bigint", "team_type": "string", **_ODDS_TYPES},
    key=("event_id", "team_type"),
    max_chars={"team_type": 4},
    keep_present=ODDS_VALUES,
)

LEAGUE_GAMES = TableSpec(
    "league_games",
    {
        "game_id": "string",
        "game_et": "timestamp_ntz",
        "away_team_id": "bigint",
        "away_team_slug": "string",
        "away_team_name": "string",
        "home_team_id": "bigint",
        "home_team_slug": "string",
        "home_team_name": "string",
    },
    key=("game_id",),
    max_chars={"game_id": _LOG_MAX_LENGTHS["game_id"], **_TEAM_MAX_LENGTHS},
)

TEAM_GAME_LOGS = TableSpec(
    "team_game_logs",
    {
        "game_id": "string",
        "team_id": "bigint",
        "wl": "string",
        **(_BOX_TYPES | {"tov": "double"}),
        "poss": "int",
        "mins": "int",
    },
    key=("game_id", "team_id"),
    max_chars=_LOG_MAX_LENGTHS,
)

PLAYER_GAME_LOGS = TableSpec(
    "player_game_logs",
    {
        "game_id": "string",
        "player_id": "bigint",
        "team_id": "bigint",
        "wl": "string",
        "mins": "double",
        **_BOX_TYPES,
        "poss": "int",
    },
    key=("game_id", "player_id"),
    max_chars=_LOG_MAX_LENGTHS,
    keep_first=("team_id",),
)

MERGED_TABLES = (BOOK_EVENTS, TEAM_ODDS, LEAGUE_GAMES, TEAM_GAME_LOGS, PLAYER_GAME_LOGS)
STORED_TABLES = (SLUG_FIXES, *MERGED_TABLES)
