"""Test data builders. All teams, players, prices and responses are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverline.sources import schemas
from coverline.sources.warehouse import Warehouse

SPECS = {
    spec.name: spec
    for spec in (
        schemas.BOOK_PAYLOADS,
        schemas.STATS_PAYLOADS,
        schemas.ODDS_UPDATES,
        *schemas.STORED_TABLES,
    )
}

NAN = float("nan")
TIP_OFF = datetime(2023, 1, 4, 19, 30)


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SPECS[table_name].ddl))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


class Folder:
    """A data directory that tests populate with Parquet tables."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark = spark
        self.root = root
        self.path = str(root / "data")
        self.put(**{table_name: [] for table_name in SPECS})

    def put(self, **tables: list[dict]) -> "Folder":
        for table_name, rows in tables.items():
            write_rows(Path(self.path, f"{table_name}.parquet"), table_name, rows)
        return self

    def run(self, query, **kwargs) -> DataFrame:
        return query(self.spark, self.path, **kwargs)

    def rows(self, table_name: str, rows: list[dict]) -> DataFrame:
        """Build a DataFrame with the table's schema, without writing it."""
        spec = SPECS[table_name]
        return make_df(
            self.spark, spec.ddl, [tuple(map(row.get, spec.columns)) for row in rows]
        )

    def warehouse(self, name: str = "warehouse", **options) -> Warehouse:
        return Warehouse(self.spark, str(self.root / name), self.path, **options)


def fetch_time(hours: float) -> datetime:
    """Return a fetch timestamp offset by ``hours`` from one day before the default tip-off."""
    return TIP_OFF + timedelta(hours=hours + 5 - 24)


def make_team_slug(team: int) -> str:
    return f"T{team:02d}"


def name(team: int) -> str:
    return f"{make_team_slug(team)} Club"


def game(number: int, home: int = 1, away: int = 2, day: float = 0, **changes) -> dict:
    return {
        "game_id": f"{number:04d}",
        "game_et": TIP_OFF + timedelta(days=day),
        "home_team_id": home,
        "away_team_id": away,
        **_make_team_fields(home, away),
    } | changes


def event(number: int, home: int = 1, away: int = 2, day: float = 0, **changes) -> dict:
    row = {
        "event_id": number,
        "start_date": TIP_OFF + timedelta(days=day),
        "league_slug": "HOOP",
    }
    return row | _make_team_fields(home, away) | changes


def odds(event_id, side, spread=None, moneyline=None, total=None, price=None) -> dict:
    values = dict(
        zip(schemas.ODDS_VALUES, (moneyline, price, spread, total), strict=True)
    )
    return {"event_id": event_id, "team_type": side, **values}


def update(number: int, hours: float, event_id=1, side="Home", **values) -> dict:
    return {
        "update_id": number,
        "fetched_at": fetch_time(hours),
        **odds(event_id, side, **values),
    }


def make_team_log(game_number: int, team: int, pts: int = 100, **changes) -> dict:
    row = {
        "game_id": f"{game_number:04d}",
        "team_id": team,
        "wl": "W",
        "poss": 95,
        "mins": 48,
    }
    return dict.fromkeys(schemas.BOX_STATS, 0) | row | {"pts": pts} | changes


def make_player_log(
    game_number: int, team: int, player: int, mins: float = 30, **changes
) -> dict:
    return make_team_log(game_number, team, 10, player_id=player, mins=mins) | changes


def make_event_listing(
    event_id, home: int = 1, away: int = 2, state: str = "NOT_STARTED", **changes
) -> dict:
    return {
        "eventId": event_id,
        "nameIdentifier": f"{name(away)} @ {name(home)}",
        "startDate": "2023-01-05T00:30:00Z",
        "teamShortName1": make_team_slug(away),
        "teamShortName2": make_team_slug(home),
        "eventStatus": {"state": state},
    } | changes


def make_offer(event_id, market: str, *outcomes: tuple) -> dict:
    """Build an offer from (label, price) or (label, price, line) outcome tuples."""
    records = [
        dict(zip(("label", "oddsAmerican", "line"), outcome, strict=False))
        for outcome in outcomes
    ]
    return {"eventId": event_id, "label": market, "outcomes": records}


def make_spread_offer(event_id, home_line: float, home: int = 1, away: int = 2) -> dict:
    outcomes = (name(away), "-108", -home_line), (name(home), "-112", home_line)
    return make_offer(event_id, "Spread", *outcomes)


def category(
    offer_groups: list | None, title: str = "Game Lines", subcategory=4511
) -> dict:
    descriptor = {
        "subcategoryId": subcategory,
        "offerSubcategory": {"offers": offer_groups},
    }
    return {"name": title, "offerSubcategoryDescriptors": [descriptor]}


def make_payload(
    number: int, body, feed: str | None = None, hours: float | None = None
) -> dict:
    """Build a raw payload row. The fetch time offset ``hours`` defaults to ``number``."""
    text = (
        body
        if body is None or isinstance(body, str)
        else json.dumps(body, ensure_ascii=False)
    )
    fetched_at = fetch_time(number if hours is None else hours)
    return {"payload_id": number, "feed": feed, "fetched_at": fetched_at, "body": text}


def make_snapshot(
    number: int, events: list, offer_groups: list | None, hours: float | None = None
) -> dict:
    body = {
        "eventGroup": {"events": events, "offerCategories": [category(offer_groups)]}
    }
    return make_payload(number, body, hours=hours)


def make_scoreboard_game(
    game_id, game_et: str = "2023-01-04T19:30:00Z", **changes
) -> dict:
    home, away = (
        {"teamId": t, "teamTricode": make_team_slug(t), "teamName": "Club"}
        for t in (1, 2)
    )
    return {
        "gameId": game_id,
        "gameEt": game_et,
        "homeTeam": home,
        "awayTeam": away,
    } | changes


def make_scoreboard(number: int, *games: dict) -> dict:
    return make_payload(number, {"scoreboard": {"games": games}}, "scoreboard")


def make_result_set(number: int, feed: str, headers, rows) -> dict:
    return make_payload(
        number, {"resultSets": [{"headers": headers, "rowSet": rows}]}, feed
    )


def make_log_response(number: int, feed: str, *logs: dict) -> dict:
    """Build a response with every column of ``logs``, although the feed requires only a subset."""
    headers = ["MIN" if column == "mins" else column.upper() for column in logs[0]]
    return make_result_set(
        number, feed, headers, [[log[column] for column in logs[0]] for log in logs]
    )


def _make_team_fields(home: int, away: int) -> dict:
    return {
        "home_team_slug": make_team_slug(home),
        "away_team_slug": make_team_slug(away),
        "home_team_name": name(home),
        "away_team_name": name(away),
    }
