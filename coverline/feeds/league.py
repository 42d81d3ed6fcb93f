"""Parse league responses: scoreboards and the tabular result sets of the four log feeds."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverline.functions.dates import resolve_date_bound, season_of, utc_to_book_time
from coverline.functions.naming import camel_case, team_display_name
from coverline.functions.parsing import parse_id, parse_sql, parse_wall_clock
from coverline.operators.constraints import is_valid, violations
from coverline.operators.spec import TableSpec
from coverline.sources.bodies import parse_error_reason, parse_json_body
from coverline.sources.schemas import BOX_STATS, PLAYER_GAME_LOGS, TEAM_GAME_LOGS

SCOREBOARD = "scoreboard"

# SQL types of all columns that a log feed can populate.
CELL_TYPES = {
    "game_id": "string",
    "team_id": "bigint",
    "player_id": "bigint",
    "wl": "string",
    "mins": "double",
    **{stat: "double" if stat == "tov" else "int" for stat in BOX_STATS},
    "poss": "int",
}
BASE_VALUES = ("wl", "mins", *BOX_STATS)


def _build_log_feed_spec(
    name: str, key: tuple[str, ...], value_columns: tuple[str, ...], target: TableSpec
) -> TableSpec:
    """Build a feed's spec from its target table, which may truncate doubles to 32-bit integers."""
    types = {column: CELL_TYPES[column] for column in key + value_columns}
    truncated = [
        c for c, dtype in types.items() if (dtype, target.types[c]) == ("double", "int")
    ]
    max_chars = {c: limit for c, limit in target.max_chars.items() if c in types}
    return TableSpec(name, types, key, max_chars, cut_to_int=tuple(truncated))


_TEAM_KEY = ("game_id", "team_id")
_PLAYER_KEY = ("game_id", "team_id", "player_id")
TEAM_BASE = _build_log_feed_spec("team_base", _TEAM_KEY, BASE_VALUES, TEAM_GAME_LOGS)
TEAM_ADVANCED = _build_log_feed_spec(
    "team_advanced", _TEAM_KEY, ("poss",), TEAM_GAME_LOGS
)
PLAYER_BASE = _build_log_feed_spec(
    "player_base", _PLAYER_KEY, BASE_VALUES, PLAYER_GAME_LOGS
)
PLAYER_ADVANCED = _build_log_feed_spec(
    "player_advanced", _PLAYER_KEY, ("poss",), PLAYER_GAME_LOGS
)
LOG_FEEDS = (TEAM_BASE, TEAM_ADVANCED, PLAYER_BASE, PLAYER_ADVANCED)
LOG_FEED_NAMES = [feed.name for feed in LOG_FEEDS]

# Leaf fields are strings because numbers arrive both quoted and unquoted.
_TEAM_SCHEMA = "struct<teamId string, teamTricode string, teamName string>"
_SCOREBOARD_SCHEMA = f"""scoreboard struct<games array<struct<
    gameId string, gameEt string, awayTeam {_TEAM_SCHEMA}, homeTeam {_TEAM_SCHEMA}>>>"""
_LOG_SCHEMA = (
    "resultSets array<struct<headers array<string>, rowSet array<array<string>>>>"
)


def filter_by_feeds(df: DataFrame, *feeds: str) -> DataFrame:
    """Filter rows to the given feeds. Predicate pushdown still applies to parsed responses."""
    return df.filter(F.col("feed").isin(*feeds))


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Parse each payload into one row with scoreboard ``games`` or log ``headers`` and ``row_set``.

    Only the first result set of a log is read. Invalid payloads get a failure ``reason`` and
    retain their raw ``body``; both are null otherwise.
    """
    required_header_cases = " ".join(
        f"WHEN '{feed.name}' THEN array({', '.join(repr(_column_to_header(c)) for c in feed.columns)})"
        for feed in LOG_FEEDS
    )
    parsed = parse_json_body(
        payloads, f"{_SCOREBOARD_SCHEMA}, {_LOG_SCHEMA}"
    ).selectExpr(
        "*",
        f"CASE feed {required_header_cases} END AS required",
        f"if(feed = '{SCOREBOARD}', document.scoreboard.games, NULL) AS games",
        f"if(feed = '{SCOREBOARD}', NULL, get(document.resultSets, 0).headers) AS headers",
        f"if(feed = '{SCOREBOARD}', NULL, get(document.resultSets, 0).rowSet) AS row_set",
        "coalesce(array_size(games), array_size(row_set), 0) AS listed_items",
    )
    reason = F.coalesce(
        F.expr(
            f"if(feed != '{SCOREBOARD}' AND required IS NULL, 'unknown_feed', NULL)"
        ),
        parse_error_reason(),
        F.expr(
            """CASE WHEN games IS NULL AND (headers IS NULL OR row_set IS NULL) THEN 'no_list'
                    WHEN array_distinct(array_compact(headers)) != headers
                      OR array_size(array_except(required, headers)) > 0 THEN 'bad_headers'
                    WHEN listed_items = 0 THEN 'no_items' END"""
        ),
    )
    return parsed.withColumn("reason", reason).selectExpr(
        "payload_id",
        "feed",
        "fetched_at",
        "games",
        "headers",
        "row_set",
        "listed_items",
        "reason",
        "coalesce(length(body), 0) AS body_chars",
        "if(reason IS NULL, NULL, body) AS body",
    )


def extract_scoreboard_games(responses: DataFrame) -> DataFrame:
    """Return one schedule row per scoreboard entry. Unparseable fields become null."""
    return (
        filter_by_feeds(responses, SCOREBOARD)
        .selectExpr("payload_id", "fetched_at", "posexplode(games) AS (game_pos, game)")
        .select(
            "payload_id",
            "game_pos",
            "fetched_at",
            F.expr("game.gameId AS game_id"),
            parse_wall_clock("game.gameEt").alias("game_et"),
            *_parse_team_columns("away"),
            *_parse_team_columns("home"),
        )
    )


def extract_log_rows(
    responses: DataFrame,
    feeds: Sequence[TableSpec] = LOG_FEEDS,
    columns: Iterable[str] = CELL_TYPES,
) -> DataFrame:
    """Explode the result sets of valid responses into typed rows, regardless of header order.

    Header positions are resolved once per response, so reading a cell is an array lookup. Cells
    that are unparseable or not required by the row's feed become null. ``ragged`` flags rows whose
    number of ``cells`` differs from the header count; their column values are unreliable.
    """
    valid = filter_by_feeds(responses, *(feed.name for feed in feeds)).filter(
        "reason IS NULL"
    )
    return _explode_typed_rows(valid, feeds, columns)


def validate_log_rows(
    responses: DataFrame, feeds: Sequence[TableSpec] = LOG_FEEDS
) -> DataFrame:
    """Validate each row from ``extract_log_rows`` against its feed's spec."""
    return _checked(extract_log_rows(responses, feeds), feeds)


def unpack_logs(
    responses: DataFrame, feeds: Sequence[TableSpec] = LOG_FEEDS
) -> DataFrame:
    """Return the ``validate_log_rows`` output and the feeds' invalid responses in a single pass.

    Each invalid response yields one row with its ``reason`` and ``body``. Raw ``cells`` are
    expensive to store, so they are retained only for rejected rows.
    """
    valid_row_set = F.expr("if(reason IS NULL, row_set, NULL)")
    logs = filter_by_feeds(responses, *(feed.name for feed in feeds)).withColumn(
        "row_set", valid_row_set
    )
    validated = _checked(
        _explode_typed_rows(logs, feeds, CELL_TYPES, "reason", "body"), feeds
    )
    return validated.withColumn("cells", F.expr("if(valid, NULL, cells)"))


def build_header_catalogue(responses: DataFrame) -> DataFrame:
    """List each log feed's headers with camel-case name, payload count and first/last seen time."""
    return (
        filter_by_feeds(responses, *LOG_FEED_NAMES)
        .selectExpr("feed", "fetched_at", "explode(array_distinct(headers)) AS header")
        .filter("header IS NOT NULL")
        .groupBy("feed", "header")
        .agg(
            camel_case("header").alias("camel_name"),
            F.expr("count(*) AS payloads"),
            F.expr("min(fetched_at) AS first_seen"),
            F.expr("max(fetched_at) AS last_seen"),
        )
    )


def get_request_windows(payloads: DataFrame) -> DataFrame:
    """Return the date range and season covered by each request.

    A null bound defaults to the request date for scoreboards and to the previous day for logs.
    """

    def resolve_bound(bound: str) -> Column:
        scoreboard_default = F.when(F.col("feed") == SCOREBOARD, F.col("run_date"))
        return resolve_date_bound(F.coalesce(bound, scoreboard_default), "run_date")

    return (
        payloads.withColumn("run_date", F.to_date(utc_to_book_time("fetched_at")))
        .withColumns(
            {
                "window_from": resolve_bound("date_from"),
                "window_to": resolve_bound("date_to"),
            }
        )
        .select("payload_id", "feed", "run_date", "window_from", "window_to")
        .distinct()
        .withColumn(
            "window_days", F.expr("greatest(datediff(window_to, window_from) + 1, 0)")
        )
        .withColumn("season", season_of("window_to"))
    )


def _explode_typed_rows(
    responses: DataFrame,
    feeds: Sequence[TableSpec],
    columns: Iterable[str],
    *passthrough: str,
) -> DataFrame:
    feeds_by_column = {
        name: [repr(feed.name) for feed in feeds if name in feed.types]
        for name in columns
    }
    position_exprs = {
        name: f"""if(feed IN ({", ".join(feed_names)}),
                     int(array_position(headers, '{_column_to_header(name)}')) - 1, NULL) AS {name}_at"""
        for name, feed_names in feeds_by_column.items()
        if feed_names
    }
    cast_exprs = [
        f"{parse_sql(f'get(cells, {c}_at)', CELL_TYPES[c])} AS {c}"
        for c in position_exprs
    ]
    ragged_expr = "array_size(cells) IS DISTINCT FROM width AS ragged"
    # The inline() generator stops downstream filters from re-evaluating the casts. Unlike a
    # higher-order function, it supports codegen.
    row_expr = f"inline(array(struct({', '.join([*cast_exprs, ragged_expr])})))"
    return (
        responses.selectExpr(
            "*", "array_size(headers) AS width", *position_exprs.values()
        )
        .selectExpr("*", "posexplode_outer(row_set) AS (row_pos, cells)")
        .selectExpr(
            "payload_id",
            "row_pos",
            "feed",
            "fetched_at",
            row_expr,
            "cells",
            *passthrough,
        )
    )


def _checked(df: DataFrame, feeds: Sequence[TableSpec]) -> DataFrame:
    def apply_rule_by_feed(
        ragged_sql: str, rule: Callable[[TableSpec], Column]
    ) -> Column:
        result = F.when(F.col("ragged"), F.expr(ragged_sql))
        for feed in feeds:
            result = result.when(F.expr(f"feed = '{feed.name}'"), rule(feed))
        return result

    ragged_violation = "array(struct('*' AS column_name, 'ragged' AS violation))"
    return (
        df.withColumn("valid", apply_rule_by_feed("false", is_valid))
        .withColumn(
            "violations",
            F.when(~F.col("valid"), apply_rule_by_feed(ragged_violation, violations)),
        )
        .drop("ragged")
    )


def _column_to_header(column: str) -> str:
    return "MIN" if column == "mins" else column.upper()


def _parse_team_columns(side: str) -> list[Column]:
    team = F.col(f"game.{side}Team")
    slug = team["teamTricode"]
    return [
        parse_id(team["teamId"]).alias(f"{side}_team_id"),
        slug.alias(f"{side}_team_slug"),
        team_display_name(slug, team["teamName"]).alias(f"{side}_team_name"),
    ]
