"""Data quality checks for issues that the stored tables' constraints cannot catch."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverline.analytics.matching import MATCH_KEY, deduplicate_events
from coverline.analytics.schedule import TEAM_GAME_KEY, explode_team_games
from coverline.functions.betting import implied_probability
from coverline.functions.columns import finite
from coverline.operators.constraints import validate_schema
from coverline.operators.spec import TableSpec
from coverline.sources.schemas import (
    BOOK_EVENTS,
    BOX_STATS,
    LEAGUE_GAMES,
    PLAYER_GAME_LOGS,
    STORED_TABLES,
    TEAM_GAME_LOGS,
    TEAM_ODDS,
)
from coverline.sources.warehouse import Warehouse

# Maps each child table to the parent table that its foreign key references.
_PARENT_TABLES = {
    TEAM_ODDS.name: BOOK_EVENTS,
    TEAM_GAME_LOGS.name: LEAGUE_GAMES,
    PLAYER_GAME_LOGS.name: LEAGUE_GAMES,
}

# Row-level consistency rules for box scores. Each condition is true when the rule is violated.
_BOX_SCORE_RULES = {
    "points": "pts != 2L * fgm + fg3m + ftm",
    "rebounds": "reb != bigint(oreb) + dreb",
    "shots": "fgm > fga OR fg3m > fg3a OR fg3m > fgm OR ftm > fta",
}


def check_table_health(warehouse: Warehouse) -> DataFrame:
    """Count rows, distinct keys, incomplete rows and orphan rows in every stored table.

    Raises if a table's files do not match its declared schema.
    """
    return reduce(
        DataFrame.unionByName,
        (_compute_health_metrics(warehouse, spec) for spec in STORED_TABLES),
    )


def compute_game_totals(
    games: DataFrame, team_logs: DataFrame, player_logs: DataFrame
) -> DataFrame:
    """Compute row counts and control totals of both log tables for every game in any input."""
    stats = ("pts", "ast", "poss")
    return (
        games.select("game_id", "game_et")
        .join(aggregate_log_totals(team_logs, "team_{}", stats), "game_id", "full")
        .join(aggregate_log_totals(player_logs, "player_{}", stats), "game_id", "full")
        .fillna(0)
    )


def aggregate_log_totals(
    logs: DataFrame, name_format: str, stats: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` and sum ``stats`` per game, naming the columns with ``name_format``."""
    agg_exprs = {"rows": "count(*)"} | {stat: f"sum({stat})" for stat in stats}
    return logs.groupBy("game_id").agg(
        *(
            F.expr(f"{expr} AS {name_format.format(name)}")
            for name, expr in agg_exprs.items()
        )
    )


def reconcile_box_scores(team_logs: DataFrame, player_logs: DataFrame) -> DataFrame:
    """Return the stats where the sum of a team's player logs differs from its team log.

    Turnovers are excluded because some are charged to the team rather than to a player.
    """
    stats = [stat for stat in BOX_STATS if stat != "tov"]
    player_totals = player_logs.groupBy(*TEAM_GAME_KEY).agg(
        F.expr("count(*) AS player_rows"),
        *(F.expr(f"sum({s}) AS {s}_sum") for s in stats),
    )
    stack_args = ", ".join(f"'{stat}', bigint({stat}), {stat}_sum" for stat in stats)
    return (
        team_logs.join(player_totals, TEAM_GAME_KEY, "full")
        .selectExpr(
            *TEAM_GAME_KEY,
            f"stack({len(stats)}, {stack_args}) AS (stat, team_value, player_sum)",
            "coalesce(player_rows, 0) AS player_rows",
        )
        .filter("team_value IS DISTINCT FROM player_sum")
    )


def check_box_score_rules(team_logs: DataFrame, player_logs: DataFrame) -> DataFrame:
    """Find internally inconsistent logs, and team logs whose result contradicts the final score."""

    def find_violations(
        logs: DataFrame, spec: TableSpec, rules: Mapping[str, str]
    ) -> DataFrame:
        rule_exprs = ", ".join(
            f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
        )
        return logs.selectExpr(
            f"'{spec.name}' AS source_table",
            "game_id",
            f"{spec.key[1]} AS subject_id",
            f"explode(array({rule_exprs})) AS broken_rule",
        ).filter("broken_rule IS NOT NULL")

    team_result = F.struct("team_id", "pts", "wl")
    head_to_head = (
        team_logs.groupBy("game_id")
        .agg(
            F.expr("count(*) AS logs"),
            F.min(team_result).alias("a"),
            F.max(team_result).alias("b"),
        )
        .filter("logs = 2")
        .selectExpr("game_id", "stack(2, a, b.pts, b, a.pts) AS (own, against)")
        .select("game_id", "own.*", "against")
    )
    winner_rule = {
        "winner": "NOT (pts > against AND wl = 'W' OR pts < against AND wl = 'L')"
    }
    return (
        find_violations(team_logs, TEAM_GAME_LOGS, _BOX_SCORE_RULES)
        .unionByName(find_violations(head_to_head, TEAM_GAME_LOGS, winner_rule))
        .unionByName(find_violations(player_logs, PLAYER_GAME_LOGS, _BOX_SCORE_RULES))
    )


def find_stat_corrections(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Find stored player stats that differ in ``incoming``, which must have one row per key."""
    stats = ("mins", "poss", *BOX_STATS)
    join_keys = list(PLAYER_GAME_LOGS.key)
    stack_args = ", ".join(
        f"'{stat}', double(old.{stat}), double(new.{stat})" for stat in stats
    )
    return (
        stored.alias("old")
        .join(incoming.alias("new"), join_keys)
        .selectExpr(
            *join_keys,
            f"stack({len(stats)}, {stack_args}) AS (stat, old_value, new_value)",
        )
        .filter("old_value != new_value")
    )


def find_odds_side_mismatches(odds: DataFrame) -> DataFrame:
    """Find events with only one side, spreads that do not sum to zero, or mismatched totals."""
    event_lines = (
        odds.filter("team_type IN ('Home', 'Away')")
        .withColumns(
            {"spread": finite("spread_line"), "total": finite("total_points_line")}
        )
        .groupBy("event_id")
        .agg(
            F.expr("count(*) AS sides"),
            *(
                F.expr(
                    f"max({line}) FILTER (WHERE team_type = '{side}') AS {side.lower()}_{line}"
                )
                for line in ("spread", "total")
                for side in ("Home", "Away")
            ),
        )
    )
    checks_expr = """stack(3,
        'one_side', sides = 1, NULL, NULL,
        'spread', home_spread != -away_spread, home_spread, away_spread,
        'total', home_total != away_total, home_total, away_total
    ) AS (problem, found, home_value, away_value)"""
    return event_lines.selectExpr("event_id", checks_expr).filter("found").drop("found")


def check_game_completeness(
    games: DataFrame,
    events: DataFrame,
    odds: DataFrame,
    team_logs: DataFrame,
    player_logs: DataFrame,
) -> DataFrame:
    """Report each scheduled game's first missing input for comparing its line with availability."""
    spread_counts = (
        odds.filter(
            F.expr("team_type IN ('Home', 'Away')") & finite("spread_line").isNotNull()
        )
        .groupBy("event_id")
        .agg(F.expr("count(*) AS spread_sides"))
    )
    event_coverage = deduplicate_events(events).join(spread_counts, "event_id", "left")
    game_coverage = add_log_coverage(games, team_logs, player_logs).join(
        event_coverage, MATCH_KEY, "left"
    )
    status_expr = """CASE WHEN matched_events = 0 THEN 'no_event'
                     WHEN spread_sides < 2 THEN 'no_spread'
                     WHEN logged_sides < 2 THEN 'no_score'
                     WHEN lineup_sides < 2 THEN 'no_lineup' ELSE 'complete' END"""
    return game_coverage.selectExpr(
        "game_id",
        "coalesce(events_for_game, 0) AS matched_events",
        "event_id",
        "int(coalesce(spread_sides, 0)) AS spread_sides",
        "logged_sides",
        "lineup_sides",
    ).withColumn("status", F.expr(status_expr))


def add_log_coverage(
    games: DataFrame, team_logs: DataFrame, player_logs: DataFrame
) -> DataFrame:
    """Add per-game counts of sides with a team log and sides with a player who logged minutes."""
    coverage_flags = (
        team_logs.selectExpr(*TEAM_GAME_KEY, "1 AS logged", "0 AS lined_up")
        .union(
            player_logs.filter(finite("mins") > 0).selectExpr(*TEAM_GAME_KEY, "0", "1")
        )
        .groupBy(*TEAM_GAME_KEY)
        .agg(F.max("logged"), F.max("lined_up"))
    )
    game_coverage = games
    for side in ("home", "away"):
        join_keys = ["game_id", f"{side}_team_id"]
        game_coverage = game_coverage.join(
            coverage_flags.toDF(*join_keys, f"{side}_logged", f"{side}_lined_up"),
            join_keys,
            "left",
        )
    return game_coverage.selectExpr(
        *games.columns,
        "coalesce(home_logged, 0) + coalesce(away_logged, 0) AS logged_sides",
        "coalesce(home_lined_up, 0) + coalesce(away_lined_up, 0) AS lineup_sides",
    )


def find_refetch_windows(
    games: DataFrame, team_logs: DataFrame, player_logs: DataFrame
) -> DataFrame:
    """Find ranges of consecutive dates on which any team's game logs are missing, per log table.

    Each range is one backfill request. A request covers one season, so ranges never span seasons.
    """

    def find_missing_logs(logs: DataFrame, spec: TableSpec) -> DataFrame:
        missing = explode_team_games(games).join(
            logs.select(*TEAM_GAME_KEY).distinct(), TEAM_GAME_KEY, "anti"
        )
        return missing.withColumn("log_table", F.lit(spec.name))

    # The window runs after aggregation, so it has at most one row per table and date.
    row_num = F.row_number().over(
        Window.partitionBy("log_table", "season").orderBy("game_date")
    )
    return (
        find_missing_logs(team_logs, TEAM_GAME_LOGS)
        .unionByName(find_missing_logs(player_logs, PLAYER_GAME_LOGS))
        .groupBy("log_table", "season", "game_date")
        .agg(F.expr("count(DISTINCT game_id) AS games"))
        .withColumn("run", F.unix_date("game_date") - row_num)
        .groupBy("log_table", "season", "run")
        .agg(
            F.expr("min(game_date) AS date_from"),
            F.expr("max(game_date) AS date_to"),
            F.expr("sum(games) AS games"),
        )
        .drop("run")
    )


def find_stale_stored_odds(odds: DataFrame, lines: DataFrame) -> DataFrame:
    """Find stored odds that are missing or differ from the closing values in the update log.

    ``difference`` is the absolute difference, for ranking: in points, or in percentage points of
    implied probability for moneylines. It is null when the stored value is missing.
    """
    probability_diff = implied_probability("stored_value") - implied_probability(
        "closing_value"
    )
    points_diff = F.col("stored_value") - F.col("closing_value")
    difference = F.abs(
        F.when(F.col("market") == "moneyline", 100 * probability_diff).otherwise(
            points_diff
        )
    )
    unpivot_expr = """stack(3, 'spread', spread_line, close_spread,
                          'moneyline', odds_moneyline, close_moneyline,
                          'total', total_points_line, close_total)
                 AS (market, stored_value, closing_value)"""
    return (
        odds.join(lines, list(TEAM_ODDS.key))
        .selectExpr(*TEAM_ODDS.key, unpivot_expr)
        .withColumn("stored_value", finite("stored_value"))
        .filter(
            "closing_value IS NOT NULL AND stored_value IS DISTINCT FROM closing_value"
        )
        .withColumn("difference", difference)
    )


def _compute_health_metrics(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    validate_schema(warehouse.stored_schema(spec), spec)
    is_incomplete = " OR ".join(
        f"nanvl({name}, NULL) IS NULL" if data_type == "double" else f"{name} IS NULL"
        for name, data_type in spec.types.items()
    )
    count_exprs = {
        "row_count": "count(*)",
        "key_count": "1",
        "incomplete_rows": f"count_if({is_incomplete})",
    }
    total_aggs = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_exprs]
    counts_by_key = (
        warehouse.read(spec)
        .groupBy(*spec.key)
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
    )
    orphan_count_expr = "0L"
    if parent := _PARENT_TABLES.get(spec.name):
        parent_keys = (
            warehouse.read(parent).selectExpr(*parent.key, "true AS known").distinct()
        )
        counts_by_key = (
            counts_by_key.groupBy(*parent.key)
            .agg(*total_aggs)
            .join(parent_keys, list(parent.key), "left")
        )
        orphan_count_expr = "coalesce(sum(row_count) FILTER (WHERE known IS NULL), 0)"
    return counts_by_key.select(
        F.lit(spec.name).alias("table_name"),
        *total_aggs,
        F.expr(f"{orphan_count_expr} AS orphan_rows"),
    )
