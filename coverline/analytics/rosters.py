"""Team rosters and player availability, inferred from game logs because no feed provides rosters.

A player belongs to the team of their latest appearance in the season. All window calculations over
a player's or a team's season use ``SkewAwareWindow``, which splits oversized partitions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.analytics.schedule import (
    GAME_ORDER,
    TEAM_GAME_KEY,
    TEAM_SEASON_KEY,
    add_log_dates,
    explode_team_games,
)
from coverline.functions.columns import finite
from coverline.operators.skew import SkewAwareWindow, hint_shuffle_join
from coverline.scratch import materialize

PLAYER_SEASON_KEY = ["season", "player_id"]
MEMBERSHIP_KEY = ["season", "team_id", "player_id"]
AVAILABILITY_COLUMNS = [
    "game_id",
    "team_id",
    "player_id",
    "game_date",
    "season",
    "available",
]
SPELL_COLUMNS = [
    "team_id",
    "player_id",
    "first_game_id",
    "season",
    "first_date",
    "last_date",
    "games_missed",
    "return_date",
]

# A regular is a player who played at least half of regulation time in their last game.
REGULAR_MINUTES = 24

# Maximum number of fixtures that a single stint row is exploded into.
_CHUNK_SIZE = 256
# End boundary for a stint that lasts through the end of the season.
_OPEN_END_SENTINEL = "struct(TIMESTAMP_NTZ '9999-12-31' AS game_et, '' AS game_id)"


def appearances(games: DataFrame, player_logs: DataFrame) -> DataFrame:
    """Return the logs of scheduled games in which the player recorded playing time."""
    return add_log_dates(player_logs.filter(finite("mins") > 0), games)


def build_game_rosters(fixtures: DataFrame, player_appearances: DataFrame) -> DataFrame:
    """Expand each dated team game to one row per player on the roster at the time.

    ``available`` indicates whether the player played. ``last_mins`` and ``last_pts`` come from their
    latest appearance, including the current game, and ``mean_mins`` is their season-to-date average
    for the team. All fixture columns are passed through, so join game-level data to ``fixtures``
    first, while there is still one row per team and game.

    Appearances are collapsed into stints, and each team's fixtures are numbered. Each stint then
    maps to a range of fixture numbers, so the join produces only the rows that are returned.
    """
    player_window = build_player_timeline(player_appearances)
    roster_rows = _members(
        fixtures, _build_stint_intervals(player_appearances, player_window)
    )
    appearance_rows = player_appearances.selectExpr(
        *MEMBERSHIP_KEY,
        *GAME_ORDER,
        "mins AS last_mins",
        "pts AS last_pts",
        "false AS is_fixture",
    )
    combined = roster_rows.unionByName(appearance_rows, allowMissingColumns=True)
    forward_fill_columns = {name: name for name in ("last_mins", "last_pts")}
    return (
        player_window.annotate(
            combined,
            previous=forward_fill_columns
            | {"last_game_id": F.expr("if(is_fixture, NULL, game_id)")},
            earlier_sum={
                "all_mins": "last_mins",
                "played": F.expr("int(NOT is_fixture)"),
            },
            within=["team_id"],
            then_by=["is_fixture"],
        )
        .filter("is_fixture")
        .selectExpr(
            *fixtures.columns,
            "player_id",
            *forward_fill_columns,
            "all_mins / played AS mean_mins",
            "game_id = last_game_id AS available",
        )
    )


def count_roster_games(
    fixtures: DataFrame, player_appearances: DataFrame, conditions: Mapping[str, str]
) -> DataFrame:
    """Count each team member's ``build_game_rosters`` rows without generating them.

    ``conditions`` maps names to SQL predicates on a fixture. Each produces ``<name>_with``, the
    number of matching fixtures the player played in, and ``<name>_without``, the number they missed.

    A stint's count is the difference between the running counts at its boundaries: the player's
    for games played, and the team's for all games. The logs are therefore sorted once, and only two
    rows per stint are passed downstream.
    """
    conditions = {"fixtures": "true", **conditions}
    flag_exprs = (
        f"if({condition}, 1, 0) AS {name}" for name, condition in conditions.items()
    )
    fixture_flags = materialize(
        fixtures.selectExpr(*TEAM_SEASON_KEY, *GAME_ORDER, *flag_exprs)
    )
    boundaries = _build_stint_boundaries(
        player_appearances, fixture_flags, list(conditions)
    ).withColumn("is_fixture", F.lit(False))
    combined = boundaries.unionByName(
        fixture_flags.withColumn("is_fixture", F.lit(True)), allowMissingColumns=True
    )
    team_counts = {f"team_{name}": name for name in conditions}
    return (
        SkewAwareWindow(fixture_flags, TEAM_SEASON_KEY, GAME_ORDER)
        .annotate(combined, earlier_sum=team_counts, then_by=["is_fixture"])
        .filter("NOT is_fixture")
        .groupBy(*MEMBERSHIP_KEY)
        .agg(
            *(F.expr(f"sum(sign * own_{name}) AS {name}_with") for name in conditions),
            *(
                F.expr(f"sum(sign * (team_{name} - own_{name})) AS {name}_without")
                for name in conditions
            ),
        )
        .filter("fixtures_with + fixtures_without > 0")
        .drop("fixtures_with", "fixtures_without")
    )


def build_player_timeline(df: DataFrame) -> SkewAwareWindow:
    """Build a window partitioned by season and player, in game order."""
    return SkewAwareWindow(df, PLAYER_SEASON_KEY, GAME_ORDER)


def find_player_stints(player_appearances: DataFrame) -> DataFrame:
    """Return one row per stint: a player's consecutive appearances for one team in a season."""
    player_window = build_player_timeline(player_appearances)
    flagged_appearances = _flag_stint_starts(player_appearances, player_window)
    stints = (
        player_window.annotate(
            flagged_appearances, earlier_sum={"earlier_moves": F.expr("int(moved)")}
        )
        .withColumn("stint_no", F.expr("int(earlier_moves + int(moved))"))
        .groupBy("player_id", "season", "stint_no", "team_id")
        .agg(
            F.expr("min(game_date) AS first_date"),
            F.expr("max(game_date) AS last_date"),
            F.expr("count(*) AS appearances"),
            *(
                F.expr(f"max({name}) FILTER (WHERE moved) AS {name}")
                for name in GAME_ORDER
            ),
        )
    )
    return player_window.annotate(stints, following={"next_team_id": "team_id"}).drop(
        *GAME_ORDER
    )


def find_missed_games(roster: DataFrame) -> DataFrame:
    """Return the roster rows for missed games. Consecutive absences share a ``spell_no``."""
    return (
        build_player_timeline(roster)
        .annotate(
            roster,
            following={"next_date": "game_date"},
            earlier_sum={"spell_no": F.expr("int(available)")},
            within=["team_id"],
        )
        .filter("NOT available")
    )


def find_absence_spells(roster: DataFrame) -> DataFrame:
    """Return one row per run of consecutive missed games, with the player's return date, if any.

    ``mean_mins`` is the player's average minutes for the team before the absence.
    """
    return (
        find_missed_games(roster)
        .groupBy(*MEMBERSHIP_KEY, "spell_no")
        .agg(
            F.expr("min_by(game_id, struct(game_et, game_id)) AS first_game_id"),
            F.expr("min(game_date) AS first_date"),
            F.expr("max(game_date) AS last_date"),
            F.expr("count(*) AS games_missed"),
            F.expr("max_by(next_date, struct(game_et, game_id)) AS return_date"),
            F.expr("min_by(mean_mins, struct(game_et, game_id)) AS mean_mins"),
        )
    )


def compute_lineup_shortfall(roster: DataFrame) -> DataFrame:
    """Aggregate absences and missing minutes for each team game with a known lineup."""
    is_regular = f"last_mins >= {REGULAR_MINUTES}"
    return (
        roster.groupBy(*TEAM_GAME_KEY, "season")
        .agg(
            F.expr("count(*) AS roster_size"),
            F.expr("count_if(NOT available) AS absent_players"),
            F.expr(f"count_if(NOT available AND {is_regular}) AS absent_regulars"),
            F.expr("sum(if(available, 0, mean_mins)) AS missing_mins"),
        )
        .filter("absent_players < roster_size")
    )


def get_known_lineups(player_appearances: DataFrame) -> DataFrame:
    """Return the game and team keys that have logs. Without logs, all players falsely appear absent."""
    return player_appearances.select(*TEAM_GAME_KEY).distinct()


def known_roster(games: DataFrame, player_appearances: DataFrame) -> DataFrame:
    """Build rosters for the games in which the team's lineup is known."""
    fixtures = explode_team_games(games).join(
        get_known_lineups(player_appearances), TEAM_GAME_KEY, "left_semi"
    )
    return build_game_rosters(fixtures, player_appearances)


def _flag_stint_starts(
    player_appearances: DataFrame, player_window: SkewAwareWindow
) -> DataFrame:
    """Add a ``moved`` flag marking the first appearance of each stint."""
    with_previous_team = player_window.annotate(
        player_appearances, previous={"last_team_id": "team_id"}
    )
    return with_previous_team.withColumn(
        "moved", F.expr("NOT team_id <=> last_team_id")
    )


def _build_stint_intervals(
    player_appearances: DataFrame, player_window: SkewAwareWindow
) -> DataFrame:
    """Return each stint as a game interval ``[since, until)``. ``until`` is null if open-ended."""
    starts = (
        _flag_stint_starts(player_appearances, player_window)
        .filter("moved")
        .select(*MEMBERSHIP_KEY, *GAME_ORDER)
    )
    intervals = starts.withColumn("since", F.struct(*GAME_ORDER))
    return player_window.annotate(intervals, following={"until": "since"})


def _build_stint_boundaries(
    player_appearances: DataFrame, fixture_flags: DataFrame, flag_columns: list[str]
) -> DataFrame:
    """Return two rows per stint: its inclusive start (``sign`` -1) and exclusive end (``sign`` 1).

    ``own_<flag>`` is the sum of that fixture flag over the player's appearances before the boundary.
    """
    flagged_appearances = player_appearances.join(
        hint_shuffle_join(fixture_flags.select(*TEAM_GAME_KEY, *flag_columns)),
        TEAM_GAME_KEY,
        "left",
    )
    running_counts = build_player_timeline(player_appearances).annotate(
        flagged_appearances.select(*MEMBERSHIP_KEY, *GAME_ORDER, *flag_columns).fillna(
            0, flag_columns
        ),
        previous={"last_team_id": "team_id"},
        following={"next_team_id": "team_id", "next_game": F.struct(*GAME_ORDER)},
        earlier_sum={f"own_{flag}": flag for flag in flag_columns},
    )
    boundaries_expr = f"""stack(2, -1, last_team_id, struct(game_et, game_id),
                             1, next_team_id, coalesce(next_game, {_OPEN_END_SENTINEL}))
                    AS (sign, other_team_id, place)"""
    count_exprs = (
        f"own_{flag} + if(sign > 0, {flag}, 0) AS own_{flag}" for flag in flag_columns
    )
    return (
        running_counts.selectExpr("*", boundaries_expr)
        .filter("NOT team_id <=> other_team_id")
        .selectExpr(*MEMBERSHIP_KEY, "place.*", "sign", *count_exprs)
    )


def _members(fixtures: DataFrame, stint_intervals: DataFrame) -> DataFrame:
    """Join each fixture to the ``player_id`` of every stint that contains it.

    Stint boundaries are unioned and sorted with the team's fixtures, so a running count gives the
    number of fixtures before each boundary.
    """
    boundaries = stint_intervals.selectExpr(
        *TEAM_SEASON_KEY,
        f"inline(array(since, coalesce(until, {_OPEN_END_SENTINEL})))",
        "struct(player_id, since) AS stint",
        "false AS is_fixture",
    )
    combined = materialize(
        fixtures.withColumn("is_fixture", F.lit(True)).unionByName(
            boundaries, allowMissingColumns=True
        )
    )
    numbered = SkewAwareWindow(combined, TEAM_SEASON_KEY, GAME_ORDER).annotate(
        combined,
        earlier_sum={"fixture_no": F.expr("int(is_fixture)")},
        then_by=["is_fixture"],
    )
    # Explode in two steps, repartitioning in between to spread long stints across tasks.
    stint_fixtures = (
        numbered.filter("NOT is_fixture")
        .groupBy(*TEAM_SEASON_KEY, "stint")
        .agg(
            F.expr("min(fixture_no) AS first_no"),
            F.expr("max(fixture_no) - 1 AS last_no"),
        )
        .filter("first_no <= last_no")
        .withColumn(
            "run",
            F.expr(
                f"explode(sequence(first_no DIV {_CHUNK_SIZE}, last_no DIV {_CHUNK_SIZE}))"
            ),
        )
        .repartition(*TEAM_SEASON_KEY, "run")
        .selectExpr(
            *TEAM_SEASON_KEY,
            "stint.player_id",
            f"""explode(sequence(greatest(first_no, run * {_CHUNK_SIZE}),
                                 least(last_no, (run + 1) * {_CHUNK_SIZE} - 1))) AS fixture_no""",
        )
    )
    roster_rows = numbered.filter("is_fixture").join(
        hint_shuffle_join(stint_fixtures), [*TEAM_SEASON_KEY, "fixture_no"]
    )
    return roster_rows.select(*fixtures.columns, "player_id", "is_fixture")
