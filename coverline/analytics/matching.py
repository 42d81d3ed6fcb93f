"""Match sportsbook events to league games.

The feeds have no common ID, so events and games are joined on home team slug and date. Each feed's
date comes from its own stored timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverline.functions.dates import (
    LEAGUE_ZONE,
    book_time_to_utc,
    season_of,
    utc_to_zone,
)

MATCH_KEY = ["game_date", "home_team_slug"]
CROSSWALK_FUNCTION = "team_event_crosswalk"
_NUM_SALT_BUCKETS = 1024


def add_event_dates(events: DataFrame) -> DataFrame:
    """Add ``game_date``, derived from the sportsbook's start time."""
    return events.withColumn("game_date", F.to_date("start_date"))


def join_events_to_games(events: DataFrame, games: DataFrame) -> DataFrame:
    """Return all matching event-game pairs. ``games`` must already have ``game_date``."""
    dated_events = add_event_dates(events).select("event_id", *MATCH_KEY)
    return dated_events.join(games.select("game_id", *MATCH_KEY), MATCH_KEY)


def deduplicate_events(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest (highest) event ID and the event count per date and home team slug.

    Joining games to this result instead of the raw events avoids fan-out for relisted games.
    ``extra_aggs`` are additional aggregates to compute per group.
    """
    return (
        add_event_dates(events)
        .groupBy(*MATCH_KEY)
        .agg(
            F.expr("max(event_id) AS event_id"),
            F.expr("count(*) AS events_for_game"),
            *extra_aggs,
        )
    )


def build_event_crosswalk(events: DataFrame, games: DataFrame) -> DataFrame:
    """Return all event-game pairs, flagging the canonical event for each game.

    Events are salted, and each game is replicated only to the salt buckets that contain its events.
    This spreads a heavily relisted game across tasks without replicating games listed once.
    """
    salted_events = events.withColumn(
        "share", F.pmod(F.hash("event_id"), F.lit(_NUM_SALT_BUCKETS))
    )
    canonical_events = deduplicate_events(
        salted_events, F.collect_set("share").alias("shares")
    )
    matched_games = games.join(
        canonical_events.withColumnRenamed("event_id", "chosen_id"), MATCH_KEY
    )
    return (
        add_event_dates(salted_events)
        .join(
            matched_games.withColumn("share", F.explode("shares")),
            [*MATCH_KEY, "share"],
        )
        .withColumn("is_chosen", F.expr("event_id = chosen_id"))
        .select("event_id", "game_id", "game_date", "events_for_game", "is_chosen")
    )


def register_crosswalk_function(events: DataFrame, games: DataFrame) -> None:
    """Register the table function ``team_event_crosswalk('<slug>')``.

    It returns the event-game pairs for one team's home and away events.
    """
    dated_events = add_event_dates(events).select(
        "event_id", "away_team_slug", *MATCH_KEY
    )
    pairs = dated_events.join(games.select("game_id", *MATCH_KEY), MATCH_KEY)
    pairs.createOrReplaceTempView(f"{CROSSWALK_FUNCTION}_pairs")
    events.sparkSession.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {CROSSWALK_FUNCTION}(team STRING)
            RETURNS TABLE (event_id BIGINT, game_id STRING, game_date DATE)
            RETURN SELECT event_id, game_id, game_date FROM {CROSSWALK_FUNCTION}_pairs
                   WHERE home_team_slug = team OR away_team_slug = team"""
    )


def compute_feed_coverage(events: DataFrame, games: DataFrame) -> DataFrame:
    """Flag whether each game is in the schedule, the sportsbook or both, by date and away slug."""
    league_games = games.selectExpr(
        "away_team_slug", "game_date AS day", "game_date", "true AS in_league"
    )
    book_events = add_event_dates(events).selectExpr(
        "away_team_slug",
        "game_date AS day",
        "game_date AS event_date",
        "true AS in_odds",
    )
    # Build the full outer join from anti and left joins, as Spark can split skewed keys in those.
    join_keys = ["away_team_slug", "day"]
    unmatched_games = league_games.join(book_events.distinct(), join_keys, "left_anti")
    joined_events = book_events.join(league_games, join_keys, "left")
    return unmatched_games.unionByName(joined_events, allowMissingColumns=True).drop(
        "day"
    )


def find_unmatched(events: DataFrame, games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the unmatched events (with ``game_date`` added) and the unmatched games."""
    dated_events = add_event_dates(events)
    return (
        dated_events.join(games, MATCH_KEY, "left_anti"),
        games.join(dated_events.select(*MATCH_KEY).distinct(), MATCH_KEY, "left_anti"),
    )


def rematch_moved_events(
    events: DataFrame, games: DataFrame, max_days: int = 7
) -> DataFrame:
    """Match each unmatched event to the nearest unmatched game between the same two teams.

    Events are exploded to one row per date within ``max_days``, making the range join an equi-join.
    """
    unmatched_events, unmatched_games = find_unmatched(events, games)
    teams_expr = "array_sort(array(home_team_slug, away_team_slug)) AS teams"
    exploded_events = unmatched_events.selectExpr(
        "event_id",
        "start_date",
        "home_team_slug AS listed_home",
        teams_expr,
        f"explode(sequence({-max_days:d}, {max_days:d})) AS days_moved",
    ).withColumn("game_date", F.date_add("start_date", "days_moved"))
    candidate_games = unmatched_games.selectExpr(
        "game_id", "game_et", "game_date", "home_team_slug", teams_expr
    )
    nearest_game_expr = """min(if(game_id IS NULL, NULL, struct(
        abs(game_et - start_date) AS distance, game_id, days_moved,
        home_team_slug != listed_home AS sides_swapped))) AS nearest"""
    return (
        exploded_events.join(candidate_games, ["teams", "game_date"], "left")
        .groupBy("event_id")
        .agg(F.expr(nearest_game_expr))
        .select(
            "event_id", "nearest.game_id", "nearest.days_moved", "nearest.sides_swapped"
        )
    )


def suggest_slug_fixes(events: DataFrame, games: DataFrame) -> DataFrame:
    """Suggest a league team for each sportsbook slug that is missing from the league feed.

    The suggestion is the team that most often matches on date, home or away side, and opponent.
    """
    matchup_keys = ["game_date", "at_home", "opponent"]

    def unpivot_sides(df: DataFrame, slug_col: str) -> DataFrame:
        return df.selectExpr(
            "game_date",
            f"""stack(2, true, home_team_slug, away_team_slug,
                         false, away_team_slug, home_team_slug)
                AS (at_home, {slug_col}, opponent)""",
        )

    league_sides = unpivot_sides(games, "team_slug")
    known_slugs = league_sides.selectExpr("team_slug AS book_slug").distinct()
    unknown_slugs = (
        unpivot_sides(add_event_dates(events), "book_slug")
        .groupBy("book_slug", *matchup_keys)
        .agg(F.expr("count(*) AS listings"))
        .join(known_slugs, "book_slug", "left_anti")
    )
    candidates = league_sides.groupBy("team_slug", *matchup_keys).agg(
        F.expr("count(*) AS games")
    )
    return (
        unknown_slugs.join(candidates, matchup_keys, "left")
        .groupBy("book_slug", "team_slug")
        .agg(F.expr("coalesce(sum(listings * games), 0) AS votes"))
        .groupBy("book_slug")
        .agg(
            F.expr("min_by(team_slug, struct(-votes, team_slug)) AS team_slug"),
            F.expr("max(votes) AS votes"),
            F.expr("sum(votes) AS total_votes"),
        )
    )


def compute_local_start_times(
    events: DataFrame, time_zone: str = LEAGUE_ZONE
) -> DataFrame:
    """Compute local start times and flag events that the fixed UTC offset put on the wrong date."""
    return (
        events.select(
            "event_id", "start_date", book_time_to_utc("start_date").alias("start_utc")
        )
        .withColumn("start_eastern", utc_to_zone("start_utc", time_zone))
        .selectExpr(
            "event_id",
            "start_utc",
            "start_eastern",
            "to_date(start_date) AS stored_day",
            "to_date(start_eastern) AS eastern_day",
            "stored_day != eastern_day AS day_differs",
        )
        .withColumn("season", season_of("eastern_day"))
    )
