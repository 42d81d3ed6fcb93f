"""Parse sportsbook snapshots into upcoming games and their odds.

A snapshot contains a list of events and, separately, one offer group per event. All positional
lookups are resolved within the snapshot's own row, so unnesting needs no shuffle and never mixes
values from different snapshots.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverline.functions.columns import find_first_by_field
from coverline.functions.dates import utc_to_book_time, utc_to_zone
from coverline.functions.parsing import (
    MATCHUP_SEPARATOR,
    exact_int,
    parse_id,
    parse_sql,
    parse_wall_clock,
    split_matchup,
)
from coverline.sources.bodies import parse_error_reason, parse_json_body

FEED = "sportsbook"
DEFAULT_LEAGUE = "HOOP"

# Sportsbook identifiers for the main pre-game lines.
GAME_LINES_CATEGORY = "Game Lines"
GAME_LINES_SUBCATEGORY = 4511
MARKETS = ["Spread", "Moneyline", "Total"]
UPCOMING_STATE = "NOT_STARTED"

# Leaf fields are strings because numbers arrive both quoted and unquoted.
_SNAPSHOT_SCHEMA = """
    eventGroup struct<
        events array<struct<
            eventId string, nameIdentifier string, startDate string,
            teamShortName1 string, teamShortName2 string, eventStatus struct<state string>>>,
        offerCategories array<struct<
            name string,
            offerSubcategoryDescriptors array<struct<
                subcategoryId string,
                offerSubcategory struct<offers array<array<struct<
                    eventId string, label string,
                    outcomes array<struct<label string, oddsAmerican string, line string>>
                >>>>
            >>
        >>
    >
"""


@dataclass(frozen=True)
class BookSettings:
    """Settings for selecting a snapshot's lines and assigning its events a league and time zone.

    ``zone`` is the time zone of stored start times. If unset, a fixed UTC-5 offset is used.
    """

    league: str = DEFAULT_LEAGUE
    category: str = GAME_LINES_CATEGORY
    subcategory: int = GAME_LINES_SUBCATEGORY
    zone: str | None = None


DEFAULT_SETTINGS = BookSettings()


def parse_snapshots(
    payloads: DataFrame, settings: BookSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse each payload into one row with its ``events`` and one subcategory's ``offer_groups``.

    Only the first matching category and subcategory are used; later ones contain alternate lines.
    Invalid payloads get a failure ``reason`` and retain their raw ``body``; both are null
    otherwise.
    """
    category = find_first_by_field(
        "document.eventGroup.offerCategories", "name", settings.category
    )
    descriptors = category["offerSubcategoryDescriptors"]
    subcategory = find_first_by_field(
        descriptors, "subcategoryId", str(settings.subcategory)
    )
    no_events_reason = F.expr(
        "CASE WHEN events IS NULL THEN 'no_list' WHEN array_size(events) = 0 THEN 'no_items' END"
    )
    return (
        parse_json_body(payloads, _SNAPSHOT_SCHEMA)
        .withColumns(
            {"events": F.col("document.eventGroup.events"), "main": subcategory}
        )
        .withColumn("reason", F.coalesce(parse_error_reason(), no_events_reason))
        .selectExpr(
            "payload_id",
            f"'{FEED}' AS feed",
            "fetched_at",
            "events",
            "main.offerSubcategory.offers AS offer_groups",
            "coalesce(array_size(events), 0) AS listed_items",
            "reason",
            "coalesce(length(body), 0) AS body_chars",
            "if(reason IS NULL, NULL, body) AS body",
        )
    )


def extract_events(snapshots: DataFrame, zone: str | None = None) -> DataFrame:
    """Explode each snapshot's events into typed rows. Unparseable fields become null."""
    away_name, home_name = split_matchup("event.nameIdentifier")
    start_utc = parse_wall_clock("event.startDate")
    return snapshots.selectExpr(
        "payload_id", "fetched_at", "posexplode(events) AS (event_pos, event)"
    ).select(
        "payload_id",
        "event_pos",
        "fetched_at",
        parse_id("event.eventId").alias("event_id"),
        (utc_to_zone(start_utc, zone) if zone else utc_to_book_time(start_utc)).alias(
            "start_date"
        ),
        F.expr("event.teamShortName1 AS away_team_slug"),
        F.expr("event.teamShortName2 AS home_team_slug"),
        away_name.alias("away_team_name"),
        home_name.alias("home_team_name"),
        F.expr("event.eventStatus.state AS game_state"),
        _is_upcoming_game(F.col("event")).eqNullSafe(True).alias("upcoming"),
    )


def extract_upcoming_events(
    snapshots: DataFrame, settings: BookSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the events that are games between two teams and have not started."""
    return (
        extract_events(snapshots, settings.zone)
        .filter("upcoming")
        .drop("game_state", "upcoming")
        .withColumn("league_slug", F.lit(settings.league))
    )


def filter_snapshots_with_offers(snapshots: DataFrame) -> DataFrame:
    """Keep snapshots with at least one offer group. The others are not worth storing."""
    return snapshots.filter("array_size(offer_groups) > 0")


def offer_counts(snapshots: DataFrame) -> DataFrame:
    """Count the events, upcoming games and offer groups in each snapshot."""
    return snapshots.withColumn(
        "upcoming", F.filter("events", _is_upcoming_game)
    ).selectExpr(
        "payload_id",
        "listed_items AS listed_events",
        "coalesce(array_size(upcoming), 0) AS upcoming_events",
        "coalesce(array_size(offer_groups), 0) AS offer_groups",
        "coalesce(array_size(offer_groups), 0) > 0 AS has_offers",
    )


def extract_outcomes(snapshots: DataFrame) -> DataFrame:
    """Return one row per outcome of each group's first spread, moneyline and total offer.

    An offer is skipped if its prices, labels or lines (where required) are all null. Team names
    come from the event's last upcoming entry in the same snapshot, and are null for games that
    have started.
    """
    upcoming_events = F.reverse(F.filter("events", _is_upcoming_game))
    event_id = parse_id(F.expr("get(offers, 0).eventId"))
    away_name, home_name = split_matchup(
        F.expr("get(listings, listing).nameIdentifier")
    )
    offer_groups = (
        snapshots.withColumn("listings", upcoming_events)
        .withColumn("listed_ids", F.transform("listings.eventId", parse_id))
        .selectExpr("*", "posexplode(offer_groups) AS (group_pos, offers)")
        .withColumn("event_id", event_id)
        .withColumn(
            "listing", F.expr("CAST(array_position(listed_ids, event_id) AS int) - 1")
        )
        .withColumns({"away_team_name": away_name, "home_team_name": home_name})
    )
    offers = (
        offer_groups.withColumn("odd_type", F.explode(F.lit(MARKETS)))
        .withColumn(
            "sent",
            find_first_by_field("offers", "label", F.col("odd_type"))["outcomes"],
        )
        .filter(
            """array_max(sent.oddsAmerican) IS NOT NULL AND array_max(sent.label) IS NOT NULL
               AND (odd_type = 'Moneyline' OR array_max(sent.line) IS NOT NULL)"""
        )
    )
    return offers.selectExpr(
        "*", "posexplode(sent) AS (outcome_pos, outcome)"
    ).selectExpr(
        "payload_id",
        "group_pos",
        "odd_type",
        "outcome_pos",
        "event_id",
        "outcome.label",
        "outcome.oddsAmerican AS price_text",
        f"{parse_sql('outcome.oddsAmerican', 'double')} AS price",
        f"if(odd_type = 'Moneyline', NULL, {parse_sql('outcome.line', 'double')}) AS line",
        "fetched_at",
        "away_team_name",
        "home_team_name",
    )


def extract_pre_game_outcomes(snapshots: DataFrame) -> DataFrame:
    """Return the outcomes of upcoming games with both team names, excluding in-play prices."""
    return extract_outcomes(snapshots).filter("home_team_name IS NOT NULL")


def extract_side_odds(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot, upcoming game and side that has a price.

    An outcome is assigned to the home side if its label matches the home team name, and to the
    away side otherwise. A side with multiple quotes gets its first price and its last line. The
    game total comes from the Over line. The aggregation also deduplicates repeated payloads.
    """
    outcomes = extract_pre_game_outcomes(snapshots).selectExpr(
        "*",
        "shiftleft(CAST(group_pos AS bigint), 32) + outcome_pos AS place",
        """CASE WHEN label IN ('Over', 'Under') THEN label
                WHEN label = home_team_name THEN 'Home' ELSE 'Away' END AS backs""",
    )

    def build_agg_sql(agg_func: str, column: str, market: str, selection: str) -> str:
        condition = (
            f"odd_type = '{market}' AND backs = '{selection}' AND {column} IS NOT NULL"
        )
        return f"{agg_func}({column}, if({condition}, place, NULL))"

    side_structs = [
        f"""struct('{side}' AS team_type, fetched_at,
                   {build_agg_sql("min_by", "price", "Moneyline", side)} AS odds_moneyline,
                   {build_agg_sql("min_by", "price", "Spread", side)} AS odds_spread,
                   {build_agg_sql("max_by", "line", "Spread", side)} AS spread_line,
                   {build_agg_sql("max_by", "line", "Total", "Over")} AS total_points_line)"""
        for side in ("Away", "Home")
    ]
    return (
        outcomes.groupBy("payload_id", "event_id", "fetched_at")
        .agg(F.expr(f"array({', '.join(side_structs)}) AS sides"))
        .selectExpr("payload_id", "event_id", "inline(sides)")
        .filter("odds_moneyline IS NOT NULL OR odds_spread IS NOT NULL")
    )


def pivot_moneylines(odds: DataFrame) -> DataFrame:
    """Pivot away and home moneylines into integer columns, with one row per snapshot and game."""
    grouped = (
        odds.filter("odds_moneyline IS NOT NULL")
        .withColumn("moneyline", exact_int("odds_moneyline"))
        .groupBy("payload_id", "event_id")
    )
    return grouped.agg(
        F.expr("max(moneyline) FILTER (WHERE team_type = 'Away') AS away_moneyline"),
        F.expr("max(moneyline) FILTER (WHERE team_type = 'Home') AS home_moneyline"),
    )


def find_suspect_outcomes(snapshots: DataFrame) -> DataFrame:
    """Return outcomes with a label that matches neither team or with an unparseable price."""
    problems = F.expr("""array(
            if(odd_type != 'Total' AND (label IN (away_team_name, home_team_name)) IS NOT TRUE,
               'unknown_label', NULL),
            if(price_text IS NOT NULL AND price IS NULL, 'bad_price', NULL))""")
    key_columns = ["payload_id", "group_pos", "odd_type", "outcome_pos", "problem"]
    return (
        extract_pre_game_outcomes(snapshots)
        .withColumn("problem", F.explode(problems))
        .filter("problem IS NOT NULL")
        .select(*key_columns, "event_id", "label", "price_text")
        .distinct()
    )


def _is_upcoming_game(event: Column) -> Column:
    not_started = event["eventStatus"]["state"] == UPCOMING_STATE
    return not_started & event["nameIdentifier"].contains(MATCHUP_SEPARATOR)
