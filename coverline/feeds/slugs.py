"""Map sportsbook team slugs to league team slugs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.sources.schemas import SLUG_FIXES

# Seed corrections, as (league, sportsbook team slug, league team slug).
KNOWN_FIXES = (
    ("HOOP", "VX", "VEX"),
    ("HOOP", "VEXIA", "VEX"),
    ("HOOP", "ZEGRA", "ZEG"),
    ("HOOP", "YHULE", "YHU"),
)


def get_league_fixes(fixes: DataFrame, league: str) -> DataFrame:
    """Return one league's lookup rows, deduplicated so that repeats do not count as ambiguous."""
    return fixes.filter(F.col("league_slug") == league).distinct()


def flag_ambiguous(fixes: DataFrame) -> DataFrame:
    """Add an ``ambiguous`` flag for sportsbook slugs that map to multiple teams in a league."""
    join_keys = ["league_slug", "book_slug"]
    ambiguity_flags = fixes.groupBy(*join_keys).agg(F.expr("count(*) > 1 AS ambiguous"))
    return fixes.join(ambiguity_flags, join_keys)


def flag_added(fixes: DataFrame, previous_fixes: DataFrame) -> DataFrame:
    """Add an ``added`` flag for rows that are absent from a previous version of the lookup."""
    existing = previous_fixes.distinct().withColumn("added", F.lit(False))
    return fixes.join(existing, SLUG_FIXES.columns, "left").fillna({"added": True})


def translate_slugs(events: DataFrame, fixes: DataFrame, league: str) -> DataFrame:
    """Map each event's away and home slugs, leaving unknown and ambiguous slugs unchanged.

    Mappings are not applied transitively. The joins have no broadcast hint: Spark broadcasts the
    lookup automatically as long as its measured size is within the threshold.
    """
    lookup = (
        get_league_fixes(fixes, league)
        .groupBy("book_slug")
        .agg(F.expr("if(count(*) = 1, min(team_slug), NULL) AS team_slug"))
    )
    translated = events
    for slug_column in ("away_team_slug", "home_team_slug"):
        translated = (
            translated.join(
                lookup.withColumnRenamed("book_slug", slug_column), slug_column, "left"
            )
            .withColumn(slug_column, F.coalesce("team_slug", slug_column))
            .drop("team_slug")
        )
    return translated.selectExpr(*events.columns)
