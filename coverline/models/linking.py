"""Probabilistic record linkage for events that the slug and date rules cannot match.

Rule-based links provide the training data: a linked event's game is a positive example and its
other candidates are negatives. The model learns how much the two feeds' names and times differ.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverline.analytics.matching import join_events_to_games, rematch_moved_events
from coverline.functions.dates import hours_between
from coverline.functions.naming import (
    jaccard_similarity,
    letter_pairs,
    extract_nickname,
    to_lower_alphanumeric,
)
from coverline.models.learning import fit_logistic_regression
from coverline.operators.skew import salted_join
from coverline.scratch import materialize

# Minimum confidence to accept a link and to flag it for review, respectively.
ACCEPT_CONFIDENCE, REVIEW_CONFIDENCE = 0.8, 0.2

# Typical similarity of a name with a typo. Rule-based links rarely contain typos, so similarity is
# capped here. Otherwise the model would learn that only identical names match.
_TYPO_SIMILARITY_THRESHOLD = 0.6

_FEATURES = [
    *(
        f"least({agg_fn}({similarity_col}), {_TYPO_SIMILARITY_THRESHOLD})"
        for similarity_col in ("name_likeness", "nickname_likeness")
        for agg_fn in ("array_min", "array_max")
    ),
    "ln(1 + abs(hours_moved))",
]


def link_unmatched_events(
    events: DataFrame,
    games: DataFrame,
    max_days: int = 14,
    max_training_events: int = 5000,
) -> DataFrame:
    """Return one row per event that the rules leave unmatched, with its likeliest unmatched game.

    Scores every unmatched game that shares a blocking key with the event and starts within
    ``max_days`` of it. ``verdict`` is ``accept``, ``review`` or ``none`` (no game is proposed).
    The model is trained on at most ``max_training_events`` linked events, sampled by ID hash.
    """
    pair_key = ["event_id", "game_id"]
    rematched = rematch_moved_events(events, games).select(*pair_key).dropna()
    links = materialize(
        join_events_to_games(events, games).select(*pair_key).union(rematched)
    )
    event_records = materialize(_prepare_match_records(events, "event", "start_date"))
    game_records = materialize(_prepare_match_records(games, "game", "game_et"))

    matched = event_records.join(links, "event_id", "left_semi").orderBy(
        F.xxhash64("event_id"), "event_id"
    )
    examples = _generate_candidate_pairs(
        materialize(matched.limit(max_training_events)), game_records, max_days
    )
    labelled = examples.join(links.withColumn("linked", F.lit(True)), pair_key, "left")
    confidence = fit_logistic_regression(
        labelled, "linked IS TRUE", _FEATURES, shrinkage=0.001
    )

    unmatched = event_records.join(links, "event_id", "left_anti")
    best_matches = (
        _generate_candidate_pairs(
            unmatched, game_records.join(links, "game_id", "left_anti"), max_days
        )
        .withColumn("confidence", confidence)
        .groupBy("event_id")
        .agg(F.expr("max(struct(confidence, game_id, game_name, hours_moved)) AS best"))
        .withColumn(
            "pick", F.expr(f"if(best.confidence >= {REVIEW_CONFIDENCE}, best, NULL)")
        )
    )
    return unmatched.join(best_matches, "event_id", "left").selectExpr(
        "event_id",
        "pick.game_id",
        "coalesce(best.confidence, 0) AS confidence",
        f"""CASE WHEN pick.confidence >= {ACCEPT_CONFIDENCE} THEN 'accept'
                 WHEN pick IS NOT NULL THEN 'review' ELSE 'none' END AS verdict""",
        "event.title AS event_name",
        "pick.game_name",
        "pick.hours_moved",
    )


def _prepare_match_records(df: DataFrame, entity: str, time_col: str) -> DataFrame:
    """Select each record's ID, blocking keys (``clues``) and a comparison struct named ``entity``.

    The blocking keys are each team's slug, name and nickname, plus both nicknames combined.
    """
    name_cols = ["away_team_name", "home_team_name"]
    names = [to_lower_alphanumeric(name) for name in name_cols]
    nicknames = [to_lower_alphanumeric(extract_nickname(name)) for name in name_cols]
    both_nicknames = F.array_join(F.sort_array(F.array(*nicknames)), "@")
    slugs = [F.lower("away_team_slug"), F.lower("home_team_slug")]
    blocking_keys = F.array_distinct(
        F.array(*slugs, *names, *nicknames, both_nicknames)
    )
    comparison_fields = F.struct(
        F.col(time_col).alias("time"),
        F.concat_ws(" @ ", *name_cols).alias("title"),
        F.transform(F.array(*names), letter_pairs).alias("names"),
        F.transform(F.array(*nicknames), letter_pairs).alias("nicknames"),
    )
    return df.select(
        f"{entity}_id", blocking_keys.alias("clues"), comparison_fields.alias(entity)
    )


def _generate_candidate_pairs(
    event_records: DataFrame, game_records: DataFrame, max_days: int
) -> DataFrame:
    """Pair each event with all games that share a blocking key and start within ``max_days`` of it.

    Times are bucketed by ``max_days`` and each event probes its own and both adjacent buckets,
    turning the range join into an equi-join. Salting spreads hot keys across all partitions.
    """

    def explode_blocking_keys(df: DataFrame, entity: str, radius: int) -> DataFrame:
        time_bucket = f"floor(unix_date(to_date({entity}.time)) / {max(max_days, 1):d})"
        return df.withColumn("clue", F.explode("clues")).selectExpr(
            f"{entity}_id",
            f"{entity}.time AS {entity}_time",
            "clue",
            f"explode(sequence({time_bucket} - {radius}, {time_bucket} + {radius})) AS period",
        )

    event_keys = explode_blocking_keys(event_records, "event", radius=1)
    game_keys = explode_blocking_keys(game_records, "game", radius=0)
    pairs = (
        salted_join(event_keys, game_keys, ["clue", "period"], spread_by="event_id")
        .filter(F.abs(hours_between("event_time", "game_time")) <= 24 * max_days)
        .select("event_id", "game_id")
        .distinct()
    )
    return (
        pairs.join(event_records, "event_id")
        .join(game_records, "game_id")
        .select(
            "event_id",
            "game_id",
            F.expr("game.title AS game_name"),
            hours_between("event.time", "game.time").alias("hours_moved"),
            _team_similarity("names").alias("name_likeness"),
            _team_similarity("nicknames").alias("nickname_likeness"),
        )
    )


def _team_similarity(field: str) -> Column:
    """Return both teams' Jaccard similarities, swapping home and away if that scores higher."""
    event_teams = F.col(f"event.{field}")
    game_teams = F.col(f"game.{field}")
    aligned = [
        jaccard_similarity(event_teams[side], game_teams[side]) for side in (0, 1)
    ]
    swapped = [
        jaccard_similarity(event_teams[side], game_teams[1 - side]) for side in (0, 1)
    ]
    return F.when(sum(aligned) >= sum(swapped), F.array(*aligned)).otherwise(
        F.array(*swapped)
    )
