"""Find the remaining matches in a large group of near-duplicates without an all-pairs comparison.

Signatures cannot distinguish these sets because they share most of their shingles. Instead, each
set is represented by its differences from the group's consensus set. For a Jaccard threshold
``p / q``, a set costs ``q`` per missing shingle and ``p`` per extra shingle. Two sets then match if
and only if

    (p + q) * shared differences  >=  sum of both costs - (q - p) * consensus size

Low-cost sets therefore match regardless of their differences. Any other matching pair must share
many differences, and is found by prefix filtering: joining on only the rarest few.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverline.llm.running import stored


def find_variant_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs ``a, b`` sufficient to connect the components that match within a family.

    ``members`` has ``family, component, set_id, shingles``. The result is correct for any grouping
    into families, but families of more similar sets produce fewer candidates.
    """
    consensus_diffs = stored(_compare_to_consensus(members, threshold))
    min_cost_member = F.min(F.struct("cost", "set_id", "component")).alias("hub")
    # The hub is the family's lowest-cost set. Sets that match it on cost alone or share its
    # component are all connected through it, so they need no pairwise comparison.
    matches_hub = F.expr("cost + hub.cost <= budget")
    in_hub_component = F.expr("component = hub.component")
    members_with_hub = consensus_diffs.join(
        stored(consensus_diffs.groupBy("family").agg(min_cost_member)), "family"
    )
    hub_pairs = members_with_hub.filter(matches_hub & ~in_hub_component).select(
        "set_id", "hub.set_id"
    )

    join_keys = ["family", "difference"]
    exploded_diffs = members_with_hub.withColumn(
        "difference", F.explode("differences")
    ).drop("differences")
    diff_counts = stored(exploded_diffs.groupBy(join_keys).count().filter("count > 1"))
    # At the rarest difference two sets share, ``reach`` is an upper bound on
    # (p + q) * shared differences.
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("count"), "difference"
    )
    overlap_bound = F.row_number().over(frequency_window).cast("long") * sum(
        threshold.as_integer_ratio()
    )
    ranked_diffs = stored(
        exploded_diffs.join(diff_counts, join_keys).withColumns(
            {"reach": overlap_bound, "inside": matches_hub | in_hub_component}
        )
    )
    candidate_pairs = (
        ranked_diffs.filter("NOT inside AND reach >= cost + hub.cost - budget")
        .alias("a")
        .join(ranked_diffs.filter("reach > cost - hub.cost").alias("b"), join_keys)
        .filter("a.component != b.component AND (b.inside OR a.set_id < b.set_id)")
        .filter("least(a.reach, b.reach) >= a.cost + b.cost - a.budget")
    )
    return (
        candidate_pairs.select("a.set_id", "b.set_id").toDF("a", "b").union(hub_pairs)
    )


def _compare_to_consensus(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each set's ``differences``, ``cost`` and ``budget`` relative to its family's consensus.

    The consensus contains the shingles found in more than half of the family's sets, so it is less
    than twice the average set size.
    """
    p, q = threshold.as_integer_ratio()
    consensus = stored(
        members.join(stored(members.groupBy("family").count()), "family")
        .select("family", "count", F.explode("shingles").alias("shingle"))
        .groupBy("family", "count", "shingle")
        .agg(F.count("*").alias("holders"))
        .filter("2 * holders > count")
        .groupBy("family")
        .agg(F.collect_list("shingle").alias("consensus"))
    )
    consensus_set = F.coalesce("consensus", F.array())
    members_with_diffs = members.join(consensus, "family", "left").withColumns(
        {
            "lacks": F.array_except(consensus_set, "shingles"),
            "adds": F.array_except("shingles", consensus_set),
        }
    )
    return members_with_diffs.select(
        "family",
        "component",
        "set_id",
        (F.size(consensus_set).cast("long") * (q - p)).alias("budget"),
        (F.size("lacks").cast("long") * q + F.size("adds").cast("long") * p).alias(
            "cost"
        ),
        F.concat("lacks", "adds").alias("differences"),
    )
