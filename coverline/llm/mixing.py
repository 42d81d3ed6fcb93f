"""Mix sources to target weights using balanced sampling (the cube method).

For a source with sampling rate ``r``, each document is included ``floor(r)`` times, plus once more
with probability ``r - floor(r)``. The flight phase runs a random walk on these inclusion
probabilities, preserving the expected word and document counts, until nearly all are 0 or 1. The
landing phase rounds the remainder (Deville and Tillé, 2004).

The flight phase runs on blocks of bounded size, and undecided units are regrouped into fewer blocks
for the next round. No task has to hold a whole source, and the landing phase runs once per source
regardless of its size.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverline.llm.running import ship_library, stored
from coverline.llm.words import WORD_PATTERN, to_valid_utf8

MAX_LANDING_UNITS = 14
_UNIT_COLUMNS = ("doc_id", "source", "size")
_PROBABILITY_TOLERANCE = 1e-9
# Landing-phase cost of being off by one document, as a fraction of the mean document word count.
_DOCUMENT_COST = 0.02


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin in code point order, nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.lit([float(weight) for weight in cycle])[source_index % len(cycle)]
    return documents.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
    block_rows: int = 4096,
) -> DataFrame:
    """Compute how many copies of each ``doc_id, text, source`` row to include in the mix.

    A budget of ``total_share`` times the corpus word count is split across sources by ``weight``.
    Each source is capped at ``max_repeats`` times its word count, and the excess is redistributed.
    Returns ``doc_id, size, source_size, target, taken, copies, source``, where ``size`` is the word
    count and ``taken`` is the word count across all copies. A source deviates from its target by at
    most about half of its longest document. The result is deterministic for the given rows and
    seed, regardless of row order or partitioning.

    Null text counts as zero words. A null source is treated as a regular source, and sources
    without a positive weight are not sampled. Rows with the same id, source and size form a single
    sampling unit, and ``taken`` includes all of them. Empty input returns no rows.
    """
    if block_rows < 4 * MAX_LANDING_UNITS:
        raise ValueError(f"block_rows must be at least {4 * MAX_LANDING_UNITS}.")
    units = stored(
        _add_word_counts(documents)
        .groupBy(*_UNIT_COLUMNS)
        .agg(F.count("*").alias("rows"))
    )
    budgets = _allocate_source_budgets(units, weights, total_share, max_repeats)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    pending = _null_safe_join(units, budgets, ["source"]).withColumns(
        {"certain": F.floor(rate), "chance": rate - F.floor(rate)}
    )

    ship_library(documents.sparkSession)
    decided = []
    max_units = budgets.agg(F.max("units")).first()[0] or 1
    while True:
        max_blocks = math.ceil(max_units / block_rows)
        num_blocks = F.ceil(F.col("units") / block_rows)
        unit_hash = F.xxhash64(*_UNIT_COLUMNS, F.lit(seed), F.lit(len(decided)))
        bucketed = pending.withColumns(
            {
                "draw": unit_hash,
                "block": F.pmod(unit_hash, num_blocks),
                "units": num_blocks * MAX_LANDING_UNITS,
            }
        )
        sampled = bucketed.groupBy("source", "block").applyInArrow(
            _make_block_sampler(landing=max_blocks == 1), bucketed.schema
        )
        if max_blocks == 1:
            break
        sampled = stored(sampled)
        decided.append(sampled.filter(F.col("chance").isin(0.0, 1.0)))
        pending = sampled.filter(~F.col("chance").isin(0.0, 1.0))
        max_units = max_blocks * MAX_LANDING_UNITS

    copies = (F.col("certain") + F.col("chance")).cast("int")
    return reduce(DataFrame.unionByName, decided, sampled).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size") * F.col("rows")).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``documents`` according to its copy count in ``plan``."""
    selected = plan.select(*_UNIT_COLUMNS, "copies").filter(F.col("copies") > 0)
    joined = _null_safe_join(_add_word_counts(documents), selected, _UNIT_COLUMNS)
    return joined.select(F.inline(F.array_repeat("row", "copies")))


def run_flight_phase(
    probs: np.ndarray, totals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``MAX_LANDING_UNITS`` are fractional.

    The two columns of ``totals`` are the balancing variables. Both ``probs @ totals`` and the
    expected value of each probability are preserved. Each step groups undecided units into triples:
    the cross product of their two columns spans the null space, and stepping along it to a face of
    the cube decides one of the three.
    """
    probs = probs.copy()
    while True:
        (
            probs[probs < _PROBABILITY_TOLERANCE],
            probs[probs > 1 - _PROBABILITY_TOLERANCE],
        ) = (0, 1)
        undecided = np.flatnonzero((probs > 0) & (probs < 1))
        num_triples = min(len(undecided) // 3, len(undecided) - MAX_LANDING_UNITS)
        if num_triples <= 0:
            return probs
        triples = undecided[: 3 * num_triples].reshape(num_triples, 3)
        word_counts = totals[triples, 0]
        row_counts = totals[triples, 1]
        direction = np.cross(word_counts, row_counts)
        is_parallel = ~direction.any(axis=1)
        direction[is_parallel] = np.cross(row_counts[is_parallel], [0, 0, 1])
        current = probs[triples]
        forward, backward = (
            _compute_max_step(current, sign * direction) for sign in (1, -1)
        )
        step = np.where(
            rng.random(num_triples) * (forward + backward) < backward,
            forward,
            -backward,
        )
        probs[triples] = current + step[:, None] * direction


def run_landing_phase(probs: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Round undecided units by exhaustive search, minimising word error, then document error."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    roundings = (
        np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    errors = np.abs((roundings - probs[undecided]) @ totals[undecided])
    costs = errors @ [1, _DOCUMENT_COST * totals[:, 0].mean()]
    rounded = probs.copy()
    rounded[undecided] = roundings[costs.argmin()]
    return rounded


def _compute_max_step(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    distance = np.where(direction > 0, 1 - probs, probs)
    unbounded = np.full(probs.shape, np.inf)
    return np.divide(
        distance, np.abs(direction), out=unbounded, where=direction != 0
    ).min(axis=1)


def _make_block_sampler(landing: bool):
    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [(name, "ascending") for name in ("draw", "doc_id", "size")]
        )
        row_counts = block["rows"].to_numpy()
        totals = np.stack(
            [block["size"].to_numpy() * row_counts, row_counts], axis=1
        ).astype(float)
        rng = np.random.default_rng(abs(block["draw"][0].as_py()))
        probs = run_flight_phase(block["chance"].to_numpy(), totals, rng)
        probs = run_landing_phase(probs, totals) if landing else probs
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(probs)
        )

    return sample_block


def _allocate_source_budgets(
    units: DataFrame, weights: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources."""
    sizes = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.count("*").alias("units"),
    )
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    sources = stored(
        _null_safe_join(sizes, weights, ["source"], "left").withColumn("weight", weight)
    )
    cap = (F.col("source_size") * max_repeats).cast("double")
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= cap
        remaining = F.sum("source_size") * total_share - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("weight") * scale))
        scale = next_scale


def _add_word_counts(documents: DataFrame) -> DataFrame:
    word_count = F.regexp_count(to_valid_utf8(), F.lit(WORD_PATTERN)).cast("long")
    return documents.select(
        "doc_id", "source", word_count.alias("size"), F.struct("*").alias("row")
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    aliases = {key: f"other_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
