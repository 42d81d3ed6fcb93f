"""Tests for source mixing: targets, balanced sampling and determinism."""

import random
from collections import Counter

import numpy as np
import pytest

from coverline.llm.mixing import (
    MAX_LANDING_UNITS,
    apply_mix,
    assign_cyclic_weights,
    run_flight_phase,
    plan_mix,
)
from coverline.llm.queries import source_mix
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents


def group_by_source(rows):
    return {
        source: [row for row in rows if row.source == source]
        for source in {r.source for r in rows}
    }


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    initial_probs = rng.random(60)
    balance_vars = np.column_stack(
        [rng.choice([0, 7, 7, 7, 90, 2000], 60), np.ones(60)]
    )
    samples = np.array(
        [run_flight_phase(initial_probs, balance_vars, rng) for _ in range(1500)]
    )
    assert samples @ balance_vars == pytest.approx(
        np.tile(initial_probs @ balance_vars, (1500, 1))
    )
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= MAX_LANDING_UNITS
    assert samples.mean(axis=0) == pytest.approx(initial_probs, abs=0.05)


def test_redistributes_excess_from_capped_sources(spark):
    # Of 1500 words, Z and the null source are capped at 200 and 400; a and é split the rest 2:1.
    sources = ["Z"] * 10 + ["a"] * 40 + ["é"] * 30 + [None] * 20
    docs_df = documents(spark, ["word " * 10] * 100, source=sources)
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    assert collect_sorted_rows(weights_df) == [(None, 5), ("Z", 5), ("a", 2), ("é", 1)]
    actual = {
        source: (rows[0].source_size, rows[0].target, sum(row.taken for row in rows))
        for source, rows in group_by_source(
            plan_mix(docs_df, weights_df).collect()
        ).items()
    }
    assert actual == {
        "Z": (100, 200, 200),
        "a": (400, 600, 600),
        "é": (300, 300, 300),
        None: (200, 400, 400),
    }


def test_multi_block_sampling_is_balanced_and_deterministic(spark):
    rng = random.Random(1)
    texts = ["w " * int(rng.lognormvariate(3, 0.8)) for _ in range(900)]
    docs_df = documents(spark, texts, source=rng.choices("ab", [5, 1], k=900))
    weights_df = spark.createDataFrame(
        [("a", 3.0), ("b", 2.0)], "source string, weight double"
    )
    plan, repartitioned_plan = (
        plan_mix(df, weights_df, total_share=0.7, block_rows=100).collect()
        for df in (docs_df, docs_df.repartition(7))
    )
    assert sorted(plan) == sorted(repartitioned_plan)
    for rows in group_by_source(plan).values():
        target = rows[0].target
        rate = rows[0].target / rows[0].source_size
        assert sum(row.taken for row in rows) == pytest.approx(target, rel=0.002)
        assert sum(row.copies for row in rows) == pytest.approx(rate * len(rows), abs=3)
        assert {row.copies for row in rows} == {int(rate), int(rate) + 1}


def test_samples_edge_case_rows_without_truncation(spark):
    texts = [None, "", "w " * 300_000, "a b", "a b", "no id", "unweighted"]
    docs_df = documents(spark, texts, [0, 1, 2, 3, 3, None, 5], source=[*"ssssss", "t"])
    plan_df = plan_mix(
        docs_df, spark.createDataFrame([("s", 1)], "source string, weight int"), 3.0
    )
    assert collect_sorted_rows(plan_df, "doc_id", "size", "taken") == [
        (None, 2, 4),
        (0, 0, 0),
        (1, 0, 0),
        (2, 300_000, 600_000),
        (3, 2, 8),
        (5, 1, 0),
    ]
    weighted_rows = docs_df.filter("source = 's'").collect()
    assert Counter(apply_mix(docs_df, plan_df).collect()) == Counter(weighted_rows * 2)


def test_empty_input(spark):
    docs_df = documents(spark, [], source=[])
    assert (
        apply_mix(
            docs_df, plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,)))
        ).collect()
        == []
    )


def test_query_meets_source_targets(spark, medium):
    sources = group_by_source(source_mix(spark, medium).collect()).values()
    total_words = sum(row.size for rows in sources for row in rows)
    assert sum(rows[0].target for rows in sources) == pytest.approx(1.5 * total_words)
    for rows in sources:
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.02)
        assert all(row.taken <= 2 * row.size for row in rows)
