"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from coverline.llm.components import connected_components
from coverline.llm.jaccard_join import JaccardJoin
from coverline.llm.partenum import PartEnum
from coverline.llm.queries import near_duplicate_classes
from coverline.llm.variants import find_variant_candidate_pairs
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, make_random_words, reference_split_words


def shingles_of(text, width=5):
    words = reference_split_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, threshold=0.75):
    return [
        (a, b)
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if x and (overlap := len(x & y)) >= threshold * (len(x) + len(y) - overlap)
    ]


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def expected_clusters(sets, edges):
    return sorted(
        (n, len(sets[n]), component_id)
        for n, component_id in reference_connected_components(sets, edges).items()
    )


def make_edge_case_texts():
    """Build near-threshold groups, a long chain, texts sharing a passage, and other edge cases."""
    rng = random.Random(3)
    texts = []
    for length in (6, 12, 25, 60, 150, 400):
        base = make_random_words(rng, length)
        replacements = make_random_words(rng, 3)
        for _ in range(25):
            words = base[: rng.randint(length * 2 // 3, length * 3 // 2)]
            for _ in range(rng.randint(0, 1 + length // 40)):
                words[rng.randrange(0, len(words), 5)] = rng.choice(replacements)
            texts.append(" ".join(words))
    texts += make_near_duplicates(150, 6)
    chain = make_random_words(rng, 400)
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 340, 7)]
    passage = make_random_words(rng, 60)
    texts += [
        " ".join(passage + make_random_words(rng, suffix_len))
        for suffix_len in range(40)
    ]
    long_doc = make_random_words(rng, 30_000)
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[3000:]),
        *["Short TEXT", "short\ttext "] * 20,
    ]
    texts += [None, None, "", " \n", "É a", "é a", "a a a a a a a", "a a a a a"]
    rng.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def tangled(spark):
    texts = make_edge_case_texts()
    sets = dict(enumerate(map(shingles_of, texts)))
    return JaccardJoin(documents(spark, texts)), sets, brute_force_similar_pairs(sets)


def test_clusters_match_reference_connected_components(tangled):
    join, sets, edges = tangled
    actual = collect_sorted_rows(join.classes(), "doc_id", "n_shingles", "component_id")
    assert actual == expected_clusters(sets, edges)


def test_edges_and_degrees_match_brute_force(tangled):
    join, sets, edges = tangled
    set_ids = dict(collect_sorted_rows(join.members(), "doc_id", "set_id"))
    set_pairs = {
        tuple(sorted((set_ids[a], set_ids[b]))) for a, b in edges if sets[a] != sets[b]
    }
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in sorted(set_pairs)
    ]
    assert collect_sorted_rows(join.links()) == expected
    assert any(similarity == 0.75 for _, _, similarity in expected)
    degrees = Counter(node for edge in edges for node in edge)
    assert collect_sorted_rows(join.link_counts()) == [(n, degrees[n]) for n in sets]


def make_near_duplicates(count, max_edits, min_edits=0):
    rng = random.Random(count)
    base = make_random_words(rng, 100)
    replacements = make_random_words(rng, 2)
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randint(min_edits, max_edits)):
            pos = rng.randrange(0, len(words), 4)
            words[pos : pos + rng.randint(0, 1)] = rng.sample(
                replacements, rng.randint(0, 1)
            )
        yield " ".join(words)


@pytest.mark.parametrize("least_edits", [0, 4])
def test_variant_candidates_preserve_components_with_few_pairs(spark, least_edits):
    sets = dict(
        enumerate(
            map(shingles_of, sorted(set(make_near_duplicates(500, 7, least_edits))))
        )
    )
    rows = [(0, n, n, list(map(hash, shingles))) for n, shingles in sets.items()]
    members_df = spark.createDataFrame(
        rows, "family long, component long, set_id long, shingles array<long>"
    )
    candidates = set(
        collect_sorted_rows(find_variant_candidate_pairs(members_df, Fraction(3, 4)))
    )
    edges = [
        (a, b)
        for a, b in candidates
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    assert reference_connected_components(
        sets, edges
    ) == reference_connected_components(sets, brute_force_similar_pairs(sets))
    assert len(candidates) < 0.1 * len(sets) ** 2 / 2


def test_custom_threshold_and_width_with_duplicate_or_null_ids(spark):
    texts = ["a b c", "b c d", "a only here", "c d e", "c d e", "x y z", "a b c"]
    join = JaccardJoin(
        documents(spark, texts, [1, 2, 2, 3, 3, 4, None]), threshold=0.5, width=1
    )
    actual = collect_sorted_rows(join.classes(), "doc_id", "n_shingles", "component_id")
    assert actual == [(1, 3, 1), (2, 3, 1), (3, 3, 1), (4, 3, 4)]


@pytest.mark.parametrize(
    "scheme", [PartEnum(Fraction(3, 4)), PartEnum(Fraction(9, 10), 4, 2)]
)
def test_signature_mismatches_are_bounded_at_threshold(scheme):
    rng = np.random.default_rng(0)
    for overlap in range(1, 300):
        n_differing = int(overlap / scheme.threshold) - overlap
        n_left_only = rng.choice([0, rng.integers(n_differing + 1)])
        pool = rng.integers(1 << 63, size=overlap + n_differing, dtype=np.uint64)
        x, y = (
            {
                band: (set(sigs), max_misses)
                for band, sigs, max_misses in scheme.signatures(elements)
            }
            for elements in (pool[: overlap + n_left_only], pool[n_left_only:])
        )
        band = min(max(x), max(y))
        for (sigs, max_misses), (other_sigs, _) in (
            (x[band], y[band]),
            (y[band], x[band]),
        ):
            assert len(sigs - other_sigs) <= max_misses < len(sigs)


def test_connected_components_of_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(500, n) for n in range(100, 400)]
        + [(-7, -7)]
    )
    actual_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(collect_sorted_rows(actual_df)) == reference_connected_components(
        {n for edge in edges for n in edge}, edges
    )


def test_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).classes().collect() == []


def test_query_assigns_every_document_to_a_cluster(spark, data_root):
    data_dir = data_root / "sf0.001"
    input_rows = pq.read_table(data_dir / "documents.parquet").to_pylist()
    sets = {row["doc_id"]: shingles_of(row["text"]) for row in input_rows}
    actual = collect_sorted_rows(
        near_duplicate_classes(spark, str(data_dir)).drop("set_id")
    )
    assert actual == expected_clusters(sets, brute_force_similar_pairs(sets))
