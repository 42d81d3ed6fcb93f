"""Tests comparing multi-index hashing with brute-force Hamming search."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from coverline.llm.hamming_search import (
    MultiIndex,
    find_nearest_codes,
    compute_sign_codes,
)
from coverline.llm.queries import nearest_embeddings
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def make_sign_codes_df(spark, rows):
    return compute_sign_codes(
        with_conflicting_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        )
    )


def brute_force_search(vectors, query_ids, k):
    signs = {n: np.array(vector, float) > 0 for n, vector in vectors.items()}
    neighbours = []
    for query_id in sorted(query_ids):
        candidate_ids = [
            n for n in signs if n != query_id and len(signs[n]) == len(signs[query_id])
        ]
        ranked = sorted(
            (int((signs[n] != signs[query_id]).sum()), n) for n in candidate_ids
        )
        neighbours += [
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(ranked[:k], 1)
        ]
    return neighbours


@pytest.mark.parametrize("segments", [1, 4, 7])
def test_index_returns_all_codes_within_kth_distance(segments):
    codes = np.random.default_rng(segments).integers(
        1 << 16, size=(3000, segments), dtype=np.uint16
    )
    index = MultiIndex(codes[20:])
    for query in codes[:20]:
        distances = np.bitwise_count(codes[20:] ^ query).sum(axis=1)
        row_indices, actual_distances = index.nearest(query, 5)
        assert (
            sorted(row_indices)
            == np.flatnonzero(distances <= np.sort(distances)[4]).tolist()
        )
        assert actual_distances.tolist() == distances[row_indices].tolist()


def test_sharded_search_handles_ties_duplicates_and_malformed_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = {n: rng.normal(size=21).tolist() for n in range(200)}
    vectors |= {n: vectors[0] for n in range(200, 300)}
    vectors |= {
        300: [None, float("nan"), *vectors[5][2:]],
        305: [1.0],
        306: [-1.0],
        310: [1.0] * 999,
    }
    rows = [
        *vectors.items(),
        (5, vectors[5]),
        (315, None),
        (320, []),
        (None, vectors[0]),
    ]
    codes_df = make_sign_codes_df(spark, rows)
    result_df = find_nearest_codes(
        codes_df.filter("vec_id % 5 = 0"), codes_df, 4, shard_codes=50, block_queries=16
    )
    assert collect_sorted_rows(result_df) == brute_force_search(
        vectors, [n for n in vectors if n % 5 == 0], 4
    )


def test_empty_queries_or_corpus_returns_no_rows(spark):
    codes_df = make_sign_codes_df(spark, [(1, [1.0])])
    empty_df = make_sign_codes_df(spark, [])
    assert (
        find_nearest_codes(empty_df, codes_df).collect()
        == find_nearest_codes(codes_df, empty_df).collect()
        == []
    )


def test_nearest_embeddings_matches_brute_force(spark, medium):
    rows = pq.read_table(f"{medium}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    expected = brute_force_search(vectors, [n for n in vectors if n % 20 == 0], 10)
    assert collect_sorted_rows(nearest_embeddings(spark, medium)) == expected
