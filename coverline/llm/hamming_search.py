"""Exact nearest-neighbour search on binary codes using multi-index hashing (Norouzi et al., 2012).

Each code is split into ``m`` 16-bit segments, each with its own hash table. A code within distance
``m * r + j`` of a query differs from it by at most ``r`` bits in one of the first ``j + 1``
segments, or by at most ``r - 1`` in a later one. The search therefore probes the segments in turn
at an increasing radius, verifies candidates against the full code, and stops once the covered
distance reaches the distance of the k-th nearest neighbour.

Corpus and query codes are deduplicated before the search. The index is sharded by a hash of the
code, each query block is searched against every shard, and the per-shard top-k results are merged.
"""

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverline.llm import ragged
from coverline.llm.running import ship_library, stored

SEGMENT_BITS = 16
_CODE_COLUMNS = ["n_bits", "code"]
_CELL_KEY = ["n_bits", "shard", "block"]


def compute_sign_codes(vectors: DataFrame) -> DataFrame:
    """Binarise ``vec_id, embedding`` to ``vec_id, n_bits, code``, mapping positive components to 1.

    ``code`` is an array of 16-bit segments. Null and NaN components are treated as non-positive.
    Rows with a null id, or a null or empty vector, are dropped.
    """

    def pack_segment(start: Column) -> Column:
        bits = F.transform(
            F.slice("embedding", start, SEGMENT_BITS),
            lambda value: F.when((value > 0) & ~F.isnan(value), 1).otherwise(0),
        )
        return F.aggregate(bits, F.lit(0), lambda acc, bit: 2 * acc + bit)

    n_bits = F.size("embedding")
    code = F.transform(F.sequence(F.lit(1), n_bits, F.lit(SEGMENT_BITS)), pack_segment)
    valid_df = vectors.filter(F.col("vec_id").isNotNull() & (n_bits > 0))
    return valid_df.select(
        F.col("vec_id").cast("long"), n_bits.alias("n_bits"), code.alias("code")
    )


def find_nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    shard_codes: int = 1 << 15,
    block_queries: int = 1 << 12,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, distance`` for each query's top ``k`` by Hamming distance.

    Both inputs are codes from ``compute_sign_codes``. Ties are broken by the smaller id,
    self-matches are excluded, and only codes of the same length are compared. Duplicate ids keep
    their minimum code. A query returns fewer than ``k`` rows only if there are too few candidates,
    so empty inputs return no rows. Each task processes about ``shard_codes`` codes and
    ``block_queries`` queries; neither setting affects the result.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    ship_library(corpus.sparkSession)
    # Search for k + 1 neighbours, since the query's own row may be among them.
    rank_within_code = F.row_number().over(
        Window.partitionBy(*_CODE_COLUMNS).orderBy("vec_id")
    )
    corpus_codes = stored(
        _deduplicate_codes(corpus)
        .withColumn("place", rank_within_code)
        .filter(F.col("place") <= k + 1)
        .groupBy(*_CODE_COLUMNS)
        .agg(F.collect_list("vec_id").alias("vec_ids"))
    )
    unique_queries = stored(
        _deduplicate_codes(queries).withColumnRenamed("vec_id", "query_id")
    )
    query_codes = unique_queries.select(*_CODE_COLUMNS).distinct()
    n_shards = math.ceil(corpus_codes.count() / shard_codes) or 1
    n_blocks = math.ceil(query_codes.count() / block_queries) or 1

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_cell(block, shard, k + 1)

    candidates = (
        _partition_and_replicate(query_codes, "block", n_blocks, "shard", n_shards)
        .groupBy(*_CELL_KEY)
        .cogroup(
            _partition_and_replicate(
                corpus_codes, "shard", n_shards, "block", n_blocks
            ).groupBy(*_CELL_KEY)
        )
        .applyInArrow(search, "n_bits int, code array<int>, distance int, vec_id long")
    )
    top_candidates = stored(
        _select_top_k(candidates, _CODE_COLUMNS, k + 1).drop("rank")
    )
    neighbours = unique_queries.join(top_candidates, _CODE_COLUMNS).filter(
        F.col("query_id") != F.col("vec_id")
    )
    return _select_top_k(neighbours, ["query_id"], k).select(
        "query_id", "rank", "vec_id", "distance"
    )


class MultiIndex:
    """Per-segment hash tables for one shard. ``codes`` has one row of 16-bit segments per code."""

    def __init__(self, codes: np.ndarray) -> None:
        self._segments = np.ascontiguousarray(codes.T)
        self._rows = np.argsort(self._segments, axis=1, kind="stable")
        self._buckets = [
            ragged.lengths_to_offsets(np.bincount(values, minlength=1 << SEGMENT_BITS))
            for values in self._segments
        ]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of the ``k`` nearest codes, including ties."""
        n_segments, n_codes = self._segments.shape
        seen = np.zeros(n_codes, bool)
        rows = distances = np.zeros(0, np.int64)
        kth_distance = n_segments * SEGMENT_BITS
        covered_distance = -1
        while covered_distance < kth_distance and len(rows) < n_codes:
            covered_distance += 1
            radius, segment = divmod(covered_distance, n_segments)
            probes = _build_flip_masks(radius) ^ query[segment]
            starts = self._buckets[segment][probes]
            ends = self._buckets[segment][probes + 1]
            candidates = self._rows[segment][
                ragged.concat_ranges(starts, ends - starts)
            ]
            candidates = candidates[~seen[candidates]]
            seen[candidates] = True
            segment_distances = np.bitwise_count(
                self._segments.take(candidates, axis=1) ^ query[:, None]
            )
            rows = np.concatenate([rows, candidates])
            distances = np.concatenate(
                [distances, segment_distances.sum(axis=0, dtype=np.int64)]
            )
            if len(rows) >= k:
                kth_distance = np.partition(distances, k - 1)[k - 1]
                rows = rows[distances <= kth_distance]
                distances = distances[distances <= kth_distance]
        return rows, distances


@cache
def _build_flip_masks(radius: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(np.arange(1 << SEGMENT_BITS)) == radius)


def _search_cell(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(block) and len(shard):
        index = MultiIndex(_to_code_matrix(shard))
        values, offsets = ragged.from_list_array(shard["vec_ids"].combine_chunks())
        vec_ids = values.to_numpy()
        counts = np.diff(offsets)
        for query_index, query in enumerate(_to_code_matrix(block)):
            rows, distances = index.nearest(query, k)
            ids = vec_ids[ragged.concat_ranges(offsets[rows], counts[rows])]
            hits = np.stack(
                [
                    ids,
                    np.repeat(distances, counts[rows]),
                    np.full(len(ids), query_index),
                ]
            )
            results.append(hits[:, np.lexsort(hits)[:k]])
    ids, distances, query_indices = np.concatenate(results, axis=1)
    hits = block.select(_CODE_COLUMNS).take(query_indices)
    hits = hits.append_column("distance", pa.array(distances, pa.int32()))
    return hits.append_column("vec_id", pa.array(ids))


def _to_code_matrix(table: pa.Table) -> np.ndarray:
    segments = table["code"].combine_chunks().flatten().to_numpy()
    return segments.astype(np.uint16).reshape(len(table), -1)


def _deduplicate_codes(codes: DataFrame) -> DataFrame:
    min_codes = codes.groupBy("vec_id").agg(
        F.min(F.struct(*_CODE_COLUMNS)).alias("least")
    )
    return min_codes.select("vec_id", "least.*")


def _partition_and_replicate(
    codes: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Assign each code a hash partition and replicate it for every partition of the other side."""
    return codes.select(
        "*",
        F.pmod(F.xxhash64("code"), F.lit(n_partitions))
        .cast("int")
        .alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
    )


def _select_top_k(df: DataFrame, keys: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("distance", "vec_id"))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)
