"""Build word shingle sets and count the shingles exclusive to each document."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from coverline.llm import ragged
from coverline.llm.running import Batches, map_batches
from coverline.llm.words import split_batches, mix64, split_words, hash_windows

_SHINGLES_PER_SHARD = 1 << 20
_SHINGLES_PER_BATCH = 1 << 20
_PACKED_SHARD_SCHEMA = "shard long, keys array<int>, owners array<long>, counts array<int>, repeated array<int>"


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with per-text offsets.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words produces one shingle,
    and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    padded = np.zeros(words.offsets[-1] + (width - 1) * len(texts), np.uint64)
    padded[ragged.concat_ranges(starts, n_words)] = words.hashes()
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = hash_windows(padded, width)[ragged.concat_ranges(starts, counts)]
    offsets = ragged.lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_mask = ragged.run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], ragged.lengths_to_offsets(
        ragged.segment_sums(distinct_mask, offsets)
    )


def count_exclusive_shingles(
    documents: DataFrame, width: int, expected_shingles: int
) -> DataFrame:
    """Return ``doc_id, private``, where ``private`` counts the shingles found in no other row.

    ``documents`` has ``doc_id`` and either ``text`` or hashed ``shingles``. Shingles are shuffled
    as 32-bit keys, packed by shard and deduplicated within each batch so that frequent shingles do
    not cause skew. Shingles whose keys collide are treated as duplicates, so the result may
    slightly undercount but never overcounts. ``expected_shingles`` only sets the number of shards.
    """
    n_shards = math.ceil((expected_shingles + 1) / _SHINGLES_PER_SHARD)
    column = "text" if "text" in documents.columns else "shingles"

    def pack_batches(batches: Batches) -> Batches:
        for batch in split_batches(
            batches, column, _SHINGLES_PER_BATCH * (4 if column == "text" else 1)
        ):
            if column == "text":
                shingles, offsets = build_shingle_sets(batch["text"], width)
            else:
                values, offsets = ragged.from_list_array(batch["shingles"])
                shingles = values.to_numpy().view(np.uint64)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            yield _pack_by_shard(shingles, doc_ids, n_shards)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _count_by_document(
            _find_exclusive_key_doc_ids(batches), groups=math.ceil(n_shards / 4)
        )

    return (
        map_batches(
            documents.select("doc_id", column), pack_batches, _PACKED_SHARD_SCHEMA
        )
        .groupBy("shard")
        .applyInArrow(
            compute_partial_counts, "group long, owners array<long>, counts array<long>"
        )
        .groupBy("group")
        .applyInArrow(_sum_partial_counts, "doc_id long, private long")
    )


def _pack_by_shard(
    shingles: np.ndarray, doc_ids: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Build one row per shard: singleton keys, their run-length encoded doc ids, and duplicate keys."""

    def sort_by_shard(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shard_ids = ((values >> np.uint64(32)) % np.uint64(n_shards)).astype(
            np.min_scalar_type(n_shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        return order, shard_ids[order]

    is_singleton, duplicates = ragged.find_singletons_and_duplicates(shingles)
    order, shard_ids = sort_by_shard(shingles[is_singleton])
    keys = shingles[is_singleton][order].astype(np.int32)
    doc_ids = doc_ids[is_singleton][order]
    duplicate_order, duplicate_shard_ids = sort_by_shard(duplicates)
    nonempty_shards = np.union1d(
        shard_ids[ragged.run_start_mask(shard_ids)],
        duplicate_shard_ids[ragged.run_start_mask(duplicate_shard_ids)],
    )
    run_starts = np.flatnonzero(
        ragged.run_start_mask(shard_ids) | ragged.run_start_mask(doc_ids)
    )

    def split_by_shard(values: np.ndarray, value_shard_ids: np.ndarray) -> pa.ListArray:
        return ragged.to_list_array(
            values,
            np.append(value_shard_ids.searchsorted(nonempty_shards), len(values)),
        )

    columns = {
        "shard": nonempty_shards.astype(np.int64),
        "keys": split_by_shard(keys, shard_ids),
        "owners": split_by_shard(doc_ids[run_starts], shard_ids[run_starts]),
        "counts": split_by_shard(
            np.diff(run_starts, append=len(keys)).astype(np.int32),
            shard_ids[run_starts],
        ),
        "repeated": split_by_shard(
            duplicates[duplicate_order].astype(np.int32), duplicate_shard_ids
        ),
    }
    return pa.record_batch(columns)


def _find_exclusive_key_doc_ids(batches: Batches) -> np.ndarray:
    """Return the document id of each key that occurs exactly once in a shard."""
    keys = []
    doc_ids = []
    duplicate_keys = np.zeros(0, np.int32)
    for batch in batches:
        flattened = {
            name: batch[name].flatten().to_numpy() for name in batch.column_names[1:]
        }
        keys.append(flattened["keys"])
        doc_ids.append(np.repeat(flattened["owners"], flattened["counts"]))
        duplicate_keys = np.union1d(duplicate_keys, flattened["repeated"])
    doc_ids = np.concatenate(doc_ids)
    is_singleton, _ = ragged.find_singletons_and_duplicates(
        np.concatenate([*keys, duplicate_keys])
    )
    return doc_ids[is_singleton[: len(doc_ids)]]


def _count_by_document(doc_ids: np.ndarray, groups: int) -> pa.RecordBatch:
    """Count occurrences of each document id and hash-partition the counts into one row per group."""
    doc_ids, counts = np.unique(doc_ids, return_counts=True)
    group_ids = (mix64(doc_ids) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group_ids, kind="stable")
    nonempty_groups, starts = np.unique(group_ids[order], return_index=True)
    list_arrays = (
        ragged.to_list_array(v[order], np.append(starts, len(order)))
        for v in (doc_ids, counts)
    )
    return pa.record_batch(
        [nonempty_groups, *list_arrays], ["group", "owners", "counts"]
    )


def _sum_partial_counts(tallies: pa.Table) -> pa.Table:
    doc_ids, counts = (pc.list_flatten(tallies[name]) for name in ("owners", "counts"))
    grouped = pa.table({"doc_id": doc_ids, "n": counts}).group_by(
        "doc_id", use_threads=False
    )
    return grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "private"})
