"""Exact Jaccard similarity self-join on word shingles, using PartEnum to generate candidates.

1. Count each set's exclusive shingles (those that occur in no other set). This gives an upper bound
   on its overlap with any other set and prunes most documents, since they cannot have a match.
2. Deduplicate identical sets, keeping one representative of each.
3. For each remaining set, keep enough of its rarest signatures that any match must share at least
   one. Sets that keep the same signature form a bucket.
4. Verify the candidate pairs from the buckets against the full sets.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverline.llm import ragged
from coverline.llm.components import connected_components, relabel
from coverline.llm.partenum import PartEnum
from coverline.llm.running import Batches, map_batches, stored
from coverline.llm.shingles import count_exclusive_shingles, build_shingle_sets
from coverline.llm.variants import find_variant_candidate_pairs
from coverline.llm.words import split_batches, to_valid_utf8

_BYTES_PER_WORD = 6


class JaccardJoin:
    """Link documents (``doc_id, text``) whose Jaccard similarity is at least ``threshold``.

    A text that is null or has no words has an empty set and matches nothing. The threshold is
    inclusive, and texts are never truncated. Rows with the same id are treated as one document with
    the maximum text value, and rows with a null id are dropped. Empty input gives empty results.
    The constructor eagerly materializes the buckets to the shared folder.
    """

    def __init__(
        self, documents: DataFrame, threshold: float = 0.75, width: int = 5
    ) -> None:
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "The threshold must lie in (0, 1] and the width must be positive."
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._width = width
        sets = stored(self._hopeful_sets(documents))
        self._members = stored(self._collapse(sets))
        self._sets = stored(self._distinct_hopeful_sets(sets))
        self._buckets = stored(self._rarest_signatures())

    def members(self) -> DataFrame:
        """Return ``doc_id, n_shingles, set_id`` for each document.

        ``set_id`` is the minimum id among documents with the same non-empty shingle set.
        """
        return self._members

    def classes(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, set_id`` for each document.

        ``component_id`` is the minimum id in the document's connected component.

        Near-duplicates are never expanded into all pairs. Each set is first compared with the most
        central set in each of its buckets, which connects a cluster of any size in linear time. A
        second pass then finds the links between the resulting components.
        """
        centres = stored(
            self._buckets.groupBy("signature").agg(self._most_central().alias("b"))
        )
        centre_pairs = self._buckets.select(
            "signature", _entry_struct().alias("a")
        ).join(centres, "signature")
        initial_components = stored(
            connected_components(stored(self._checked(self._plausible(centre_pairs))))
        )
        cross_links = self._checked(self._candidates_across(initial_components))
        cross_links = stored(
            relabel(
                relabel(cross_links, "a", initial_components), "b", initial_components
            )
        )

        clusters = self._members.withColumn("component_id", F.col("set_id"))
        clusters = relabel(clusters, "component_id", initial_components)
        if not cross_links.isEmpty():
            clusters = relabel(
                clusters, "component_id", connected_components(cross_links)
            )
        return clusters.select("doc_id", "n_shingles", "component_id", "set_id")

    def links(self) -> DataFrame:
        """Return ``a, b, similarity`` for each matching pair of ``set_id`` values, with ``a < b``.

        Together with ``members``, this is the full join result. A cluster of ``n`` near-duplicates
        has about ``n * n / 2`` links, so use ``classes`` if only the clusters are needed.
        """
        a, b = (
            self._buckets.select("signature", _entry_struct().alias(side))
            for side in "ab"
        )
        return self._checked(
            self._plausible(a.join(b, "signature").filter("a.set_id < b.set_id"))
        )

    def link_counts(self) -> DataFrame:
        """Return ``doc_id, n_links``: the count of other matching documents, duplicates included."""
        copy_counts = stored(
            self._members.groupBy("set_id").agg(F.count("*").alias("copies"))
        )
        directed_links = self.links().selectExpr(
            "stack(2, a, b, b, a) AS (linked, set_id)"
        )
        neighbours = directed_links.join(copy_counts, "set_id")
        counts = copy_counts.union(neighbours.select("linked", "copies")).groupBy(
            "set_id"
        )
        counts = stored(counts.agg((F.sum("copies") - 1).alias("n_links")))
        return self._members.join(counts, "set_id").select("doc_id", "n_links")

    def _hopeful_sets(self, documents: DataFrame) -> DataFrame:
        """Return each document's set size, plus its set and fingerprint if it may have a match."""
        threshold, width = self._threshold, self._width
        texts = documents.select(F.col("doc_id").cast("long"), to_valid_utf8()).dropna(
            subset="doc_id"
        )
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        exclusive_counts = stored(
            count_exclusive_shingles(texts, width, total_bytes // _BYTES_PER_WORD)
        )
        # The count for a duplicated id covers several texts, so it cannot be used for pruning.
        texts_with_counts = (
            texts.join(exclusive_counts, "doc_id", "left")
            .groupBy("doc_id")
            .agg(
                F.max("text").alias("text"),
                F.when(F.count("*") == 1, F.max("private")).alias("private"),
            )
        )

        def shingle_batches(batches: Batches) -> Batches:
            for batch in split_batches(batches):
                shingles, offsets = build_shingle_sets(batch["text"], width)
                sizes = np.diff(offsets)
                shared_counts = sizes - batch["private"].fill_null(0).to_numpy()
                can_reach_threshold = (
                    shared_counts * threshold.denominator >= sizes * threshold.numerator
                )
                candidate_mask = can_reach_threshold & (sizes > 0)
                fingerprints = [
                    (
                        xxhash.xxh3_128_digest(shingles[start : start + size])
                        if is_candidate
                        else None
                    )
                    for start, size, is_candidate in zip(
                        offsets, sizes, candidate_mask, strict=False
                    )
                ]
                candidate_shingles = shingles[np.repeat(candidate_mask, sizes)].view(
                    np.int64
                )
                columns = {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "shingles": ragged.to_list_array(
                        candidate_shingles,
                        ragged.lengths_to_offsets(sizes * candidate_mask),
                    ),
                }
                yield pa.record_batch(columns)

        schema = "doc_id long, size long, fingerprint binary, shingles array<long>"
        return map_batches(texts_with_counts, shingle_batches, schema)

    def _collapse(self, sets: DataFrame) -> DataFrame:
        rows = sets.select("doc_id", F.col("size").alias("n_shingles"), "fingerprint")
        candidates = rows.filter(F.col("fingerprint").isNotNull())
        representatives = stored(
            candidates.groupBy("fingerprint").agg(F.min("doc_id").alias("set_id"))
        )
        singletons = rows.filter(F.col("fingerprint").isNull()).withColumn(
            "set_id", F.col("doc_id")
        )
        return (
            candidates.join(representatives, "fingerprint")
            .unionByName(singletons)
            .drop("fingerprint")
        )

    def _distinct_hopeful_sets(self, sets: DataFrame) -> DataFrame:
        """Prune the representatives again, now that duplicates no longer inflate shared counts."""
        representatives = self._members.filter(F.col("doc_id") == F.col("set_id"))
        distinct_sets = sets.filter(F.col("fingerprint").isNotNull()).join(
            representatives, "doc_id", "left_semi"
        )
        total_shingles = distinct_sets.agg(F.sum("size")).first()[0] or 0
        exclusive_counts = stored(
            count_exclusive_shingles(distinct_sets, self._width, total_shingles)
        )
        t = self._threshold
        return (
            distinct_sets.join(exclusive_counts, "doc_id", "left")
            .withColumn("shared", F.col("size") - F.coalesce("private", F.lit(0)))
            .filter(F.col("shared") * t.denominator >= F.col("size") * t.numerator)
            .select(F.col("doc_id").alias("set_id"), "size", "shared", "shingles")
        )

    def _rarest_signatures(self) -> DataFrame:
        """Return ``signature, set_id, size, shared`` for the signatures kept by prefix filtering.

        All sets use the same signature order, rarest first. The first signature that two similar
        sets share is then among the first ``max_mismatches + 1`` of both, and frequent signatures
        rarely fall within that prefix.
        """
        scheme = PartEnum(self._threshold)

        def compute_signatures(batches: Batches) -> Batches:
            for batch in split_batches(batches, "shingles", 1 << 19):
                values, offsets = ragged.from_list_array(batch["shingles"])
                sets = np.split(values.to_numpy().view(np.uint64), offsets[1:-1])
                records = [
                    (row, *s)
                    for row, shingles in enumerate(sets)
                    for s in scheme.signatures(shingles)
                ]
                row_indices, bands, signatures, max_mismatches = zip(
                    *records, strict=True
                )
                counts = np.array(list(map(len, signatures)))
                flat_signatures = np.concatenate(signatures).view(np.int64)
                columns = {
                    "set_id": batch["set_id"].take(np.array(row_indices)),
                    "band": np.array(bands),
                    "spare": counts - np.array(max_mismatches) - 1,
                    "signatures": ragged.to_list_array(
                        flat_signatures, ragged.lengths_to_offsets(counts)
                    ),
                }
                yield pa.record_batch(columns)

        schema = "set_id long, band long, spare long, signatures array<long>"
        set_signatures = map_batches(
            self._sets.select("set_id", "shingles"), compute_signatures, schema
        )
        exploded = set_signatures.select(
            "set_id", "band", "spare", F.explode("signatures").alias("signature")
        )
        shared_signatures = stored(
            exploded.groupBy("signature").count().filter(F.col("count") > 1)
        )
        frequency_window = Window.partitionBy("set_id", "band").orderBy(
            F.desc("count"), "signature"
        )
        return (
            exploded.join(shared_signatures, "signature")
            .withColumn("place", F.row_number().over(frequency_window))
            .filter(F.col("place") > F.col("spare"))
            .groupBy("set_id", "band")
            .agg(F.collect_list("signature").alias("signatures"))
            .join(self._sets.drop("shingles"), "set_id")
            .select(
                F.explode("signatures").alias("signature"), "set_id", "size", "shared"
            )
        )

    def _candidates_across(self, components: DataFrame) -> DataFrame:
        """Return candidate pairs that include a link for every pair of linked components.

        A large cluster has outliers that share its buckets but match few or none of its sets. Each
        component is therefore assigned to the family of the component it co-occurs with most in its
        buckets, and candidates within a family are found from set differences. The buckets only
        supply cross-family pairs, so a bucket's largest family is never joined with itself.
        """
        entries = self._buckets.withColumn("component", F.col("set_id"))
        entries = _filter_multi_label_buckets(
            relabel(entries, "component", components), "component"
        )
        families = stored(
            entries.groupBy("component", "largest.label")
            .agg(F.sum("largest.count").alias("meetings"))
            .groupBy("component")
            .agg(F.max(F.struct("meetings", "label"))["label"].alias("family"))
        )
        entries = entries.drop("largest").join(families, "component")
        members = entries.select("family", "component", "set_id").distinct()
        members = stored(
            members.join(self._sets.select("set_id", "shingles"), "set_id")
        )

        entries = _filter_multi_label_buckets(entries, "family")
        entry = F.expr(
            "struct(set_id, size, shared, family, family = largest.label AS inside)"
        )
        a, b = (entries.select("signature", entry.alias(side)) for side in "ab")
        is_cross_family = "NOT a.inside AND (b.inside OR a.family < b.family)"
        cross_family_pairs = a.join(b, "signature").filter(is_cross_family)
        return self._plausible(cross_family_pairs).union(
            find_variant_candidate_pairs(members, self._threshold)
        )

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        """Return the ids of the bucket entry pairs whose overlap upper bound meets the threshold."""
        max_overlap = F.least("a.shared", "b.shared")
        size_sum = F.expr("a.size + b.size")
        candidates = pairs.filter(
            F.expr("a.set_id != b.set_id") & self._suffices(max_overlap, size_sum)
        )
        return candidates.select("a.set_id", "b.set_id").toDF("a", "b")

    def _checked(self, candidates: DataFrame) -> DataFrame:
        """Return ``a, b, similarity`` for candidates whose exact similarity meets the threshold."""
        candidates = stored(candidates.distinct())
        for side in "ab":
            sets = self._sets.select("set_id", "shingles").toDF(side, f"of_{side}")
            candidates = candidates.join(sets, side)
        overlaps = candidates.select(
            "a",
            "b",
            F.size(F.array_intersect("of_a", "of_b")).cast("long").alias("overlap"),
            (F.size("of_a").cast("long") + F.size("of_b")).alias("sizes"),
        )
        overlap = F.col("overlap")
        size_sum = F.col("sizes")
        similarity = (overlap / (size_sum - overlap)).alias("similarity")
        return overlaps.filter(self._suffices(overlap, size_sum)).select(
            "a", "b", similarity
        )

    def _most_central(self) -> Column:
        """Select the bucket entry with the most threshold slack, net of its exclusive shingles."""
        t = self._threshold
        slack = (
            F.col("shared") * (t.numerator + t.denominator)
            - F.col("size") * 2 * t.numerator
        )
        return F.max(F.struct(slack.alias("room"), _entry_struct().alias("entry")))[
            "entry"
        ]

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        t = self._threshold
        return overlap * (t.numerator + t.denominator) >= size_sum * t.numerator


def deduplicate_by_similarity(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the minimum id in each ``JaccardJoin`` cluster, with all its columns.

    If several rows share that id, the one with the maximum text value is kept.
    """
    clusters = JaccardJoin(documents, threshold, width).classes()
    representative_ids = stored(
        clusters.filter(F.col("doc_id") == F.col("component_id")).select("doc_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
    )
    return (
        documents.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
        .join(representative_ids, "doc_id", "left_semi")
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("row.*")
    )


def _filter_multi_label_buckets(entries: DataFrame, label_col: str) -> DataFrame:
    """Keep entries of multi-label buckets, adding the top label and its count as ``largest``."""
    multi_label_buckets = stored(
        entries.groupBy("signature", F.col(label_col).alias("label"))
        .count()
        .groupBy("signature")
        .agg(
            F.count("*").alias("labels"),
            F.max(F.struct("count", "label")).alias("largest"),
        )
        .filter("labels > 1")
    )
    return stored(entries.join(multi_label_buckets.drop("labels"), "signature"))


def _entry_struct() -> Column:
    return F.struct("set_id", "size", "shared")
