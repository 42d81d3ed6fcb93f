"""Size-limited sampling of labelled texts for classifier training."""

import pickle
import zlib
from bisect import bisect_right
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.llm.running import Batches, map_batches, stored
from coverline.llm.words import to_valid_utf8

Examples = list[tuple[str, int]]


class SampleLimits(NamedTuple):
    """Maximum documents and text bytes in a sample, and the fraction of each given to label 1."""

    documents: int
    text_bytes: int
    share_of_ones: float = 0.5


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a stratified ``text, label`` sample of labelled documents as one sorted partition.

    Labels other than 0 and 1 are ignored, and a document with both counts as 1. Documents are
    selected and ordered by a hash of the id, so the sample is deterministic. Texts are never
    truncated, and any text larger than a tenth of its label's byte budget is skipped.
    """
    fractions = (1 - limits.share_of_ones, limits.share_of_ones)
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    valid_labels = (
        labels.select("doc_id", F.col("label").try_cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    negatives, positives = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(sort_keys)
        .limit(int(limits.documents * fraction))
        for label, fraction in enumerate(fractions)
    )
    byte_budget = F.lit(
        [limits.text_bytes * float(fraction) for fraction in fractions]
    )[F.col("label")]
    texts = stored(
        documents.select("doc_id", "text")
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .select("doc_id", "label", to_valid_utf8())
        .filter(F.octet_length("text") <= byte_budget / 10)
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    sizes = sorted(texts.select(*sort_keys, "label", F.octet_length("text")).collect())
    within_budget = F.lit(False)
    for label, fraction in enumerate(fractions):
        candidates = [
            (id_hash, size)
            for id_hash, _, doc_label, size in sizes
            if doc_label == label
        ]
        count = bisect_right(
            list(accumulate(size for _, size in candidates)),
            limits.text_bytes * fraction,
        )
        if count:
            within_budget |= (F.col("label") == label) & (
                sort_keys[0] <= candidates[count - 1][0]
            )
    return (
        texts.filter(within_budget)
        .repartition(1)
        .sortWithinPartitions(sort_keys)
        .select("text", "label")
    )


def fit_on_executor[Model](
    sample: DataFrame, fit: Callable[[Examples], Model]
) -> Model:
    """Fit a model on the executor holding the sample, collecting only the model to the driver."""

    def fit_partition(batches: Batches) -> Batches:
        examples = [
            pair for batch in batches for pair in zip(*batch.to_pydict().values())
        ]
        yield pa.record_batch(
            {"model": [zlib.compress(pickle.dumps(fit(examples)), 1)]}
        )

    model_rows = map_batches(sample, fit_partition, "model binary").collect()
    return pickle.loads(zlib.decompress(model_rows[0].model)) if model_rows else fit([])
