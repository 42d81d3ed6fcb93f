"""Train a recurrent toxicity classifier and use it to score documents.

A bidirectional GRU with attention pooling scores overlapping windows of a text from word and
character features. The document logit grows with the log of the summed window toxicity, so a toxic
passage contributes regardless of its position. Only document-level labels are needed: training
learns which windows and words are responsible.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.llm import gru, ragged
from coverline.llm.examples import (
    SampleLimits,
    fit_on_executor,
    sample_labelled_documents,
)
from coverline.llm.running import Batches, map_batches
from coverline.llm.shingles import build_shingle_sets
from coverline.llm.word_inputs import (
    EMBEDDING_ROWS,
    Buckets,
    compute_bucket_evidence,
    hash_to_buckets,
    split_normalised_words,
    sum_rows_by_group,
)
from coverline.llm.words import Words, split_batches, to_valid_utf8

_NUM_FOLDS = 8
_SKETCH_SHINGLES = 8
_MIN_MASS = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. ``window`` and ``stride`` are measured in words."""

    window: int = 32
    stride: int = 24
    embedding: int = 4
    units: int = 12
    steps: int = 200
    windows_per_step: int = 320
    rate: float = 0.03
    embedding_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier with a fixed size of about 10 MB."""

    training: TrainingConfig
    weights: gru.Weights
    embeddings: np.ndarray
    evidence: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        words = split_normalised_words(texts)
        if not len(words.codes):
            return np.zeros(len(texts))
        buckets = hash_to_buckets(words.vocabulary)
        vectors = np.hstack(
            [buckets.embed(self.embeddings), buckets.evidence(self.evidence)]
        )
        windows, offsets = build_sliding_windows(
            words.codes, words.offsets, self.training
        )
        pooled = _pool_window_logits(
            gru.predict_logits(self.weights, vectors, windows), offsets
        )
        return gru.sigmoid(pooled @ self.weights["pooling"]) * (np.diff(offsets) > 0)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(
        documents=3200, text_bytes=10 << 20, share_of_ones=0.25
    ),
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on a sample of the documents labelled 1 or 0, capped by ``limits``.

    ``labels`` has ``doc_id, label``. Text is the only feature, and training is deterministic.
    Null labels and texts with no words are ignored. If only one class is present, the model always
    predicts that class; with no labelled examples, it always predicts non-toxic.
    """
    return fit_on_executor(
        sample_labelled_documents(documents, labels, limits),
        partial(train, training=training),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``row, score``: each input row as a struct and the probability its ``text`` is toxic.

    Scoring requires no shuffle. Null texts and texts with no words score 0. Every window is scored
    regardless of text length. Duplicate rows are preserved, and empty input gives empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            scores = broadcast_model.value.scores(batch["text"])
            yield pa.record_batch({"row": batch["row"], "score": scores})

    rows = documents.select(F.struct("*").alias("row"), to_valid_utf8())
    return map_batches(
        rows, score_batches, f"{rows.drop('text').schema.toDDL()}, score double"
    )


def train(
    examples: Sequence[tuple[str, int]], training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on ``(text, label)`` pairs, keeping only the first of each group of near-duplicates."""
    examples = _drop_near_duplicates(examples)
    words = split_normalised_words(
        pa.array([text for text, _ in examples], pa.large_string())
    )
    pa.default_memory_pool().release_unused()
    labels = np.array([label for _, label in examples], int)
    rng = np.random.default_rng(training.seed)
    weights = gru.init_weights(2 * training.embedding + 2, training.units, rng)
    embeddings = np.zeros((2, EMBEDDING_ROWS, training.embedding), np.float32)
    buckets = hash_to_buckets(words.vocabulary)
    evidence, out_of_fold_evidence = _compute_out_of_fold_evidence(
        words, buckets, labels
    )

    lengths = np.diff(words.offsets)
    indices_by_label = [
        np.flatnonzero((labels == label) & (lengths > 0)) for label in (0, 1)
    ]
    if not all(map(len, indices_by_label)):
        weights["pooling"] = np.array(
            [0, 0, 5 if len(indices_by_label[1]) else -5], np.float32
        )
        return ToxicityModel(training, weights, embeddings, evidence)

    weights["pooling"] = np.array([2, 0, 0], np.float32)
    optimiser = gru.Adam(weights)
    for step in range(training.steps):
        batch = _sample_batch(indices_by_label, lengths, training, rng)
        codes = words.codes[ragged.concat_ranges(words.offsets[batch], lengths[batch])]
        folds = np.repeat(batch % _NUM_FOLDS, lengths[batch])
        word_fold_keys, codes = np.unique(
            codes.astype(np.int64) * _NUM_FOLDS + folds, return_inverse=True
        )
        word_indices, folds = np.divmod(word_fold_keys, _NUM_FOLDS)
        batch_buckets = buckets.take(word_indices)
        vectors = np.hstack(
            [batch_buckets.embed(embeddings), out_of_fold_evidence[folds, word_indices]]
        )
        windows, offsets = build_sliding_windows(
            codes, ragged.lengths_to_offsets(lengths[batch]), training
        )

        _, grad_weights, grad_vectors = compute_loss_and_gradients(
            weights, vectors, windows, offsets, labels[batch]
        )
        decay = min(1, 2 * (1 - step / training.steps))
        optimiser.step(grad_weights, training.rate * decay)
        batch_buckets.descend(
            embeddings, training.embedding_rate * decay * grad_vectors[:, :-2]
        )
    return ToxicityModel(training, weights, embeddings, evidence)


def build_sliding_windows(
    codes: np.ndarray, offsets: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return word codes indexed by (position, window), and the offset of each text's windows.

    The last window is aligned to the end of the text. Only texts shorter than a window are padded.
    """
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - training.window, 0)
    counts = -(-last_start // training.stride) + (lengths > 0)
    starts = training.stride * ragged.concat_ranges(np.zeros_like(counts), counts)
    starts = np.repeat(offsets[:-1], counts) + np.minimum(
        starts, np.repeat(last_start, counts)
    )
    positions = starts + np.arange(training.window)[:, None]
    valid_mask = positions < np.repeat(offsets[1:], counts)
    return np.where(
        valid_mask, codes.take(positions, mode="clip"), gru.PADDING
    ), ragged.lengths_to_offsets(counts)


def compute_loss_and_gradients(
    weights: gru.Weights,
    vectors: np.ndarray,
    windows: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> tuple[float, gru.Weights, np.ndarray]:
    """Return a batch's mean cross-entropy loss and its gradients for the weights and word vectors."""
    window_logits, forward_cache = gru.forward(weights, vectors, windows)
    pooled = _pool_window_logits(window_logits, offsets)
    logits = pooled @ weights["pooling"]
    grad_logits = (gru.sigmoid(logits) - labels) / len(labels)
    grad_mass = grad_logits * weights["pooling"][0] * np.exp(-pooled[:, 0])
    counts = np.diff(offsets)
    mass_derivatives = gru.sigmoid(window_logits) / np.repeat(counts, counts) + (
        window_logits > 0
    )
    grad_window_logits = np.repeat(grad_mass, counts) * mass_derivatives
    grad_weights, grad_inputs = gru.backward(
        weights, forward_cache, grad_window_logits.astype(vectors.dtype)
    )
    grad_weights["pooling"] += grad_logits @ pooled
    valid_mask = windows != gru.PADDING
    loss = np.mean(np.logaddexp(0, logits) - labels * logits)
    return (
        loss,
        grad_weights,
        sum_rows_by_group(grad_inputs[valid_mask], windows[valid_mask], len(vectors)),
    )


def _pool_window_logits(window_logits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return per-document features: log toxicity mass, scaled log window count and a bias term.

    Only positive logits are summed. Other windows contribute through the mean softplus alone, so
    low scores across a very long non-toxic text cannot accumulate into a false positive.
    """
    counts = np.maximum(np.diff(offsets), 1)
    mean_softplus = (
        ragged.segment_sums(np.logaddexp(0, window_logits), offsets, np.float64)
        / counts
    )
    mass = (
        mean_softplus
        + ragged.segment_sums(np.maximum(window_logits, 0), offsets, np.float64)
        + _MIN_MASS
    )
    return np.column_stack([np.log(mass), np.log(counts) / 4, np.ones(len(mass))])


def _sample_batch(
    indices_by_label: list[np.ndarray],
    lengths: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample whole documents at a 1:3 toxic to non-toxic ratio until ``windows_per_step`` is reached."""
    n_groups = training.windows_per_step // 4
    sampled_indices = np.stack(
        [rng.choice(indices_by_label[label], n_groups) for label in (1, 0, 0, 0)],
        axis=1,
    )
    window_offsets = ragged.lengths_to_offsets(
        (1 + lengths[sampled_indices] // training.stride).sum(axis=1)
    )[:-1]
    return sampled_indices[window_offsets < training.windows_per_step].ravel()


def _compute_out_of_fold_evidence(
    words: Words, buckets: Buckets, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-bucket evidence from all documents, and out-of-fold evidence by (fold, word).

    Training uses the out-of-fold values to avoid target leakage, so the evidence is as reliable as
    it will be on unseen texts. Each word is counted once per document.
    """
    vocab_size = len(words.vocabulary)
    doc_word_pairs = np.sort(
        ragged.offsets_to_parent_indices(words.offsets) << 32 | words.codes
    )
    doc_word_pairs = doc_word_pairs[ragged.run_start_mask(doc_word_pairs)]
    doc_indices = doc_word_pairs >> 32
    codes = doc_word_pairs.astype(np.int32)

    def count_by_label(doc_mask: np.ndarray) -> np.ndarray:
        codes_by_label = (
            codes[(doc_mask & (labels == label))[doc_indices]] for label in (0, 1)
        )
        return np.stack(
            [
                buckets.counts(np.bincount(c, minlength=vocab_size))
                for c in codes_by_label
            ]
        )

    folds = np.arange(len(labels)) % _NUM_FOLDS
    totals = count_by_label(folds >= 0)
    fold_tables = (
        compute_bucket_evidence(*(totals - count_by_label(folds == fold)))
        for fold in range(_NUM_FOLDS)
    )
    return compute_bucket_evidence(*totals), np.stack(
        [buckets.evidence(table) for table in fold_tables]
    )


def _drop_near_duplicates(examples: Sequence[tuple[str, int]]) -> list[tuple[str, int]]:
    """Drop near-duplicates so that a repeated toxic text does not make its neutral words look toxic."""
    deduplicated, seen = [], set()
    for text, label in examples:
        shingles, _ = build_shingle_sets(pa.array([text]), width=5)
        sketch = {(shingle, label) for shingle in shingles[:_SKETCH_SHINGLES].tolist()}
        if 2 * len(sketch & seen) <= len(sketch):
            deduplicated.append((text, label))
        seen |= sketch
    return deduplicated
