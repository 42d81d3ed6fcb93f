"""Word-level and character-level input features for a neural network.

Words and character n-grams are hashed into buckets. Each feature type provides a learned embedding
and an evidence score, which measures its association with label 1 in the training counts. The
evidence lets a small network learn from a few labelled documents (Wang and Manning, 2012).
"""

import string
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coverline.llm import ragged
from coverline.llm.gru import sigmoid
from coverline.llm.words import (
    Words,
    sliding_uint64_windows,
    from_utf8_bytes,
    hash_strings,
    split_words,
    to_utf8_bytes,
)

EMBEDDING_ROWS = 1 << 15
_BUCKET_BITS = 21
_NGRAM_BYTE_LENGTHS = (3, 5, 6, 8)
_WORDS_PER_BATCH = 1 << 13
# Prior log-odds that a bucket is a marker for label 1, and the assumed precision of such a marker.
_MARKER_LOG_ODDS = -8.0
_MARKER_PRECISION = 0.8

_BYTE_NORMALISATION_TABLE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.punctuation).encode(),
        (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
    ),
    np.uint8,
)


class Buckets(NamedTuple):
    """Hash buckets for a vocabulary: one per word, and one per n-gram size and byte position.

    Bucket 0 represents an n-gram that would run past the end of its word.
    """

    words: np.ndarray
    grams: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Buckets":
        """Return the buckets for the words at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        positions = ragged.concat_ranges(self.offsets[indices], lengths)
        return Buckets(
            self.words[indices],
            self.grams[:, positions],
            ragged.lengths_to_offsets(lengths),
        )

    def counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Aggregate word counts into bucket counts."""
        bucket_counts = np.zeros(1 << _BUCKET_BITS, np.float32)
        word_counts = word_counts.astype(np.float32)
        np.add.at(bucket_counts, self.words, word_counts)
        for ngram_buckets in self.grams:
            np.add.at(
                bucket_counts,
                ngram_buckets,
                np.repeat(word_counts, np.diff(self.offsets)),
            )
        bucket_counts[0] = 0
        return bucket_counts

    def evidence(self, bucket_evidence: np.ndarray) -> np.ndarray:
        """Return two columns: each word's evidence score and the maximum over its n-grams."""
        byte_evidence = reduce(np.maximum, map(bucket_evidence.take, self.grams))
        max_ngram_evidence = np.maximum.reduceat(byte_evidence, self.offsets[:-1])
        return np.column_stack([bucket_evidence[self.words], max_ngram_evidence])

    def embed(self, tables: np.ndarray) -> np.ndarray:
        """Concatenate each word's embedding (table 0) and its mean trigram embedding (table 1)."""
        trigrams = tables[1].take(self.grams[0] % EMBEDDING_ROWS, axis=0)
        lengths = np.diff(self.offsets).astype(tables.dtype)[:, None]
        trigram_means = np.add.reduceat(trigrams, self.offsets[:-1]) / lengths
        return np.hstack([tables[0][self.words % EMBEDDING_ROWS], trigram_means])

    def descend(self, tables: np.ndarray, steps: np.ndarray) -> None:
        """Subtract gradient steps, shaped like the ``embed`` output, from the tables in place."""
        word_steps, char_steps = np.hsplit(steps, 2)
        lengths = np.diff(self.offsets)
        trigram_steps = np.repeat(char_steps / lengths[:, None], lengths, axis=0)
        for table, buckets, step in zip(
            tables, (self.words, self.grams[0]), (word_steps, trigram_steps)
        ):
            table -= sum_rows_by_group(step, buckets % EMBEDDING_ROWS, EMBEDDING_ROWS)


def split_normalised_words(texts: pa.Array) -> Words:
    """Tokenise texts into lowercase words, splitting on ASCII whitespace and punctuation."""
    data, offsets = to_utf8_bytes(texts)
    words = split_words(from_utf8_bytes(_BYTE_NORMALISATION_TABLE.take(data), offsets))
    return words._replace(vocabulary=pc.utf8_lower(words.vocabulary))


def hash_to_buckets(vocabulary: pa.Array) -> Buckets:
    """Hash words and their n-grams. A space marks the start and the end of a word."""
    space, empty = (pa.scalar(text, vocabulary.type) for text in (" ", ""))
    data, offsets = to_utf8_bytes(
        pc.binary_join_element_wise(space, vocabulary, space, empty)
    )
    windows = sliding_uint64_windows(data)
    shift = np.uint64(64 - _BUCKET_BITS)
    ngram_buckets = np.empty((len(_NGRAM_BYTE_LENGTHS), len(data)), np.int32)
    for batch_start in range(0, len(vocabulary), _WORDS_PER_BATCH):
        bounds = offsets[batch_start : batch_start + _WORDS_PER_BATCH + 1]
        batch_windows = windows[bounds[0] : bounds[-1]].copy()
        bytes_left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(
            bounds[0], bounds[-1]
        )
        for row, size in zip(
            ngram_buckets[:, bounds[0] : bounds[-1]], _NGRAM_BYTE_LENGTHS, strict=True
        ):
            ngram = batch_windows & np.uint64((1 << 8 * size) - 1)
            row[:] = (ngram * np.uint64(0x9E3779B97F4A7C15)) >> shift
            row *= bytes_left >= size
    return Buckets(
        (hash_strings(vocabulary) >> shift).astype(np.int32), ngram_buckets, offsets
    )


def compute_bucket_evidence(
    neg_counts: np.ndarray, pos_counts: np.ndarray
) -> np.ndarray:
    """Score each bucket by its clipped log-count ratio, weighted by its marker probability."""
    evidence = np.zeros(len(pos_counts), np.float32)
    base_rate = min(
        (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2), 0.5
    )
    candidates = np.flatnonzero(pos_counts > 1)
    neg_counts = neg_counts[candidates]
    pos_counts = pos_counts[candidates]
    pos_term = pos_counts * np.log(_MARKER_PRECISION / base_rate)
    neg_term = neg_counts * np.log((1 - base_rate) / (1 - _MARKER_PRECISION))
    log_ratio = np.log(
        (pos_counts + 0.5) / base_rate * (1 - base_rate) / (neg_counts + 0.5)
    )
    evidence[candidates] = (
        sigmoid(_MARKER_LOG_ODDS + pos_term - neg_term) * np.clip(log_ratio, 0, 5) / 2
    )
    return evidence


def sum_rows_by_group(
    values: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the rows of ``values`` within each group."""
    columns = [np.bincount(groups, column, n_groups) for column in values.T]
    return np.column_stack(columns).astype(np.float32)
