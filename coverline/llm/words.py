"""Vectorised tokenisation of text batches within a task, avoiding a Python object per word."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from coverline.llm import ragged
from coverline.llm.running import Batches

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it its not of on or she
    that the their they this to was we were which will with you
    als auch auf aus bei das dem den der des die ein eine er es für im ist mit nach nicht sich sie
    und von wie zu
    au avec ce dans de du elle en est et il la le les ne nous par pas pour que qui sur un une
    al como con del el las lo los más no para por se su una y
    """.split())

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode the words."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word in every text."""
        return hash_strings(self.vocabulary)[self.codes]


class WordLookupTable:
    """Vectorised lookup in a fixed vocabulary, without rebuilding a hash table for each batch.

    On a hash collision only the first word is found, so put frequent words first.
    """

    def __init__(self, words: pa.Array) -> None:
        self._words = pa.concat_arrays([pa.array([""], words.type), words]).cast(
            pa.large_string()
        )
        self._slot_bits = len(words).bit_length() + 3
        slots, first_indices = np.unique(self._slots(words), return_index=True)
        self._rows = np.zeros(1 << self._slot_bits, np.int32)
        self._rows[slots] = first_indices + 1

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's 1-based vocabulary index, or 0 if it is not found."""
        indices = self._rows.take(self._slots(words))
        return indices * pc.equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )

    def _slots(self, words: pa.Array) -> np.ndarray:
        """Hash each word's first and last eight bytes to a slot index."""
        data, offsets = to_utf8_bytes(words)
        windows = sliding_uint64_windows(data)
        lengths = np.diff(offsets)
        hashes = windows[offsets[:-1]] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")
        long_indices = np.flatnonzero(lengths > 8)
        hashes[long_indices] ^= mix64(windows[offsets[long_indices + 1] - 8])
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)


def to_valid_utf8(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias(column)


def split_batches(
    batches: Batches, column: str = "text", size: int = 1 << 21
) -> Batches:
    """Split batches on row boundaries so ``column`` holds about ``size`` bytes or list elements.

    A task's memory use then depends on ``size`` and its longest row, not Spark's batch size.
    """
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        row_offsets = ragged.lengths_to_offsets(
            length_fn(values).fill_null(0).to_numpy()
        )[:-1]
        starts = np.flatnonzero(ragged.run_start_mask(row_offsets // size))
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a byte buffer and offsets. Inverse of ``to_utf8_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens, offsets = ragged.from_list_array(pc.ascii_split_whitespace(texts))
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    return Words.of(
        tokens.filter(non_empty), ragged.lengths_to_offsets(non_empty)[offsets]
    )


def split_texts(
    texts: pa.Array, boundary_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning the segments and each text's offset into them.

    ``boundary_fn`` takes ``n`` bytes and returns a mask of which of the ``n - 1`` gaps to split at.
    """
    data, offsets = to_utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_fn(data)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return from_utf8_bytes(data, bounds), np.searchsorted(bounds, offsets)


def encode_byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each pair of adjacent bytes as ``256 * left + right``."""
    return (data[:-1].astype(np.uint16) << 8) | data[1:]


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including the end offset."""
    return np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, indexed by its start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        window_hashes += hashes[offset : offset + n_windows]
        window_hashes *= np.uint64(0xBF58476D1CE4E5B9)
        window_hashes ^= window_hashes >> np.uint64(29)
    return window_hashes
