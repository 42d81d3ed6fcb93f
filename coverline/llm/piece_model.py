"""Vocabulary, pre-tokenization, encoding and decoding for a SentencePiece BPE model."""

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from coverline.llm import ragged
from coverline.llm.words import encode_byte_pairs, split_texts, to_utf8_bytes

_SPACE_MARK = "▁"
# Test string that any normalisation or whitespace collapsing would change.
_NORMALIZATION_PROBE = "Ａ  b\t"


class PieceModel:
    """A BPE model with byte fallback and no normalisation other than adding a leading space."""

    def __init__(self, serialized: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=serialized)
        ids = range(len(processor))
        pieces = [
            piece.replace(_SPACE_MARK, " ")
            for piece in processor.id_to_piece(list(ids))
        ]
        byte_ids = [i for i in ids if processor.is_byte(i)]
        special_ids = {
            i for i in ids if processor.is_control(i) or processor.is_unknown(i)
        }
        self._ids = {
            pieces[i]: i
            for i in ids
            if i not in special_ids and not processor.is_byte(i)
        }
        scores = {piece: processor.get_score(i) for piece, i in self._ids.items()}
        if (
            len(byte_ids) != 256
            or not all(score.is_integer() for score in scores.values())
            or processor.normalize(_NORMALIZATION_PROBE)
            != f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARK)
        ):
            raise ValueError(
                "Expected a BPE model with byte fallback and no normalisation."
            )

        ranks = {
            score: n
            for n, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        self._ranks = {piece: ranks[score] for piece, score in scores.items()}
        self.first_byte_id, self.longest = byte_ids[0], max(map(len, self._ids))
        surfaces = [b"" if i in special_ids else pieces[i].encode() for i in ids]
        for byte, i in enumerate(byte_ids):
            surfaces[i] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._visible = np.array([False, *map(bool, surfaces), False])
        self._starts_word = np.array([piece.startswith(" ") for piece in pieces])
        self._cuts = np.tile((np.arange(256) & 0xC0) != 0x80, 256)
        for left, right in {
            pair for piece in self._ids for pair in zip(piece, piece[1:])
        }:
            self._cuts[left.encode()[-1] << 8 | right.encode()[0]] = False

    def pieces(self) -> Iterator[tuple[str, int, list[tuple[int, int]]]]:
        """Yield ``(piece, id, merges)``, with the ``(rank, offset)`` of each of the piece's merges.

        Pieces that cannot be produced by merging their own characters are unreachable and skipped.
        """
        for piece, piece_id in self._ids.items():
            symbols, merges = self._merge(piece)
            if len(symbols) == 1:
                yield piece, piece_id, merges

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries that no piece spans; return the words and per-text offsets."""
        texts = pc.replace_substring(texts, _SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        return split_texts(prefixed, lambda data: self._cuts[encode_byte_pairs(data)])

    def encode_word(self, word: str) -> list[int]:
        """Encode a word of any length to token ids by applying BPE merges in ``O(n log n)``."""
        return [
            piece_id
            for symbol in self._merge(word)[0]
            for piece_id in (
                [self._ids[symbol]]
                if symbol in self._ids
                else (self.first_byte_id + byte for byte in symbol.encode())
            )
        ]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to text, skipping control, unknown, null and out-of-range ids."""
        values, offsets = ragged.from_list_array(id_lists)
        ids = values.fill_null(-1).to_numpy()
        is_visible = self._visible.take(ids + 1, mode="clip")
        ids, offsets = ids[is_visible], ragged.lengths_to_offsets(
            ragged.segment_sums(is_visible, offsets)
        )
        data, starts = to_utf8_bytes(self._surfaces.take(ids))
        texts = [
            data[
                starts[a] + (a < b and self._starts_word[ids[a]]) : starts[b]
            ].tobytes()
            for a, b in zip(offsets, offsets[1:], strict=False)
        ]
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _merge(self, word: str) -> tuple[list[str], list[tuple[int, int]]]:
        """Merge adjacent symbols in rank order, leftmost first; return the symbols and merges."""
        ends = list(range(1, len(word) + 1))
        prev_starts = list(range(-1, len(word)))
        heap, merges = [], []

        def push_candidate(start: int) -> None:
            if start >= 0 and ends[start] < len(word):
                end = ends[ends[start]]
                if (rank := self._ranks.get(word[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(len(word)):
            push_candidate(start)
        while heap:
            rank, start, end = heapq.heappop(heap)
            middle = ends[start]
            if 0 < middle < end and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                merges.append((rank, start))
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [word[start:end] for start, end in enumerate(ends) if end], merges


@lru_cache(maxsize=1)
def piece_model(serialized: bytes) -> PieceModel:
    """Load a model, cached per process for reuse across tasks."""
    return PieceModel(serialized)
