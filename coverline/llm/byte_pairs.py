"""Batch-encode texts with a ``tokenizers`` model, tokenizing each distinct word once."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from coverline.llm import ragged
from coverline.llm.words import Words, encode_byte_pairs, split_texts, to_utf8_bytes

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 2048


class TextEncoder:
    """Produces the same token ids as tokenizing whole texts, without adding special tokens.

    Byte-level tokens never cross certain boundaries, such as the one before a space. Texts are
    split at those boundaries, and the resulting words' token ids are kept in a bounded cache. Other
    tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _is_plain_byte_level(config)
        self._known: dict[str, bytes] = {}

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cuts = _build_safe_split_table()
        for token in config["added_tokens"]:
            content = np.frombuffer(token["content"].encode(), np.uint8)
            self._token_bytes[token["id"]] = len(content)
            self._cuts[encode_byte_pairs(content)] = False

    @property
    def id_count(self) -> int:
        """The highest token id plus one."""
        return len(self._token_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch(
                texts.to_pylist(), add_special_tokens=False
            )
            id_lists = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            ids, offsets = ragged.from_list_array(id_lists)
            return ids.to_numpy(), offsets
        words = Words.of(*split_texts(texts, self._may_cut))
        unique_words = words.vocabulary.to_numpy(zero_copy_only=False)
        encoded_words = list(map(self._known.get, unique_words))
        cache_misses = [
            index for index, encoded in enumerate(encoded_words) if encoded is None
        ]
        byte_lengths = np.diff(to_utf8_bytes(words.vocabulary)[1])
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch = cache_misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                batch,
                self._spell(unique_words[batch], byte_lengths[batch]),
                strict=True,
            ):
                encoded_words[index] = ids
        data, offsets = to_utf8_bytes(pa.array(encoded_words, pa.large_binary()))
        id_lists = ragged.to_list_array(data.view(np.uint32), offsets // 4)
        return ragged.expand_codes(words.codes, words.offsets, id_lists)

    def _spell(self, words: np.ndarray, byte_lengths: np.ndarray) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words.tolist(), is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        token_starts = ragged.lengths_to_offsets(self._token_bytes[ids])
        bounds = (
            4 * np.searchsorted(token_starts, ragged.lengths_to_offsets(byte_lengths))
        ).tolist()
        packed = ids.tobytes()
        encoded_words = [
            packed[start:end] for start, end in zip(bounds, bounds[1:], strict=False)
        ]
        if len(self._known) < _MAX_CACHED_WORDS:
            pairs = zip(words, encoded_words, strict=True)
            self._known.update(
                pair for pair in pairs if len(pair[0]) <= _MAX_CACHED_WORD_LENGTH
            )
        return encoded_words

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        can_split = self._cuts[encode_byte_pairs(data)]
        # No character from U+00C0 to U+07FF is whitespace, so a space after one starts a token.
        can_split[1:] |= (
            (data[2:] == ord(" ")) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        )
        return can_split


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    return TextEncoder(definition)


def _build_safe_split_table() -> np.ndarray:
    """Flag splittable ASCII pairs: a visible character then a space, or letter then non-letter."""
    is_letter = np.array([byte < 128 and chr(byte).isalpha() for byte in range(256)])
    can_split = np.outer(is_letter, ~is_letter & (np.arange(256) < 128))
    can_split[0x21:0x7F, ord(" ")] = True
    return can_split.ravel()


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
