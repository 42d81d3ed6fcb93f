"""Encode and decode a corpus with a SentencePiece model.

Each distinct word in the corpus is segmented once, using the relational lattice. Token ids for the
most frequent words are broadcast, and the rest are joined back to their documents.
"""

from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverline.llm import ragged
from coverline.llm.lattice import segment_words
from coverline.llm.piece_model import piece_model
from coverline.llm.running import Batches, map_batches, stored
from coverline.llm.words import Words, WordLookupTable, split_batches, to_valid_utf8

_DOCUMENT_KEY = ["key_id", "text_hash"]
_CHUNK_BYTES = 1 << 22
_SPARK_HASH_SEED = 42
_BROADCAST_WORD_CHARS = 32


class _FrequentWords(NamedTuple):
    words: WordLookupTable
    ids: pa.ListArray


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    broadcast_words: int = 1 << 18,
    lattice_chars: int = 128,
) -> DataFrame:
    """Encode each ``doc_id, text`` row as ``doc_id, ids, round_trip``, matching SentencePiece.

    ``round_trip`` is true if the ids decode to the original text, compared by 64-bit hash. At most
    ``broadcast_words`` short words are broadcast. Words longer than ``lattice_chars`` characters
    are encoded with direct BPE merges, because lattice size is quadratic in word length. Neither
    limit affects the resulting ids.

    Null and empty texts produce no ids, and long texts are never truncated. Duplicate rows are
    preserved, ``doc_id`` may be null or non-unique, and empty input returns no rows.
    """
    spark = documents.sparkSession
    model_bc = _broadcast_model(spark, model_path)
    texts = documents.select("doc_id", to_valid_utf8()).withColumns(
        {"key_id": F.hash("doc_id"), "text_hash": F.xxhash64("text")}
    )
    lexicon = stored(_build_lexicon(texts, model_bc, lattice_chars))
    frequent_bc = spark.sparkContext.broadcast(
        _collect_frequent_words(lexicon, broadcast_words)
    )

    def extract_rare_words(batches: Batches) -> Batches:
        for batch in split_batches(
            _deduplicate_partition(batches), size=_CHUNK_BYTES // 8
        ):
            words, offsets = piece_model(model_bc.value).split(batch["text"])
            is_rare = frequent_bc.value.words.find(words) == 0
            rare_words = words.filter(is_rare).cast(pa.string())
            offsets = ragged.lengths_to_offsets(ragged.segment_sums(is_rare, offsets))
            yield batch.select(_DOCUMENT_KEY).append_column(
                "words", ragged.to_list_array(rare_words, offsets)
            )

    def dictionary_encode(batches: Batches) -> Batches:
        for batch in split_batches(batches, size=_CHUNK_BYTES // 8):
            words, offsets = piece_model(model_bc.value).split(batch["text"])
            compressed = _compress_row_indices(
                np.split(frequent_bc.value.words.find(words), offsets[1:-1])
            )
            yield batch.drop_columns("text").append_column("outline", compressed)

    def assemble_token_ids(batches: Batches) -> Batches:
        for batch in split_batches(batches, "outline", _CHUNK_BYTES // 8):
            indices, offsets = _decompress_row_indices(batch["outline"])
            frequent_ids = frequent_bc.value.ids
            indices[indices == 0] = (
                len(frequent_ids) + 1 + np.arange(np.count_nonzero(indices == 0))
            )
            id_lookup = pa.concat_arrays(
                [frequent_ids, batch["rare_ids"].flatten().cast(frequent_ids.type)]
            )
            ids = ragged.to_list_array(
                *ragged.expand_codes(indices - 1, offsets, id_lookup)
            )
            decoded = (
                piece_model(model_bc.value).decode(ids).cast(pa.binary()).to_pylist()
            )
            hashes = [
                xxhash.xxh64_intdigest(text, _SPARK_HASH_SEED) for text in decoded
            ]
            hash_matches = (
                np.array(hashes, np.uint64).view(np.int64)
                == batch["text_hash"].to_numpy()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trip": hash_matches}
            )

    rare_word_lists = map_batches(
        texts, extract_rare_words, "key_id int, text_hash long, words array<string>"
    )
    rare_words = rare_word_lists.select(
        *_DOCUMENT_KEY, F.posexplode("words").alias("place", "word")
    )
    rare_ids = stored(
        rare_words.join(lexicon, "word")
        .repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("place", "ids")))["ids"].alias(
                "rare_ids"
            )
        )
    )
    key_schema = texts.drop("text").schema.toDDL()
    word_indices = map_batches(
        texts, dictionary_encode, f"{key_schema}, outline binary"
    )
    output_schema = (
        f"{texts.select('doc_id').schema.toDDL()}, ids array<int>, round_trip boolean"
    )
    return map_batches(
        word_indices.join(rare_ids, _DOCUMENT_KEY, "left"),
        assemble_token_ids,
        output_schema,
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing it if it already exists.

    A null or empty list decodes to an empty string. Control and out-of-vocabulary ids are skipped,
    and byte ids that form invalid UTF-8 decode to U+FFFD. Decoding is the inverse of encoding,
    except that the model treats U+2581 as a space.
    """
    model_bc = _broadcast_model(encoded.sparkSession, model_path)

    def decode(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ids", _CHUNK_BYTES // 4):
            yield batch.append_column(
                "text", piece_model(model_bc.value).decode(batch["ids"])
            )

    df = encoded.drop("text")
    return map_batches(df, decode, f"{df.schema.toDDL()}, text string")


def _build_lexicon(
    texts: DataFrame, model_bc: Broadcast, lattice_chars: int
) -> DataFrame:
    """Count and encode each distinct word, returning ``word, uses, ids``."""

    def count_words(batches: Batches) -> Batches:
        for batch in split_batches(batches, size=_CHUNK_BYTES):
            words = Words.of(*piece_model(model_bc.value).split(batch["text"]))
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            yield pa.record_batch(
                {"word": words.vocabulary.cast(pa.string()), "uses": counts}
            )

    def encode_words(batches: Batches) -> Batches:
        for batch in split_batches(batches, "word"):
            ids = map(
                piece_model(model_bc.value).encode_word, batch["word"].to_pylist()
            )
            yield batch.append_column("ids", pa.array(ids, pa.list_(pa.int32())))

    partial_counts = map_batches(
        texts.select("text"), count_words, "word string, uses long"
    )
    words = stored(partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    fits_lattice = F.length("word") <= lattice_chars
    long_words = map_batches(
        words.filter(~fits_lattice),
        encode_words,
        "word string, uses long, ids array<int>",
    )
    return segment_words(
        words.filter(fits_lattice), piece_model(model_bc.value)
    ).unionByName(long_words)


def _collect_frequent_words(lexicon: DataFrame, max_words: int) -> _FrequentWords:
    """Collect the top ``max_words`` short words and their ids, dropping ties across the cutoff."""
    short_words = lexicon.filter(F.length("word") <= _BROADCAST_WORD_CHARS)
    # A corpus of n words has fewer than sqrt(2 n) distinct frequencies, so this window stays small.
    running_total = F.sum("count").over(Window.orderBy(F.desc("uses")))
    counts = (
        short_words.groupBy("uses").count().select("uses", running_total.alias("words"))
    )
    cutoff = (
        counts.filter(F.col("words") > max_words).agg(F.max("uses")).first()[0] or 0
    )
    # Frequent words get small row indices, which compress better.
    table = (
        short_words.filter(F.col("uses") > cutoff)
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    ids = table["ids"].combine_chunks().cast(pa.list_(pa.int32()))
    return _FrequentWords(WordLookupTable(table["word"].combine_chunks()), ids)


def _deduplicate_partition(batches: Batches) -> Batches:
    """Deduplicate a partition by document key, so heavily repeated rows do not skew later tasks."""
    seen = set()
    for batch in batches:
        keys = zip(*(batch[name].to_pylist() for name in _DOCUMENT_KEY), strict=True)
        unseen = {key: index for index, key in enumerate(keys) if key not in seen}
        seen.update(unseen)
        yield (
            batch
            if len(unseen) == len(batch)
            else batch.take(np.array(list(unseen.values()), int))
        )


def _compress_row_indices(index_lists: list[np.ndarray]) -> pa.Array:
    """Byte-shuffle and compress each document's row indices, to about a third of the text size."""
    compress = zstandard.ZstdCompressor(level=1).compress
    planes = (
        indices.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
        for indices in index_lists
    )
    return pa.array(map(compress, planes), pa.binary())


def _decompress_row_indices(compressed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.frombuffer(decompress(blob), np.uint8).reshape(4, -1)
        for blob in compressed.to_pylist()
    ]
    indices = np.ascontiguousarray(np.concatenate(planes, axis=1).T).view("<i4").ravel()
    return indices, ragged.lengths_to_offsets([plane.shape[1] for plane in planes])


def _broadcast_model(spark: SparkSession, model_path: str) -> Broadcast:
    return spark.sparkContext.broadcast(Path(model_path).read_bytes())
