"""Tests for token files: reference tokenizer parity, lossless round trips and random access."""

import io
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from coverline.llm.byte_pairs import TextEncoder
from coverline.llm.queries import (
    BYTE_PAIR_MODEL,
    token_file_digests,
    get_tokenizer_path,
)
from coverline.llm.seekable import (
    CorruptTokenFileError,
    TokenFileReader,
    TokenFileWriter,
)
from coverline.llm.token_files import read_token_files, write_token_files
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, make_random_sentence


def expected_rows(sorted_docs):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_PAIR_MODEL))
    id_lists = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in sorted_docs
    ]
    return [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for (doc_id, _), ids, start in zip(
            sorted_docs, id_lists, accumulate(map(len, id_lists), initial=0)
        )
    ]


def make_small_token_file():
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes=4, frame_bytes=100)
    for doc_id in range(10):
        writer.add(doc_id, np.arange(20) + 70_000 * doc_id)
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("name", [BYTE_PAIR_MODEL, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(1)
    parts = [
        *"aSé7ß.'\n\t\r\x85\xa0 　😀日 ",
        " ",
        " ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    path = Path(get_tokenizer_path(name))
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = TextEncoder(path.read_text(encoding="utf-8"))
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [seq.tolist() for seq in np.split(ids, offsets[1:-1])] == [
            e.ids for e in expected
        ]


def test_file_is_readable_by_standard_zstd_decoder():
    reader = zstandard.ZstdDecompressor().stream_reader(
        make_small_token_file(), read_across_frames=True
    )
    expected = [n + 70_000 * doc_id for doc_id in range(10) for n in range(20)]
    assert np.frombuffer(reader.read(), "<u4").tolist() == expected


def test_detects_corruption_and_reads_intact_frames():
    # Deliberately corrupt the first frame by flipping one bit.
    corrupted = bytearray(make_small_token_file())
    corrupted[30] ^= 1
    reader = TokenFileReader(io.BytesIO(corrupted))
    assert [ids[0] for ids in reader.read([9, 2])] == [630_000, 140_000]
    with pytest.raises(CorruptTokenFileError):
        list(reader.read([0]))
    for truncated in (make_small_token_file()[:-1], make_small_token_file()[1:], b""):
        with pytest.raises(CorruptTokenFileError):
            TokenFileReader(io.BytesIO(truncated))


def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path):
    rng = random.Random(2)
    sorted_docs = [
        (-3, None),
        (-2, ""),
        (-1, "a"),
        (-1, "a"),
        (-1, "b"),
        (0, make_random_sentence(rng, 100_000)),
    ]
    sorted_docs += [(1 << n, make_random_sentence(rng, 30)) for n in range(60)]
    ids, texts = zip(
        *rng.sample([*sorted_docs, (None, "no id")], len(sorted_docs) + 1), strict=True
    )
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, texts, ids),
        output_dir,
        get_tokenizer_path(BYTE_PAIR_MODEL),
        0,
        300,
        400,
    )
    (tmp_path / "tokens" / "0000000-00000-of-a-lost-task.zst").write_bytes(
        b"half a file"
    )

    expected = expected_rows(sorted_docs)
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == expected
    subset_df = read_token_files(spark, output_dir, doc_ids=[1 << 40, -1, 3])
    assert collect_sorted_rows(subset_df) == [
        row for row in expected if row[0] in (-1, 1 << 40)
    ]


def test_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(BYTE_PAIR_MODEL)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_round_trips_every_document(spark, data_root):
    data_dir = data_root / "sf0.001"
    input_rows = pq.read_table(data_dir / "documents.parquet").to_pylist()
    expected = expected_rows(sorted((row["doc_id"], row["text"]) for row in input_rows))
    assert collect_sorted_rows(token_file_digests(spark, str(data_dir))) == [
        row[:4] for row in expected
    ]
