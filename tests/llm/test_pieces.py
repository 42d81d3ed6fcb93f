"""Tests that lattice encoding matches SentencePiece token ids and decoding restores the text."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from coverline.llm.piece_model import PieceModel
from coverline.llm.pieces import decode_pieces, encode_pieces
from coverline.llm.queries import PIECE_MODEL, piece_ids, get_tokenizer_path
from tests.llm.corpus import documents, make_random_sentence


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def make_edge_case_texts(tokenizer):
    rng = random.Random(1)
    pieces = [
        tokenizer.decode([n]) for n in rng.sample(range(259, len(tokenizer)), 3000)
    ]
    texts = ["".join(rng.choices([*pieces, *[" "] * 500], k=20)) for _ in range(150)]
    texts += ["".join(rng.choices("aab  =-\r\n", k=60)) for _ in range(60)]
    texts += [" " * n + "the" + "=" * n for n in range(70)]
    return [
        *texts,
        None,
        "",
        " ",
        "😀\x00 日本語 ꙮ <s> <0x0A>",
        "ab" * 20_000,
        make_random_sentence(rng, 60_000),
    ]


@pytest.mark.parametrize("bounds", [{}, {"broadcast_words": 30, "lattice_chars": 9}])
def test_token_ids_match_sentencepiece_and_round_trip(
    spark, model_path, library, bounds
):
    texts = [
        *make_edge_case_texts(library),
        "marked▁space",
        "twice over",
        "twice over",
        "same id",
        "no id",
    ]
    doc_ids = [*range(len(texts) - 4), -1, -1, -1, None]
    encoded_df = encode_pieces(documents(spark, texts, doc_ids), model_path, **bounds)
    rows = decode_pieces(encoded_df, model_path).collect()
    pairs = zip(doc_ids, (text or "" for text in texts), strict=True)
    expected = [(n, library.encode(text), text.replace("▁", " ")) for n, text in pairs]
    assert sorted(((r.doc_id, r.ids, r.text) for r in rows), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.text for row in rows if not row.round_trip] == ["marked space"]


def test_decodes_null_special_and_invalid_ids(spark, model_path, library):
    hello_ids = library.encode("hello world")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [-5, None, *hello_ids, 10**6],
        [3 + 0xFF],
        library.encode("a▁b"),
    ]
    input_rows = [(n, ids, "old") for n, ids in enumerate(id_lists)]
    encoded_df = spark.createDataFrame(input_rows, "n int, ids array<int>, text string")
    texts = [
        row.text for row in decode_pieces(encoded_df, model_path).orderBy("n").collect()
    ]
    assert texts == ["", "", "hello world", "hello world", "�", "a b"]


def test_pieces_include_their_merge_sequence(model_path):
    merges_by_piece = {
        piece: merges
        for piece, _, merges in PieceModel(Path(model_path).read_bytes()).pieces()
    }
    assert merges_by_piece["e"] == []
    assert merges_by_piece[" the"] == [(0, 0), (4, 2), (11, 0)]


def test_empty_input(spark, model_path):
    encoded_df = encode_pieces(documents(spark, []), model_path)
    assert decode_pieces(encoded_df, model_path).collect() == []


def test_query_encodes_every_document(spark, data_root, library):
    data_dir = data_root / "sf0.001"
    input_rows = pq.read_table(data_dir / "documents.parquet").to_pylist()
    actual = {
        row.doc_id: (row.ids, row.round_trip)
        for row in piece_ids(spark, str(data_dir)).collect()
    }
    assert actual == {
        row["doc_id"]: (library.encode(row["text"]), True) for row in input_rows
    }
