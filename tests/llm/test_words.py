"""Tests for the batch helpers on edge-case batches that Spark partitioning rarely produces."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from coverline.llm import ragged
from coverline.llm.byte_pairs import text_encoder
from coverline.llm.line_quality import RULE_MODEL, extract_line_features
from coverline.llm.piece_model import piece_model
from coverline.llm.queries import BYTE_PAIR_MODEL, PIECE_MODEL, get_tokenizer_path
from coverline.llm.shingles import build_shingle_sets
from coverline.llm.words import WordLookupTable, split_batches


@pytest.mark.parametrize("texts", [[""], ["", ""], [" \n", ""]])
def test_handles_batch_of_blank_texts(texts):
    lines = extract_line_features(pa.array(texts))
    assert RULE_MODEL.decode(lines.features, lines.offsets).tolist() == []
    assert all(counts.tolist() == [0] * len(texts) for counts in lines.counts.values())
    assert build_shingle_sets(pa.array(texts), 5)[1].tolist() == [0] * (len(texts) + 1)


def test_batch_of_empty_strings_produces_no_tokens():
    texts = pa.array(["skipped", "", ""])[1:]
    ids, offsets = text_encoder(
        Path(get_tokenizer_path(BYTE_PAIR_MODEL)).read_text()
    ).encode(texts)
    assert (ids.tolist(), offsets.tolist()) == ([], [0, 0, 0])
    model = piece_model(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())
    words, offsets = model.split(texts)
    assert (WordLookupTable(words).find(words).tolist(), offsets.tolist()) == (
        [],
        [0, 0, 0],
    )
    assert model.decode(
        ragged.to_list_array(np.zeros(0, np.int32), offsets)
    ).to_pylist() == ["", ""]


def test_word_lookup_requires_exact_match():
    vocabulary = ["a", "same ends, one middle, same ends"]
    lookup_keys = ["a", "a\x00", "same ends, two middle, same ends", vocabulary[1]]
    table = WordLookupTable(pa.array(vocabulary))
    assert table.find(pa.array(lookup_keys, pa.large_string())).tolist() == [1, 0, 0, 2]


def test_splits_batches_on_row_boundaries():
    batch = pa.record_batch({"text": ["a" * 9, "", "bb", "c", "dddd", ""]})
    actual = [
        chunk["text"].to_pylist() for chunk in split_batches([batch, batch[:0]], size=4)
    ]
    assert actual == [["a" * 9], ["", "bb", "c"], ["dddd"], [""]]
