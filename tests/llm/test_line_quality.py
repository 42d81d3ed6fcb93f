"""Tests for line classification and document quality counts. All boilerplate is synthetic."""

import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coverline.llm.line_crf import LineCrf
from coverline.llm.line_quality import (
    RULE_MODEL,
    extract_line_features,
    fit_line_model,
    fit_to_lines,
    score_quality,
)
from coverline.llm.queries import document_quality
from tests.llm.corpus import documents, make_random_sentence, reference_split_words


def reference_counts(text):
    words = reference_split_words(text)
    lines = [line for line in (text or "").split("\n") if reference_split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = len(
        {
            n + offset
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def score_all_labellings(crf, scores):
    return {
        labels: scores @ labels
        + sum(crf.transitions[pair] for pair in pairwise(labels))
        for labels in product((0, 1), repeat=len(scores))
    }


@pytest.mark.parametrize("seed", range(8))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = LineCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(1 + seed, 3))
    scores = features @ crf.weights
    path_scores = score_all_labellings(crf, scores)
    decoded = crf.decode(features, np.array([0, 0, len(scores)]))
    assert tuple(decoded) == max(path_scores, key=path_scores.get)

    padded = np.append(scores, [5, -5])[:, None]
    content_probs, _ = crf.marginals(
        padded, np.arange(len(padded))[:, None] < len(scores)
    )
    expected = np.average(
        list(path_scores), axis=0, weights=np.exp(list(path_scores.values()))
    )
    assert content_probs[: len(scores), 0] == pytest.approx(expected)


def test_counts_match_reference(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "a ", "é😀 ", "\n", "\r\n", "#|", "\t", " ", "\x1c"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(300)]
    texts += [
        None,
        "",
        "\n\n",
        "x\n" * 100_000,
        make_random_sentence(rng, 200_000),
        "twice",
        "twice",
    ]
    ids = [*range(len(texts) - 2), None, None]
    actual = score_quality(documents(spark, texts, ids)).collect()
    expected = [
        (n, *reference_counts(text)) for n, text in zip(ids, texts, strict=True)
    ]
    assert Counter(tuple(row)[:7] for row in actual) == Counter(expected)
    assert not any(row.kept and row.base_failed for row in actual)


def test_classifies_lines_in_context_and_filters_by_content_ratio(spark):
    rng = random.Random(2)

    def make_nav_menu():
        return " | ".join(make_random_sentence(rng, 30).split())

    good = [
        make_random_sentence(rng, 40),
        "See",
        make_random_sentence(rng, 40),
        "",
        "All rights reserved.",
    ]
    bad = [make_random_sentence(rng, 20), make_nav_menu(), "See", make_nav_menu()]
    scored_df = score_quality(
        documents(spark, ["\n".join(good), "\n".join(bad)])
    ).orderBy("doc_id")
    actual = [
        (row.base_failed, row.kept, row.boilerplate_lines)
        for row in scored_df.collect()
    ]
    assert actual == [(False, True, [4]), (False, False, [1, 2, 3])]


def test_training_overrides_rule_based_model():
    rng = random.Random(3)

    def make_table():
        return "\n".join(
            " ".join(map(str, rng.sample(range(999), 4))) for _ in range(40)
        )

    model = fit_to_lines(
        [(make_table(), [1] * 40) for _ in range(5)] + [("BUY!! NOW!!", [0])] * 20
    )
    lines = extract_line_features(pa.array([make_table(), "WIN!! BIG!!"]))
    assert not RULE_MODEL.decode(lines.features, lines.offsets).any()
    assert model.decode(lines.features, lines.offsets).tolist() == [True] * 40 + [False]


def test_empty_input(spark):
    model = fit_line_model(
        documents(spark, []), spark.createDataFrame([], "doc_id long, label int")
    )
    assert score_quality(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, large):
    labels = pq.read_table(f"{large}/labels.parquet").to_pylist()
    true_labels = {
        r["doc_id"]: r["quality"]
        for r in labels
        if zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0
    }
    rows = document_quality(spark, large).filter("NOT base_failed").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.kept == label
                    for row in rows
                    if true_labels.get(row.doc_id) == label
                ]
            )
            > 0.97
        )
