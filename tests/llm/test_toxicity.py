"""Tests for the GRU toxicity classifier. The "toxic" words are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coverline.llm import gru
from coverline.llm.examples import SampleLimits, sample_labelled_documents
from coverline.llm.queries import toxicity_scores, load_training_labels
from coverline.llm.toxicity import (
    TrainingConfig,
    fit_toxicity,
    compute_loss_and_gradients,
    build_sliding_windows,
    score_toxicity,
    train,
)
from tests.llm.corpus import documents, make_random_sentence, with_conflicting_columns


def make_toxic_word(rng):
    return "grob" + "".join(rng.choices("aeioulnrst", k=3))


def example(rng, toxic):
    words = make_random_sentence(rng, rng.randint(20, 200)).split()
    for _ in range(3 * toxic):
        words.insert(rng.randrange(len(words)), make_toxic_word(rng))
    return " ".join(words), toxic


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    examples = [example(rng, int(n % 5 == 0)) for n in range(300)]
    return train(
        [*examples, ("", 1), ("", 0)], TrainingConfig(steps=120, windows_per_step=100)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in gru.init_weights(3, 4, rng).items()
    }
    weights["pooling"] = np.array([1.5, -0.5, 0.2])
    embeddings = rng.normal(size=(6, 3))
    windows, offsets = build_sliding_windows(
        rng.integers(6, size=14),
        np.array([0, 3, 14]),
        TrainingConfig(window=5, stride=3),
    )
    args = (weights, embeddings, windows, offsets, np.array([1, 0]))
    loss, weight_grads, embedding_grads = compute_loss_and_gradients(*args)
    for values, gradient in [
        (embeddings, embedding_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        perturbation = 1e-7 * rng.normal(size=values.shape)
        values += perturbation
        loss_delta = compute_loss_and_gradients(*args)[0] - loss
        values -= perturbation
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-13
        )
    assert gru.predict_logits(weights, embeddings, windows) == pytest.approx(
        gru.forward(*args[:3])[0]
    )


def test_windows_overlap_and_cover_every_word():
    offsets = np.array([0, 0, 2, 11])
    windows, window_offsets = build_sliding_windows(
        np.arange(11), offsets, TrainingConfig(window=4, stride=3)
    )
    assert windows.T.tolist() == [
        [0, 1, -1, -1],
        [2, 3, 4, 5],
        [5, 6, 7, 8],
        [7, 8, 9, 10],
    ]
    assert window_offsets.tolist() == [0, 0, 1, 4]


def test_character_features_generalise_to_unseen_spellings(model):
    rng = random.Random(2)
    texts, labels = zip(*(example(rng, n % 2) for n in range(200)), strict=True)
    assert np.mean((model.scores(pa.array(texts)) >= 0.5) == labels) >= 0.98


def test_scores_edge_case_rows_and_long_text_with_toxic_suffix(spark, model):
    long_text = make_random_sentence(random.Random(3), 20_000)
    texts = [
        None,
        "",
        "?! \n",
        long_text,
        long_text + " Grobale, GROBINE and grobust!",
        "grobet",
        "grobet",
    ]
    scored = score_toxicity(
        documents(spark, texts, [0, 1, None, 3, 4, 5, 5]), model
    ).collect()
    scores = {row.row.text: row.score for row in scored}
    assert [scores[text] for text in texts[:3]] == [0, 0, 0]
    assert scores[long_text] < 0.5 <= scores[texts[4]]
    assert len(scored) == 7 and {row.row.score for row in scored} == {"theirs"}
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(0, 1), (1, None), (9, 0)], True)]
)
def test_model_is_constant_without_both_classes(spark, labels, toxic):
    labels = with_conflicting_columns(
        spark.createDataFrame(labels, "doc_id long, label int")
    )
    fitted_model = fit_toxicity(documents(spark, ["some words", "more words"]), labels)
    assert (fitted_model.scores(pa.array(["anything"]))[0] >= 0.5) == toxic


def test_sampling_respects_limits_and_is_deterministic(spark):
    docs_df = documents(spark, [f"{n:010}" for n in range(200)])
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(200)] * 2, "doc_id long, label int"
    )
    count_limited_rows = sample_labelled_documents(
        docs_df, labels_df, SampleLimits(40, 10**6, share_of_ones=0.25)
    ).collect()
    byte_limited_df = sample_labelled_documents(
        docs_df.repartition(5), labels_df, SampleLimits(200, 400, 0.25)
    )
    assert sorted(label for _, label in count_limited_rows) == [0] * 30 + [1] * 10
    assert byte_limited_df.collect() == count_limited_rows


def test_held_out_accuracy(spark, large):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{large}/labels.parquet").to_pylist()
    }
    rows = toxicity_scores(spark, large).collect()
    held_out_ids = {
        row.doc_id for row in rows if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    }
    assert held_out_ids == {row.doc_id for row in rows if row.held_out}
    assert not held_out_ids & {
        row.doc_id for row in load_training_labels(spark, large, "toxic").collect()
    }
    toxic_ids = {doc_id for doc_id in held_out_ids if true_labels.get(doc_id)}
    flagged_ids = (
        {row.doc_id for row in rows if row.predicted} & held_out_ids & set(true_labels)
    )
    assert len(toxic_ids & flagged_ids) >= 0.85 * max(len(toxic_ids), len(flagged_ids))
