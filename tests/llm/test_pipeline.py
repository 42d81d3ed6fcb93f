"""Tests for the corpus pipeline stages. The toxic words and email address are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from coverline.llm.queries import PIECE_MODEL, get_tokenizer_path
from coverline.llm.running import stored
from tests.llm.corpus import documents, make_random_sentence


def write_input_tables(path, docs_df, labels):
    docs_df.write.parquet(f"{path}/documents.parquet")
    labels_df = docs_df.sparkSession.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    clean = [make_random_sentence(rng, 60) for _ in range(100)]
    toxic = [
        f"{make_random_sentence(rng, 30)} grobnik {make_random_sentence(rng, 30)} grobnak"
        for _ in range(30)
    ]
    edge_cases = [
        clean[0],
        clean[1] + " More.",
        "Write to kim@example.org",
        None,
        "",
        make_random_sentence(rng, 20_000),
    ]
    texts = [*clean, *toxic, *edge_cases, clean[2], "no id"]
    sources = [rng.choice(["a", "b", None]) for _ in texts]
    docs_df = documents(spark, texts, [*range(136), 2, None], source=sources)
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    data_dir = write_input_tables(
        tmp_path, docs_df, [(n, int(n >= 100)) for n in range(20, 125)]
    )

    outputs = []

    def capture_output(df):
        outputs.append(stored(df))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", capture_output)
    encoded = corpus_pipeline.run(spark, data_dir).collect()
    assert all(output.dtypes == docs_df.dtypes for output in outputs[:4])
    non_toxic, deduplicated, sanitised, mixed = (
        output.collect() for output in outputs[:4]
    )

    assert Counter(row.doc_id for row in non_toxic) == Counter(
        [*range(100), *range(130, 136), 2, None]
    )
    assert sorted(row.doc_id for row in deduplicated) == [
        *range(100),
        132,
        133,
        134,
        135,
    ]
    (redacted,) = set(sanitised) - set(deduplicated)
    assert (redacted.text, redacted.n_chars, len(sanitised)) == (
        "Write to <EMAIL>",
        16,
        104,
    )
    assert set(mixed) <= set(sanitised) and max(Counter(mixed).values()) == 2
    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    expected = sorted(
        (row.doc_id, tokenizer.encode(row.text or ""), True) for row in mixed
    )
    assert sorted((row.doc_id, row.ids, row.round_trip) for row in encoded) == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, tmp_path, name, stage):
    docs_df = documents(spark, [], source=[])
    assert (
        stage(spark, docs_df, write_input_tables(tmp_path, docs_df, [])).collect() == []
    )
