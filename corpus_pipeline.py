"""Pipeline that turns raw documents into token IDs for a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. Every stage except the last preserves the document columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverline.llm import queries
from coverline.llm.jaccard_join import deduplicate_by_similarity
from coverline.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from coverline.llm.running import stored
from coverline.llm.sanitising import sanitise
from coverline.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir`` labels. Keep texts with no words."""
    scored = score_toxicity(docs, queries.train_toxicity_model(spark, sf_dir))
    return scored.filter(F.col("score") < queries.TOXICITY_THRESHOLD).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Texts with no words are all kept."""
    return deduplicate_by_similarity(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and terms that reveal it. All rows are kept; those without PII are unchanged."""
    redacted_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.size("spans") > 0, redacted_row).otherwise(F.col("row"))
    return sanitise(docs).select(output_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each row zero, one or two times."""
    return apply_mix(
        docs, plan_mix(docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token IDs (none for null text) and a round-trip flag."""
    return queries.tokenize_with_round_trip_check(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
