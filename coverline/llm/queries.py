"""Queries that apply the corpus operators to whole tables. Each takes ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverline.llm.chats import format_chats
from coverline.llm.hamming_search import find_nearest_codes, compute_sign_codes
from coverline.llm.jaccard_join import JaccardJoin
from coverline.llm.line_quality import fit_line_model, score_quality
from coverline.llm.main_text import extract_main_text
from coverline.llm.mixing import assign_cyclic_weights, plan_mix
from coverline.llm.pieces import encode_pieces
from coverline.llm.sanitising import ENTITY_KINDS, sanitise
from coverline.llm.token_files import read_token_files, write_token_files
from coverline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from coverline.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.5
BYTE_PAIR_MODEL = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set excluded from all training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load one label column as ``doc_id, label``, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII and sensitive term spans, along with its sanitised text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sanitise(documents).select(
        "row.doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_KINDS
        ),
        F.sha2(format_spans(filter_spans(*ENTITY_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans("term")).cast("long").alias("n_terms"),
        F.col("text").alias("sanitised_text"),
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return tokenize_with_round_trip_check(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def tokenize_with_round_trip_check(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``documents`` and return ``doc_id, ids, round_trip, n_tokens``."""
    encoded = encode_pieces(documents, get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates using five-word shingles and a Jaccard threshold of 0.75."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping duplicates and prefixes of longer ones."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, train_toxicity_model(spark, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select("row.doc_id", "score").select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    return fit_toxicity(documents, load_training_labels(spark, data_dir, "toxic"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by sign-bit Hamming distance for each id divisible by 20."""
    codes = compute_sign_codes(read_table(spark, data_dir, "embeddings"))
    return find_nearest_codes(codes.filter(F.col("vec_id") % 20 == 0), codes)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, boilerplate lines and quality filter result."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_line_model(documents, load_training_labels(spark, data_dir, "quality"))
    return score_quality(documents, model)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's copy count for a mix 1.5 times the size of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def token_file_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files and read back a summary of each document."""
    output_dir = new_scratch_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_files(
        documents, output_dir, get_tokenizer_path(BYTE_PAIR_MODEL, tokenizer_dir)
    )
    return read_token_files(spark, output_dir, with_ids=False)
