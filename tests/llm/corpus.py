"""Builders for small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row score spans size copies chance count ids word place part code n_words".split()
)


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **columns
) -> DataFrame:
    """Build a documents DataFrame with conflicting columns added. ``ids`` defaults to 0, 1, ..."""
    arrays = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    arrays |= {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(arrays)).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))


def reference_split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, using a regex as the reference implementation."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))
        for _ in range(num_words)
    ]


def make_random_sentence(rng: random.Random, num_words: int) -> str:
    """Generate a sentence from stop words and a small synthetic vocabulary."""
    syllables = "ba re mi to lu ka ne so vi da".split()

    def make_word() -> str:
        if rng.random() < 0.35:
            return rng.choice("the of and to in is".split())
        return "".join(rng.choices(syllables, k=rng.randint(2, 3)))

    return " ".join(make_word() for _ in range(num_words)).capitalize() + "."
