"""Build and compare team names, and convert feed headers and column names to camel case.

Camel-case conversion treats each sequence of letters as a word, so digits are word boundaries just
like underscores, hyphens and spaces: ``GAME_ID`` becomes ``gameId`` and ``FG3M`` becomes ``fg3M``.
"""

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverline.functions.columns import ColumnOrName

_SEPARATORS = "_- "
_WORD_START = r"(?<!\p{L})(?=\p{L})"


def team_display_name(slug: ColumnOrName, team_name: ColumnOrName) -> Column:
    """Concatenate the slug and team name with a space, or return null if either is null."""
    return F.concat(slug, F.lit(" "), team_name)


def extract_nickname(display_name: ColumnOrName) -> Column:
    """Strip the leading slug from a display name."""
    return F.regexp_replace(display_name, r"\A\S+\s+", "")


def to_lower_alphanumeric(text: ColumnOrName) -> Column:
    """Lowercase the text and remove non-alphanumeric characters."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]", "")


def letter_pairs(text: Column) -> Column:
    """Return the distinct hashes of the character bigrams. A typo affects only two bigrams."""
    positions = F.sequence(F.lit(1), F.greatest(F.length(text) - 1, F.lit(1)))
    return F.array_distinct(
        F.transform(positions, lambda pos: F.hash(F.substr(text, pos, F.lit(2))))
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the size of the intersection of two sets divided by the size of their union."""
    overlap = F.array_size(F.array_intersect(left, right))
    return F.try_divide(overlap, F.array_size(left) + F.array_size(right) - overlap)


def camel_case(text: ColumnOrName) -> Column:
    """Convert a string column to camel case, returning null if the result is empty."""
    one, two = F.lit(1), F.lit(2)
    words = F.transform(
        F.split(text, _WORD_START),
        lambda word: F.concat(F.upper(F.left(word, one)), F.lower(F.substr(word, two))),
    )
    name = F.nullif(F.translate(F.array_join(words, ""), _SEPARATORS, ""), F.lit(""))
    return F.concat(F.lower(F.left(name, one)), F.substr(name, two))


def camel_case_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to camel case, raising ``ValueError`` on empty or duplicate names."""
    names = [_camel_case_name(name) for name in df.columns]
    if "" in names or len(set(names)) < len(names):
        raise ValueError(f"Columns {df.columns} have no distinct camel-case names.")
    return df.toDF(*names)


def _camel_case_name(name: str) -> str:
    words = ("".join(chars).capitalize() for _, chars in groupby(name, str.isalpha))
    pascal_case = "".join(
        char for word in words for char in word if char not in _SEPARATORS
    )
    return pascal_case[:1].lower() + pascal_case[1:]
