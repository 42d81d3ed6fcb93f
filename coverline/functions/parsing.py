"""Parse feed strings into typed values. Unparseable input becomes null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverline.functions.columns import ColumnOrName, as_column

MATCHUP_SEPARATOR = " @ "

# Spark's built-in casts also accept values such as "NaN", "1d" or a bare year, which are invalid
# in these feeds. The digit limits keep a decimal within the range of a double.
_DECIMAL_PATTERN = r"\A[+-]?(\d{1,200}(\.\d*)?|\.\d+)([eE][+-]?\d\d?)?\z"
_ISO_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?Z?\z"
_TRIM_PATTERN = r"(?U)\A\s+|\s+\z"


def parse_id(text: ColumnOrName) -> Column:
    """Parse an ID as a 64-bit integer."""
    return as_column(text).try_cast("bigint")


def parse_sql(text: str, sql_type: str) -> str:
    """Build SQL that safely casts the SQL expression ``text`` to ``sql_type``.

    Doubles must be finite decimals with an optional ASCII sign: ``+150`` is valid, ``EVEN`` is not.
    """
    cast_expr = f"try_cast({text} AS {sql_type})"
    if sql_type != "double":
        return cast_expr
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}', {cast_expr}, NULL)"


def parse_wall_clock(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string as ``timestamp_ntz``, ignoring a trailing ``Z``."""
    text = as_column(text)
    return F.when(
        text.rlike(_ISO_TIME_PATTERN),
        F.rtrim(text, F.lit("Z")).try_cast("timestamp_ntz"),
    )


def exact_int(number: ColumnOrName) -> Column:
    """Cast a double to a 32-bit integer, or return null if the cast would be lossy."""
    number = as_column(number)
    int_value = number.try_cast("int")
    return F.when(int_value == number, int_value)


def split_matchup(matchup: ColumnOrName) -> tuple[Column, Column]:
    """Split ``Away @ Home`` into away and home team names, trimming Unicode whitespace."""
    parts = F.split(matchup, MATCHUP_SEPARATOR)
    away, home = (
        F.regexp_replace(F.get(parts, index), _TRIM_PATTERN, "") for index in (0, 1)
    )
    return away, home
