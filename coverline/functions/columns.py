"""Small helpers shared by all column expressions."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since the feeds use both for missing values."""
    return F.nanvl(value, F.lit(None))


def finite(value: ColumnOrName) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def find_first_by_field(
    items: ColumnOrName, field: str, target: Column | str
) -> Column:
    """Return the first struct in an array whose ``field`` equals ``target``, or null."""
    items = as_column(items)
    return F.get(items, (F.array_position(items[field], target) - 1).cast("int"))


def count_leading_matches(
    values: Column, length: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count the leading elements that satisfy ``predicate``, using binary search.

    All matching elements must come before all non-matching ones.
    """

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            predicate(F.get(values, count + stride - 1)), count + stride
        ).otherwise(count)

    strides = [1 << bit for bit in reversed(range(length.bit_length()))]
    return F.aggregate(F.lit(strides), F.lit(0), advance) if strides else F.lit(0)
