"""Array expressions that scale to very long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda reads it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an array, with a leading zero.

    Appending to an array copies it, so the sums are computed in blocks instead of a single fold.
    """

    def cumsum(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK_SIZE)
        )
        return F.transform(starts, lambda start: F.slice(values, start, _BLOCK_SIZE))

    def cumsum_blocks(blocks: Column) -> Column:
        block_sums = F.transform(
            blocks, lambda b: F.aggregate(b, zero, lambda acc, x: acc + x)
        )
        return let(
            cumsum(block_sums, zero),
            lambda offsets: F.flatten(
                F.transform(
                    blocks, lambda b, i: F.slice(cumsum(b, offsets[i]), 2, _BLOCK_SIZE)
                )
            ),
        )

    zero = F.lit(0).cast("long")
    return F.array_prepend(let(let(numbers, split_into_blocks), cumsum_blocks), zero)
