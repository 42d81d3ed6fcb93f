"""Skew-aware windows and joins, for data in which one key holds a large share of the rows.

One cheap sampling pass finds the hot keys and their range boundaries. It only affects partitioning:
every row is processed, and results do not depend on the boundaries chosen.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from coverline.functions.columns import ColumnOrName, as_column, count_leading_matches
from coverline.session import get_shuffle_partitions

# Session config: keys with fewer rows than this are never worth splitting.
MIN_HOT_ROWS_CONF = "spark.coverline.minHotKeyRows"
_DEFAULT_MIN_HOT_ROWS = "50000"

# Capping the sample size also bounds everything this module collects or broadcasts.
_MAX_SAMPLES = 65_536
_SAMPLES_PER_PARTITION = 64
_SAMPLES_PER_SLICE = 8
_SLICE_COLUMN = "_slice"

OutputColumns = Mapping[str, ColumnOrName]


@dataclass(frozen=True)
class HotKeys:
    """A row's hot-key flag and ordered slice number, and whether duplicates fill whole slices."""

    is_hot: Column
    slice_no: Column
    many_copies: bool


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> HotKeys | None:
    """Find the keys that would fill a quarter of a shuffle partition or more, if there are any.

    Rows are randomly assigned to a fixed number of buckets, and one row is sampled from each. A key
    with many samples is hot, and every nth of its sorted samples becomes a slice boundary.
    """
    spark = rows.sparkSession
    num_buckets = min(
        _SAMPLES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SAMPLES
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    fields = {"key_hash": key_hash} | {name: name for name in order}
    sample_sql = ", ".join(
        f"min_by({expr}, draw) AS {name}" for name, expr in fields.items()
    )
    samples_df = (
        rows.withColumn("draw", F.rand(0))
        .groupBy(F.expr(f"floor(draw * {num_buckets})"))
        .agg(F.expr(f"struct({sample_sql}) AS place"), F.expr("count(*) AS pile_rows"))
    )
    sorted_df = samples_df.orderBy("place").limit(num_buckets)
    samples = sorted_df.selectExpr(
        "place.key_hash", "to_json(place)", "pile_rows"
    ).collect()

    min_rows = int(spark.conf.get(MIN_HOT_ROWS_CONF, _DEFAULT_MIN_HOT_ROWS))
    hot_hashes, bounds = [], []
    for key, key_samples in groupby(samples, itemgetter(0)):
        _, sort_keys, bucket_sizes = zip(*key_samples, strict=True)
        if len(sort_keys) >= 2 * _SAMPLES_PER_SLICE and sum(bucket_sizes) >= min_rows:
            hot_hashes.append(key)
            bounds += sort_keys[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    if not bounds:
        return None

    is_hot = F.expr(key_hash).isin(hot_hashes)
    bound_type = samples_df.schema["place"].dataType
    sorted_bounds = F.from_json(F.lit(f"[{','.join(bounds)}]"), ArrayType(bound_type))
    sort_key = F.expr(
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in fields.items())})"
    )
    slice_no = F.when(
        is_hot,
        count_leading_matches(
            sorted_bounds, len(bounds), lambda bound: bound <= sort_key
        ),
    )
    return HotKeys(is_hot, slice_no, many_copies=len(set(bounds)) < len(bounds))


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join between two growing tables, so that neither is broadcast.

    Spark estimates table size from compressed files, and a few megabytes on disk can become hundreds
    in a hash table that the driver builds and every task holds. A sort-merge join spills instead.
    """
    return rows.hint("merge")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], spread_by: str
) -> DataFrame:
    """Inner join that salts hot keys by ``spread_by`` to distribute them across all partitions.

    Only the lookup rows of hot keys are replicated.
    """
    hot_keys = find_hot_keys(rows, keys, order=[])
    if hot_keys is None:
        return rows.join(lookup, keys)
    num_salts = F.when(
        hot_keys.is_hot, 4 * get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")


class SkewAwareWindow:
    """Computes lag, lead and running sums per key, without sending a hot key to a single task.

    A hot key is range-partitioned into slices. The window runs within each slice, and again over
    one summary row per slice to carry values across slice boundaries. Without hot keys it is a
    plain window. Keys must not be null.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        """Sample slice boundaries from ``rows``: the window's input, or a cheaper proxy for it."""
        self._keys, self._order = list(keys), list(order)
        self._hot = find_hot_keys(rows, keys, order)

    def thin_copies(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows if duplicates could overload a slice, as no boundary separates them."""
        return rows.distinct() if self._hot and self._hot.many_copies else rows

    def annotate(
        self,
        rows: DataFrame,
        *,
        previous: OutputColumns | None = None,
        following: OutputColumns | None = None,
        earlier_sum: OutputColumns | None = None,
        within: Sequence[str] = (),
        then_by: Sequence[str] = (),
    ) -> DataFrame:
        """Add window columns, each given as ``{new name: value}``.

        ``previous`` is the last non-null value among earlier rows, ``following`` the first among
        later rows, and ``earlier_sum`` the sum over earlier rows, which is 0 for the first.
        ``within`` adds partition keys, and ``then_by`` adds tie-breakers to the sort order.
        """
        keys = [*self._keys, *within]
        order = [*self._order, *then_by]
        previous, following, sums = previous or {}, following or {}, earlier_sum or {}
        inputs = {
            name: as_column(c) for name, c in {**previous, **following, **sums}.items()
        }

        def build_window_exprs(window: WindowSpec) -> dict[str, Column]:
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            return {
                **{
                    name: F.last(name, ignorenulls=True).over(preceding)
                    for name in previous
                },
                **{
                    name: F.expr(f"lead({name}) IGNORE NULLS").over(window)
                    for name in following
                },
                **{
                    name: F.coalesce(F.sum(name).over(preceding), F.lit(0))
                    for name in sums
                },
            }

        rows = rows.withColumns(inputs)
        if self._hot is None:
            return rows.withColumns(
                build_window_exprs(Window.partitionBy(*keys).orderBy(*order))
            )

        sliced_df = rows.withColumn(_SLICE_COLUMN, self._hot.slice_no)
        slice_key = [*keys, _SLICE_COLUMN]
        sort_key = f"struct({', '.join(order)})"
        boundary_aggs = [
            *((c, "max_by") for c in previous),
            *((c, "min_by") for c in following),
        ]
        carry_df = (
            sliced_df.filter(self._hot.is_hot)
            .groupBy(*slice_key)
            .agg(
                *(
                    F.expr(f"{agg}({c}, if({c} IS NULL, NULL, {sort_key})) AS {c}")
                    for c, agg in boundary_aggs
                ),
                *(F.expr(f"sum({c}) AS {c}") for c in sums),
            )
            .withColumns(
                build_window_exprs(Window.partitionBy(*keys).orderBy(_SLICE_COLUMN))
            )
            .select(*slice_key, F.struct(*inputs).alias("_carried"))
        )
        merged_exprs = {
            c: F.expr(f"coalesce({c}, _carried.{c})") for c, _ in boundary_aggs
        }
        merged_exprs |= {c: F.expr(f"{c} + coalesce(_carried.{c}, 0)") for c in sums}
        return (
            sliced_df.withColumns(
                build_window_exprs(Window.partitionBy(*slice_key).orderBy(*order))
            )
            .join(carry_df if within else F.broadcast(carry_df), slice_key, "left")
            .withColumns(merged_exprs)
            .selectExpr(*rows.columns)
        )
