"""Upserts implemented as an aggregation.

Each incoming row has a ``seq``: an array of numbers that defines its event-time order. Merged
*state* stores the ``seq`` of each value, so a merge only needs max and min aggregates. Its result
therefore does not depend on arrival order, batch boundaries or duplicates, and a hot key is reduced
on the map side before anything is shuffled.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverline.functions.dates import epoch_micros
from coverline.operators.spec import TableSpec
from coverline.session import estimate_partitions

SEQ = "seq"
FIRST_SEQ = "first_seq"

# Sentinel seq for a row that always overwrites. ``settle`` replaces it with the stored seq.
_OVERRIDE_SEQ_SQL = f"array({2**63 - 1}L)"


class _MergeGroup(NamedTuple):
    """Columns taken from the same row for each key, chosen by the ``max`` or ``min`` of ``seq``."""

    columns: list[str]
    seq: str
    pick: str

    def winner(self) -> str:
        """Return the SQL aggregate that selects a row as a struct, ignoring null ``seq`` values."""
        struct_sql = f"struct({', '.join([self.seq, *self.columns])})"
        return f"{self.pick}(if({self.seq} IS NULL, NULL, {struct_sql}))"


def build_seq(timestamp_col: str, *tie_breakers: str) -> Column:
    """Build a ``seq`` from a timestamp column and integer tie-breakers."""
    return F.array(epoch_micros(timestamp_col), *tie_breakers)


def seq_column_name(column: str) -> str:
    """Return the name of the state column that holds the ``seq`` of a separately merged column."""
    return f"{column}_{SEQ}"


def state_ddl(spec: TableSpec) -> str:
    """Return the state schema as DDL: the table's columns, then their sequence columns."""
    return ", ".join(
        [spec.ddl, *(f"{group.seq} array<bigint>" for group in _get_merge_groups(spec))]
    )


def to_state(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert rows with a ``seq`` to the state schema.

    A pre-aggregated row may also have a ``first_seq``, which is then used to order the
    ``keep_first`` columns.
    """
    value_exprs = {name: name for name in spec.columns}
    value_exprs |= {
        c: f"nanvl({c}, NULL)" for c in spec.keep_present if spec.types[c] == "double"
    }
    order_cols = {"max": SEQ, "min": FIRST_SEQ if FIRST_SEQ in rows.columns else SEQ}
    seq_exprs = [
        (
            SEQ
            if seq == SEQ
            else f"if({value_exprs[columns[0]]} IS NULL, NULL, {order_cols[agg]}) AS {seq}"
        )
        for columns, seq, agg in _get_merge_groups(spec)
    ]
    cast_exprs = [
        f"CAST({expr} AS {spec.types[name]}) AS {name}"
        for name, expr in value_exprs.items()
    ]
    return rows.selectExpr(*cast_exprs, *seq_exprs)


def to_batch_state(rows: DataFrame, spec: TableSpec, batch_id: int) -> DataFrame:
    """Convert a batch to state. Later batches win ties; rows without a ``seq`` always overwrite."""
    seq_expr = (
        f"concat({SEQ}, array({batch_id}L))"
        if SEQ in rows.columns
        else _OVERRIDE_SEQ_SQL
    )
    return to_state(rows.withColumn(SEQ, F.expr(seq_expr)), spec)


def to_baseline_state(stored_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert rows of unknown age to state, with an empty ``seq`` that sorts before all others."""
    return to_state(
        stored_df.withColumn(SEQ, F.expr("CAST(array() AS array<bigint>)")), spec
    )


def empty_state(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Return an empty state DataFrame, which the optimiser prunes from the plan."""
    types = {
        **spec.types,
        **{group.seq: "array<bigint>" for group in _get_merge_groups(spec)},
    }
    null_exprs = (f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items())
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def fold(state: DataFrame, spec: TableSpec) -> DataFrame:
    """Reduce state to one row per key."""
    return _merge_by_key(state, spec, lambda group: f"{group.winner()}.{group.seq}")


def settle(state: DataFrame, spec: TableSpec) -> DataFrame:
    """Like ``fold``, but a row that came without a ``seq`` inherits that of the row it replaces."""

    def resolve_seq(group: _MergeGroup) -> str:
        stored_seq = (
            f"{group.pick}(if({group.seq} = {_OVERRIDE_SEQ_SQL}, NULL, {group.seq}))"
        )
        return f"coalesce({stored_seq}, if(count({group.seq}) > 0, array(), NULL))"

    return _merge_by_key(state, spec, resolve_seq)


def reduce_to_state(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the state produced by upserting rows with a ``seq`` into an empty table."""
    return fold(to_state(rows, spec), spec)


def summarise_changes(
    before: DataFrame, after: DataFrame, spec: TableSpec
) -> DataFrame:
    """Count a merge's inserted, changed and unchanged keys in one row. NaN is treated as null."""
    values_sql = ", ".join(
        f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
        for name, dtype in spec.types.items()
        if name not in spec.key
    )
    old_df = before.selectExpr(*spec.key, f"struct({values_sql}) AS old")
    new_df = after.selectExpr(*spec.key, f"struct({values_sql}) AS new")
    if num_partitions := estimate_partitions(old_df.union(new_df)):
        old_df, new_df = (
            df.repartition(num_partitions, *spec.key) for df in (old_df, new_df)
        )
    return new_df.join(old_df, list(spec.key), "left").selectExpr(
        f"'{spec.name}' AS table_name",
        "count(old) AS rows_before",
        "count_if(old IS NULL) AS inserted",
        "count_if(old != new) AS changed",
        "count_if(old = new) AS unchanged",
        "count(*) AS rows_after",
    )


def _merge_by_key(
    state: DataFrame, spec: TableSpec, build_seq_sql: Callable[[_MergeGroup], str]
) -> DataFrame:
    groups = _get_merge_groups(spec)
    value_exprs = {name: f"by_{g.seq}.{name}" for g in groups for name in g.columns}
    return (
        state.groupBy(*spec.key)
        .agg(
            *(F.expr(f"{g.winner()} AS by_{g.seq}") for g in groups),
            *(F.expr(f"{build_seq_sql(g)} AS {g.seq}") for g in groups),
        )
        .selectExpr(
            *(value_exprs.get(name, name) for name in spec.columns),
            *(g.seq for g in groups),
        )
    )


def _get_merge_groups(spec: TableSpec) -> list[_MergeGroup]:
    column_groups = [
        *(
            _MergeGroup([name], seq_column_name(name), "max")
            for name in spec.keep_present
        ),
        *(
            _MergeGroup([name], seq_column_name(name), "min")
            for name in spec.keep_first
        ),
    ]
    overwrite_groups = (
        [_MergeGroup(spec.overwritten, SEQ, "max")]
        if spec.overwritten or not column_groups
        else []
    )
    return overwrite_groups + column_groups
