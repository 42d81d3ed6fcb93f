"""Maintenance jobs: materialize initial tables, seed the slug lookup and copy tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.feeds.slugs import KNOWN_FIXES
from coverline.operators.constraints import (
    check_constraints,
    conform_to_schema,
    get_rejected_rows,
)
from coverline.operators.spec import TableSpec
from coverline.sources.schemas import SLUG_FIXES, STORED_TABLES
from coverline.sources.warehouse import Warehouse


def materialize_initial_tables(warehouse: Warehouse) -> None:
    """Write each table that exists only as initial data, making the warehouse self-contained."""
    for spec in STORED_TABLES:
        if warehouse.exists(spec) and not warehouse.has_written(spec):
            warehouse.upsert(spec, warehouse.read(spec).filter("false"))


def seed_slug_lookup(
    warehouse: Warehouse, fixes: Sequence[tuple[str, str, str]] = KNOWN_FIXES
) -> None:
    """Insert missing (league, sportsbook slug, league slug) rows into the lookup table.

    The rows are entered manually, so one invalid row fails the whole batch.
    """
    if not fixes:
        return
    fixes_df = warehouse.spark.tvf.explode(
        F.lit([list(fix) for fix in fixes])
    ).selectExpr(
        *(
            f"string(col[{index}]) AS {name}"
            for index, name in enumerate(SLUG_FIXES.columns)
        )
    )
    _require_valid(fixes_df, SLUG_FIXES)
    warehouse.upsert(SLUG_FIXES, fixes_df)


def copy_table(source: DataFrame, spec: TableSpec, target: Warehouse) -> None:
    """Upsert rows from any source into a table in the target warehouse.

    Columns are matched by name, ignoring case and order, since databases case-fold identifiers.
    """
    conformed_df = conform_to_schema(source, spec)
    _require_valid(conformed_df, spec)
    target.upsert(spec, conformed_df)


def _require_valid(df: DataFrame, spec: TableSpec) -> None:
    if invalid_row := get_rejected_rows(check_constraints(df, spec)).first():
        raise ValueError(
            f"Nothing was written to {spec.name}, which cannot hold {invalid_row}."
        )
