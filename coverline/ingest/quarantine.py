"""Quarantine invalid input so that it neither fails a run nor is silently dropped.

Each source has its own quarantine and rejects tables, keyed like the source, so reruns are
idempotent and the sportsbook and league jobs never write to the same table.
"""

from pyspark.sql import DataFrame

from coverline.operators.constraints import VIOLATIONS_TYPE, get_rejected_rows
from coverline.operators.spec import TableSpec
from coverline.sources.warehouse import Warehouse


def get_quarantine_spec(source: TableSpec) -> TableSpec:
    """Return the table spec for a source's invalid responses and their raw bodies."""
    types = {
        "payload_id": "bigint",
        "feed": "string",
        "fetched_at": "timestamp_ntz",
        "reason": "string",
        "body": "string",
    }
    return TableSpec(f"{source.name}_quarantine", types, key=("payload_id",))


def get_rejects_spec(source: TableSpec) -> TableSpec:
    """Return the table spec for a source's rows that violate a constraint.

    ``record`` stores the rejected row as JSON.
    """
    types = {
        "source_id": "bigint",
        "row_pos": "int",
        "feed": "string",
        "violations": VIOLATIONS_TYPE,
        "record": "string",
    }
    return TableSpec(f"{source.name}_rejects", types, key=("source_id", "row_pos"))


def set_aside(parsed: DataFrame, source: TableSpec, warehouse: Warehouse) -> None:
    """Upsert parsed responses with a failure ``reason`` into the source's quarantine table."""
    warehouse.upsert(get_quarantine_spec(source), parsed.filter("reason IS NOT NULL"))


def to_reject_rows(
    validated: DataFrame,
    *,
    feed: str,
    row_pos: str,
    record: str,
    source_id: str = "payload_id",
) -> DataFrame:
    """Project rejected rows to the rejects table schema. Keyword arguments are SQL expressions."""
    return get_rejected_rows(validated).selectExpr(
        f"{source_id} AS source_id",
        f"{row_pos} AS row_pos",
        f"{feed} AS feed",
        "violations",
        f"to_json({record}) AS record",
    )


def record_struct_sql(spec: TableSpec) -> str:
    """Build a SQL struct of a table's columns, for use as the ``record`` of a rejected row."""
    return f"struct({', '.join(spec.columns)})"
