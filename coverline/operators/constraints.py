"""Database-style constraint checks, implemented as column expressions and filters.

Parquet does not enforce constraints, and one bad row should not fail a load. Rows are therefore
flagged with their violations, and the caller decides how to route valid and rejected rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverline.operators.spec import TableSpec

VIOLATIONS_TYPE = "array<struct<column_name: string, violation: string>>"


def is_valid(spec: TableSpec) -> Column:
    """Return a boolean column that is true when a row satisfies all table constraints."""
    return F.expr(
        f"({' OR '.join(predicate for predicate, _, _ in _build_constraint_rules(spec))}) IS NOT TRUE"
    )


def violations(spec: TableSpec) -> Column:
    """Return an array of each row's ``missing``, ``too_long`` and ``too_large`` violations."""
    violations_sql = ", ".join(
        f"if({predicate}, struct('{name}' AS column_name, '{violation_type}' AS violation), NULL)"
        for predicate, name, violation_type in _build_constraint_rules(spec)
    )
    return F.expr(f"array_compact(array({violations_sql}))")


def check_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the columns used by ``get_valid_rows`` and ``get_rejected_rows``.

    With those filters, the ``violations`` array is only computed for rejected rows.
    """
    return df.withColumns({"valid": is_valid(spec), "violations": violations(spec)})


def get_valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that satisfy all constraints."""
    return checked_df.filter("valid").drop("valid", "violations")


def get_rejected_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that violate a constraint, with their ``violations``."""
    return checked_df.filter("NOT valid").drop("valid")


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and order a table's columns by name, widening types as needed.

    Matching ignores case and underscores, so ``eventId`` and ``EVENTID`` both map to ``event_id``.
    """

    def normalise_name(name: str) -> str:
        return name.lower().replace("_", "")

    canonical_names = {normalise_name(name): name for name in spec.columns}
    names = [canonical_names.get(normalise_name(name), name) for name in df.columns]
    if unresolved := [name for name in spec.columns if names.count(name) != 1]:
        raise ValueError(
            f"{spec.name} needs exactly one source column for each of {unresolved}."
        )
    return df.toDF(*names).to(StructType.fromDDL(spec.ddl))


def validate_schema(schema: StructType, spec: TableSpec) -> None:
    """Raise unless a schema has exactly the declared columns and types, in any order."""
    actual = {field.name: field.dataType.simpleString() for field in schema}
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(spec.ddl)
    }
    mismatches = [
        f"{name} is {actual.get(name, 'absent')}, expected {expected.get(name, 'absent')}"
        for name in expected | actual
        if actual.get(name) != expected.get(name)
    ]
    if mismatches:
        raise ValueError(
            f"{spec.name} differs from its declared schema: {'; '.join(mismatches)}."
        )


def _build_constraint_rules(spec: TableSpec) -> list[tuple[str, str, str]]:
    """Return a (SQL violation predicate, column name, violation type) tuple per constraint."""
    return [
        *((f"{name} IS NULL", name, "missing") for name in spec.required),
        *(
            (f"length({name}) > {limit}", name, "too_long")
            for name, limit in spec.max_chars.items()
        ),
        *(
            (f"{name} >= {2**31}D OR {name} <= {-(2**31) - 1}D", name, "too_large")
            for name in spec.cut_to_int
        ),
    ]
