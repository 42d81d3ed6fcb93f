"""JSON parsing for raw response bodies."""

import secrets
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                      'columnNameOfCorruptRecord', 'flawed')"""

# from_json ignores trailing content, so each body is wrapped in an array, followed by a sentinel.
# The key is random, so a body cannot close the array early or spoof the sentinel undetected.
_SENTINEL_KEY = f"seal_{secrets.token_hex(16)}"
_WRAPPED_BODY_SQL = (
    f"""concat('{{"{_SENTINEL_KEY}":[', body, ',{{"{_SENTINEL_KEY}":true}}]}}')"""
)


def parse_json_body(payloads: DataFrame, fields: str) -> DataFrame:
    """Parse ``body`` into a ``document`` struct of ``fields``, whose leaf types must be strings.

    ``document`` is null unless the body is exactly one well-formed JSON object, of any size. A
    value that does not match the schema is treated as missing and does not affect other values.
    """
    # The generator blocks predicate pushdown, so downstream filters cannot repeat the parsing.
    return payloads.withColumn(
        "document", F.explode(F.expr(_parse_document_sql(fields)))
    )


def parse_error_reason() -> Column:
    """Return the reason ``document`` is missing, or null if parsing succeeded."""
    return F.expr("""CASE WHEN body IS NULL OR body = '' THEN 'no_body'
                WHEN document IS NULL THEN 'bad_json' END""")


def deduplicate_responses(parsed: DataFrame) -> DataFrame:
    """Deduplicate by ``payload_id``. Call after parsing to keep raw bodies out of the shuffle."""
    return parsed.dropDuplicates(["payload_id"])


@cache
def _parse_document_sql(fields: str) -> str:
    """Build SQL for a single-element array containing the parsed document.

    A body that matches the schema is parsed once. Others fall back to per-element parsing.
    """
    schema = StructType.fromDDL(fields)
    element_type = f"struct<{fields}, {_SENTINEL_KEY} boolean>"
    struct_args = ", ".join(
        f"'{name}', typed.{_SENTINEL_KEY}[0].{name}" for name in schema.names
    )
    is_well_formed = f"""exists(array({_parse_wrapped_body_sql("string")}), plain -> plain.flawed IS NULL
        AND array_size(plain.{_SENTINEL_KEY}) = 2 AND plain.{_SENTINEL_KEY}[1] = '{{"{_SENTINEL_KEY}":true}}')"""
    return f"""transform(array({_parse_wrapped_body_sql(element_type)}), typed -> CASE
        WHEN typed.flawed IS NOT NULL
        THEN if(body RLIKE r'^\\s*[{{]' AND {is_well_formed}, {_parse_json_sql("body", schema)}, NULL)
        WHEN array_size(typed.{_SENTINEL_KEY}) = 2 AND typed.{_SENTINEL_KEY}[0] IS NOT NULL
         AND typed.{_SENTINEL_KEY}[1].{_SENTINEL_KEY}
        THEN named_struct({struct_args}) END)"""


def _parse_wrapped_body_sql(element_type: str) -> str:
    return f"from_json({_WRAPPED_BODY_SQL}, '{_SENTINEL_KEY} array<{element_type}>, flawed string', {_STRICT_JSON_OPTIONS})"


def _parse_json_sql(json_expr: str, dtype: DataType, depth: int = 0) -> str:
    """Build SQL that parses JSON down to its arrays, then parses each element separately.

    Otherwise, from_json would discard an entire array if one element did not match the schema.
    """
    outer_expr = f"from_json({json_expr}, '{_to_shallow_schema(dtype).simpleString()}', {_STRICT_JSON_OPTIONS})"
    if _to_shallow_schema(dtype) == dtype or isinstance(dtype, ArrayType):
        return _parse_nested_arrays_sql(outer_expr, dtype, depth)
    return f"transform(array({outer_expr}), v{depth} -> {_parse_nested_arrays_sql(f'v{depth}', dtype, depth)})[0]"


def _parse_nested_arrays_sql(expr: str, dtype: DataType, depth: int) -> str:
    if _to_shallow_schema(dtype) == dtype:
        return expr
    if isinstance(dtype, ArrayType):
        element_expr = _parse_json_sql(f"e{depth}", dtype.elementType, depth + 1)
        return f"transform({expr}, e{depth} -> {element_expr})"
    struct_args = (
        f"'{f.name}', {_parse_nested_arrays_sql(f'{expr}.{f.name}', f.dataType, depth)}"
        for f in dtype
    )
    return f"named_struct({', '.join(struct_args)})"


def _to_shallow_schema(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType(
            [StructField(f.name, _to_shallow_schema(f.dataType)) for f in dtype]
        )
    return ArrayType(StringType()) if isinstance(dtype, ArrayType) else dtype
