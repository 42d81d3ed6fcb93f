"""Registry of named queries and their reference SQL definitions."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from coverline.plans import (
    audits,
    feeds,
    fits,
    links,
    loads,
    markets,
    players,
    streams,
    teams,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = files("coverline.plans") / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_STATEMENT_PATTERN = re.compile(r"^-- statement: (\w+)$", re.MULTILINE)


def named_queries() -> dict[str, Query]:
    """Return every public function of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            feeds,
            loads,
            links,
            markets,
            teams,
            players,
            audits,
            fits,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return DuckDB SQL over the input tables for each query that SQL can express exactly.

    The tests compare the Spark jobs with these. A file in ``sql/`` lists its dependencies in a
    ``-- uses:`` line, and those become common table expressions. A ``-- statement:`` line inlines
    another file's full statement, which can then reference the tables of the enclosing scope.
    """
    names = [
        name for name in named_queries() if (_SQL_FOLDER / f"{name}.sql").is_file()
    ]
    return {name: _build_statement(name) for name in names}


def _build_statement(name: str) -> str:
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in (
            " ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split()
        ):
            add_cte(dependency)
        body = _STATEMENT_PATTERN.sub(lambda match: _build_statement(match[1]), sql)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{body})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
