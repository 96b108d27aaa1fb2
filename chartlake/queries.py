"""Registry of the built-in queries and their reference SQL.

A query is a public function taking ``(spark, data_dir)`` in a layer's ``queries`` module. If it
can be expressed in SQL, ``sql/<query>.sql`` in the same package holds the equivalent DuckDB
statement over the extract tables. That SQL is the query's specification: the tests assert that
both return the same result.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "raw",
    "bronze",
    "silver",
    "gold",
    "audit",
    "analytics",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    queries = {}
    for package in PACKAGES:
        module = import_module(f"chartlake.{package}.queries")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = member
    return queries


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if (
        not package
        or not (path := files(package) / "sql" / f"{query.__name__}.sql").is_file()
    ):
        return None
    body = path.read_text("utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_sql_dependencies(body).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def _resolve_sql_dependencies(sql: str) -> dict[str, str]:
    """Recursively load the ``chartlake/sql`` files in ``-- uses:`` lines, in dependency order."""
    dependencies = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in line.split(", "):
            dependency_sql = (files("chartlake") / "sql" / f"{name}.sql").read_text(
                "utf-8"
            )
            dependencies |= _resolve_sql_dependencies(dependency_sql) | {
                name: dependency_sql
            }
    return dependencies
