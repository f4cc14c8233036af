"""Registry of runnable queries and their reference SQL definitions.

A query is a public function in a ``queries`` module that takes a session and a data directory. If
a query can be expressed in SQL, a file of the same name in the adjacent ``sql`` directory defines
it in the DuckDB dialect. The tests validate each query against its SQL definition.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

AREAS = (
    "etl",
    "quality",
    "segmentation",
    "coverage",
    "incentives",
    "lift",
    "products",
    "territories",
    "reporting",
    "streaming",
    "models",
)

Query = Callable[..., DataFrame]


def get_area_queries(area: str) -> dict[str, Query]:
    """Return an area's queries by name, in definition order."""
    module = import_module(f"rxfield.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries in the library by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


def has_sql(name: str) -> bool:
    """Return whether a query has a SQL definition."""
    return name in _read_sql_files()


def build_sql_definition(name: str) -> str:
    """Build a single SQL statement over the raw deliveries, inlining its dependencies as CTEs."""
    ctes = ",\n".join(f"{cte} AS (\n{_read_sql_files()[cte]})" for cte in _steps(name))
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str) -> list[str]:
    table_refs = re.findall(r"\b(?:FROM|JOIN) (\w+)", _read_sql_files()[name])
    dependencies = [
        step for table in table_refs if has_sql(table) for step in _steps(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))


@cache
def _read_sql_files() -> dict[str, str]:
    sql_dirs = [resources.files(f"rxfield.{area}") / "sql" for area in AREAS]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }
