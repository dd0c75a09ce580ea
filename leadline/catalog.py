"""Registry of named queries, with reference SQL definitions for those that have exact results."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "sources",
    "funnel",
    "team",
    "coverage",
    "ads",
    "journeys",
    "models",
    "streaming",
)

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every area's ``queries`` module, keyed by name.

    Each function takes ``(spark, source)``.
    """
    modules = (import_module(f"leadline.{area}.queries") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    return [name for name in named_queries() if name in _load_sql_files()]


def definition(name: str) -> str:
    """Build a single DuckDB statement that computes a query's result from the source tables.

    Each file in an area's ``sql`` directory declares its dependencies in a ``-- uses:`` line.
    These are included as common table expressions.
    """
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = (
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    )
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for area in AREAS
        for file in (resources.files(f"leadline.{area}") / "sql").iterdir()
    }
