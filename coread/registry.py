"""Registry of named queries and the reference SQL that defines the expected result for most of them.

A named query is a public function ``(spark, data_dir, ...)`` in the ``queries`` module of a package.
Its reference SQL, in DuckDB's dialect, is stored in the same directory as ``<query name>.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "decoding",
    "quality",
    "similarity",
    "recommend",
    "incremental",
    "streaming",
    "graph",
    "approximate",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    modules = [import_module(f"coread.{package}.queries") for package in PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the full reference SQL over the raw table views, or None if the query has no fixed expected result."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs, such as ``reads``, ``catalog`` and ``links``, to a SELECT statement."""
    shared_ctes = (resources.files("coread.sources") / "terms.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{select_sql}\n)"
