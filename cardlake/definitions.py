"""Discovery of named queries and the reference SQL that defines their expected results.

The SQL targets DuckDB over the six input tables and is written for clarity, not scale. Each
statement is stored in the `sql` directory next to its query. A first line such as
`-- uses: typed_lake` declares the shared statements it depends on.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "operators",
    "sources",
    "rates",
    "quality",
    "lake",
    "reports",
    "models",
    "streaming",
    "plans",
)
_USES_PATTERN = re.compile(r"-- uses: (.+)")


def discover_queries() -> dict[str, Query]:
    """Return all public functions in the `queries` modules, keyed by name."""
    modules = (import_module(f"cardlake.{package}.queries") for package in _PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def load_sql_statements() -> dict[str, str]:
    """Return the raw contents of every SQL file, keyed by name."""
    sql_dirs = (resources.files(f"cardlake.{package}") / "sql" for package in _PACKAGES)
    files = (
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def build_sql_definition(name: str) -> str:
    """Build self-contained SQL for a named query or shared statement, with dependencies as CTEs."""
    statements = load_sql_statements()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if uses_match := _USES_PATTERN.match(statements[cte_name]):
            for dependency in uses_match[1].split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, statements[cte_name])

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
