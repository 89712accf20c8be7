"""Discovery of the library's entry points and their reference SQL.

An entry point is a public function in a package's ``queries`` module. It takes a SparkSession and a
directory, and returns a DataFrame. If it can be expressed in SQL, its reference query is the file
of the same name in that package's ``sql`` directory. Reference queries are plain DuckDB SQL,
written for clarity rather than scale, and the tests validate the Spark jobs against them.
"""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

PACKAGES = (
    "reports",
    "staging",
    "zones",
    "demand",
    "marts",
    "dispatch",
    "ingestion",
    "streaming",
    "prediction",
    "quality",
    "plans",
)

_USES_PREFIX = "-- uses:"


def get_entry_points(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all entry points keyed by name, in package order."""
    modules = [import_module(f"doorstep.{package}.queries") for package in packages]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def find_sql_files(*extra_roots: Path) -> dict[str, Path]:
    """Map query names to SQL files in this library and any extra roots with the same layout."""
    roots = (Path(__file__).parent, *extra_roots)
    return {
        path.stem: path for root in roots for path in sorted(root.glob("*/sql/*.sql"))
    }


def build_sql_query(name: str, *extra_roots: Path) -> str:
    """Build a single SQL statement that computes ``name`` from the raw tables.

    A query can declare dependencies in a ``-- uses:`` line; these are included as CTEs.
    """
    sql_files, ctes = find_sql_files(*extra_roots), {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split():
                    add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
