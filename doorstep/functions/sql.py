"""Helpers for building Spark SQL expressions from Python values."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

LiteralValue = str | int | float | bool | date | datetime | None


def literal(value: LiteralValue) -> str:
    """Format a value as a SQL literal. Floats become DOUBLE and datetimes TIMESTAMP_NTZ."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def array_of(values: Iterable[LiteralValue]) -> str:
    """Build an array of literals."""
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Iterable[LiteralValue]) -> str:
    """Build an IN predicate, which evaluates to null if the expression is null."""
    return f"({expression} IN ({', '.join(map(literal, values))}))"


def map_lookup(
    expression: str,
    values: Mapping[LiteralValue, LiteralValue],
    default: LiteralValue = None,
) -> str:
    """Build a CASE expression that looks up ``expression`` in a small mapping."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in values.items()
    )
    return f"CASE {expression} {cases} ELSE {literal(default)} END"


def unpivot(expressions: Mapping[str, str]) -> str:
    """Build a generator that emits one (name, value) row per named expression."""
    pairs = ", ".join(f"{literal(name)}, {sql}" for name, sql in expressions.items())
    return f"stack({len(expressions)}, {pairs})"


def pushdown_barrier(expression: str) -> str:
    """Wrap an expression in a single-row generator to block predicate pushdown.

    Catalyst inlines a projected expression into every filter that references it. It can't push
    those filters through a generator, so an expensive wrapped expression runs once per row.
    """
    return f"explode(array({expression}))"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``agg`` and ``groupBy``, each aliased to its keyword."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]
