"""Duration and calendar expressions, all independent of the session time zone."""

from doorstep.functions.sql import literal
from doorstep.settings import DateRange


def _seconds_between(start: str, end: str) -> str:
    return f"double(CAST({end} - {start} AS DECIMAL(18, 6)))"


def minutes_between(start: str, end: str) -> str:
    """Return fractional minutes between two timestamps; negative if ``end`` precedes ``start``."""
    return f"({_seconds_between(start, end)} / 60)"


def hours_between(start: str, end: str) -> str:
    """Return fractional hours between two timestamps; negative if ``end`` precedes ``start``."""
    return f"({_seconds_between(start, end)} / 3600)"


def days_between(start: str, end: str) -> str:
    """Return fractional days between two timestamps; negative if ``end`` precedes ``start``."""
    return f"({_seconds_between(start, end)} / 86400)"


def month_label(date_expr: str) -> str:
    """Format a date or timestamp as ``yyyy-MM``."""
    return f"date_format(date({date_expr}), 'yyyy-MM')"


def is_weekend(date_expr: str) -> str:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return f"(weekday({date_expr}) >= 5)"


def each_day(start: str, end: str) -> str:
    """Return an array of the dates in an inclusive range; null if ``end`` precedes ``start``."""
    return f"IF({start} <= {end}, sequence({start}, {end}), NULL)"


def clip_date_range(start: str, end: str, bounds: DateRange) -> tuple[str, str]:
    """Return the start and end dates of a range, clipped to ``bounds``."""
    return (
        f"greatest({start}, {literal(bounds.first)})",
        f"least({end}, {literal(bounds.last)})",
    )
