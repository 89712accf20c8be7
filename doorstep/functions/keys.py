"""Surrogate and date key expressions for the star schema.

Every key is derived from the natural key, so builds are deterministic, need no sequence generator
and don't have to carry keys through shuffles.
"""

from doorstep.settings import DateRange


def surrogate_key(*parts: str) -> str:
    """Return the MD5 hex digest of the parts joined by hyphens; null if any part is null."""
    concatenated = " || '-' || ".join(f"string({part})" for part in parts)
    return f"md5({concatenated})"


def weather_key(zone_id: str, date_expr: str) -> str:
    """Return the surrogate key for a zone's daily weather, given a date or timestamp."""
    return surrogate_key(zone_id, f"date({date_expr})")


def date_key(date_expr: str, calendar: DateRange) -> str:
    """Return the yyyyMMdd integer key; null outside ``calendar`` to keep referential integrity."""
    return f"IF({calendar.contains(date_expr)}, {to_date_key(date_expr)}, NULL)"


def to_date_key(date_expr: str) -> str:
    """Convert a date or timestamp to a yyyyMMdd integer key."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def from_date_key(key: str) -> str:
    """Convert a yyyyMMdd integer key to a date."""
    return f"make_date(int({key} DIV 10000), int({key} DIV 100 % 100), {key} % 100)"
