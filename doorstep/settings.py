"""Warehouse build settings."""

from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from doorstep.functions.sql import literal


@dataclass(frozen=True)
class DateRange:
    """A date range, inclusive of both endpoints."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"The range {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first}/{self.last}"

    @classmethod
    def parse(cls, text: str) -> "DateRange":
        """Parse a range in the format ``2017-01-01/2018-08-31``."""
        first, last = text.split("/")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    def contains(self, time_expr: str) -> str:
        """Return a SQL predicate that checks whether a date or timestamp is within this range."""
        return f"(date({time_expr}) BETWEEN {literal(self.first)} AND {literal(self.last)})"


class Period(StrEnum):
    """Time partition granularity. Shorter periods make updates cheaper and files smaller."""

    DAY = "day"
    WEEK = "week"
    MONTH = "month"
    QUARTER = "quarter"

    def start(self, time_expr: str) -> str:
        """Return SQL that truncates a date or timestamp to the first day of its period."""
        return (
            f"date({time_expr})"
            if self is Period.DAY
            else f"trunc(date({time_expr}), '{self}')"
        )


@dataclass(frozen=True)
class Settings:
    """Date ranges and partition granularity for a warehouse.

    Attributes:
        calendar: The range of the date dimension. Dates outside it get no date key.
        clean_window: The date range with complete sales data, used for measures and baselines.
        period: The partition granularity of the attempt fact table.
    """

    calendar: DateRange = DateRange(date(2016, 1, 1), date(2018, 12, 31))
    clean_window: DateRange = DateRange(date(2017, 1, 1), date(2018, 8, 31))
    period: Period = Period.QUARTER


DEFAULT_SETTINGS = Settings()
