"""Inclusive date ranges and the calendar presets used by the dashboards."""

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from leadline.functions.sql import literal


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"period starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def spanning(cls, *days: date) -> Self:
        """Return the shortest period containing all the days, given in any order."""
        return cls(min(days), max(days))

    @classmethod
    def days_back(cls, as_of: date, start_offset: int, end_offset: int = 0) -> Self:
        """Return the period from ``start_offset`` to ``end_offset`` days before ``as_of``."""
        return cls(as_of - timedelta(start_offset), as_of - timedelta(end_offset))

    def whole_months(self) -> Self:
        """Return this period expanded to full calendar months."""
        _, month_length = calendar.monthrange(self.end.year, self.end.month)
        return type(self)(self.start.replace(day=1), self.end.replace(day=month_length))

    def days(self) -> list[date]:
        """Return every day in the period, in order."""
        return [
            self.start + timedelta(n) for n in range((self.end - self.start).days + 1)
        ]

    def mondays(self) -> list[date]:
        """Return every Monday in the period, in order."""
        return [day for day in self.days() if day.weekday() == calendar.MONDAY]

    def contains(self, column: str) -> str:
        """Return a SQL predicate on a date or timestamp column, uncast to allow pushdown."""
        end_exclusive = self.end + timedelta(1)
        return f"({column} >= {literal(self.start)} AND {column} < {literal(end_exclusive)})"


ALL_DAYS = Period(date.min, date(9998, 12, 31))


def in_periods(column: str, periods: Iterable[Period], or_null: bool = False) -> str:
    """Return a SQL predicate that a date or timestamp column falls in any of the periods."""
    conditions = [period.contains(column) for period in dict.fromkeys(periods)]
    return " OR ".join([*conditions, f"{column} IS NULL" if or_null else "false"])


def calendar_presets(as_of: date) -> dict[str, Period]:
    """Return the named periods for the funnel and team views. Weeks start on Sunday."""
    days_since_sunday = as_of.isoweekday() % 7
    end_of_last_month = as_of - timedelta(as_of.day)
    return {
        "today": Period(as_of, as_of),
        "yesterday": Period.days_back(as_of, 1, 1),
        "this_week": Period.days_back(as_of, days_since_sunday),
        "last_week": Period.days_back(
            as_of, days_since_sunday + 7, days_since_sunday + 1
        ),
        **{
            f"last_{days}": Period.days_back(as_of, days - 1)
            for days in (7, 14, 28, 90)
        },
        "this_month": Period(as_of.replace(day=1), as_of),
        "last_month": Period(end_of_last_month.replace(day=1), end_of_last_month),
        "this_year": Period(date(as_of.year, 1, 1), as_of),
    }
