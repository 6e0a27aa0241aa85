"""Inclusive date ranges for filtering loads and reports."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.errors import PeriodError
from ledgerflow.functions.dates import date_literal, resolve_load_time

DateLike = date | str | None


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``. Unbounded ends use ``date.min`` and ``date.max``."""

    start: date = date.min
    end: date = date.max

    def __post_init__(self):
        if self.start > self.end:
            raise PeriodError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    @classmethod
    def requested(
        cls,
        date_from: DateLike = None,
        date_to: DateLike = None,
        lookback_days: int | str | None = 0,
        today: date | None = None,
    ) -> Self:
        """Build a period from either optional date bounds or a lookback window.

        A lookback of N covers the N days ending on ``today`` (default: the current UTC date); 0 disables it.
        Blank arguments are treated as unset, so values can be passed directly from a form or the command line.
        """
        bounds = {"start": _parse_date(date_from), "end": _parse_date(date_to)}
        lookback = str(lookback_days or "").strip() or "0"
        if not lookback.isdecimal():
            raise PeriodError(
                f"a lookback is a number of days from 0 up, not {lookback_days!r}"
            )
        if int(lookback) == 0:
            return cls(**{name: bound for name, bound in bounds.items() if bound})
        if any(bounds.values()):
            raise PeriodError("give either dates or a lookback, not both")
        return cls.last_days(int(lookback), today or resolve_load_time().date())

    @classmethod
    def last_days(cls, days: int, end: date) -> Self:
        """Return a period covering the given number of days up to and including ``end``."""
        return cls(end - timedelta(days=min(days, end.toordinal()) - 1), end)

    def whole_months(self) -> "Period":
        """Expand the period to full calendar months."""
        _, last_day = monthrange(self.end.year, self.end.month)
        return Period(self.start.replace(day=1), self.end.replace(day=last_day))

    def overlap(self, other: "Period") -> "Period | None":
        """Return the intersection of the two periods, or None if they are disjoint."""
        start = max(self.start, other.start)
        end = min(self.end, other.end)
        return Period(start, end) if start <= end else None

    def contains(self, column: str) -> Column:
        """Build a range predicate on a date column that Spark can push down to the scan."""
        predicate = F.lit(True)
        if self.start != date.min:
            predicate &= F.col(column) >= date_literal(self.start)
        if self.end != date.max:
            predicate &= F.col(column) <= date_literal(self.end)
        return predicate


ALL_TIME = Period()


def _parse_date(value: DateLike) -> date | None:
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    text = (value or "").strip()
    try:
        return datetime.strptime(text, "%Y-%m-%d").date() if text else None
    except ValueError:
        raise PeriodError(f"{value!r} is not a date of the form YYYY-MM-DD") from None
