"""A range of calendar days."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.rules import LOOKBACK_DAYS

_MIN_DATE = date(1900, 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``stop``."""

    start: date
    stop: date

    def __post_init__(self) -> None:
        if self.start > self.stop:
            raise ValueError(f"start {self.start} is after stop {self.stop}")

    @classmethod
    def lookback(cls, stop: date, days: int = LOOKBACK_DAYS) -> Period:
        """Create a period that starts ``days`` before ``stop`` and ends on ``stop``."""
        return cls(stop - timedelta(days), stop)

    @classmethod
    def within(cls, start: date | None = None, stop: date | None = None) -> Period:
        """Create a period between two dates, treating an omitted bound as open-ended."""
        return cls(start or _MIN_DATE, stop or date.max)

    def covers(self, day_column: str) -> Column:
        """Return a date range filter that supports partition pruning and predicate pushdown."""
        return F.col(day_column).between(self.start, self.stop)
