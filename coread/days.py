"""Date ranges for selecting the log partitions that a job reads."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def yesterday() -> date:
    """Return yesterday's date, the latest day with a complete log."""
    return date.today() - timedelta(days=1)


@dataclass(frozen=True)
class Days:
    """An inclusive date range from ``first`` to ``last``; empty if ``first`` is after ``last``."""

    first: date
    last: date

    @classmethod
    def ending(cls, last: date, n_days: int | str) -> Days:
        """Return the ``n_days`` days up to and including ``last``; empty unless ``n_days`` is a positive integer."""
        length = int(n_days) if re.fullmatch(r"\+?[0-9]+", str(n_days)) else 0
        return cls(last - timedelta(days=length - 1), last)

    @classmethod
    def spanning(cls, df: DataFrame, date_col: Column | str = "ds") -> Days:
        """Return the range from the earliest to the latest ``date_col`` value in ``df``."""
        first, last = df.agg(F.min(date_col), F.max(date_col)).first()
        return cls(first, last) if first else cls.ending(yesterday(), 0)

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def before(self, n_days: int) -> Days:
        """Return the ``n_days`` days immediately before this range."""
        return Days.ending(self.first - timedelta(days=1), n_days)

    def split(self, n_parts: int) -> list[Days]:
        """Split the range into ``n_parts`` consecutive ranges of nearly equal length."""
        starts = [
            self.first + timedelta(days=len(self) * part // n_parts)
            for part in range(n_parts + 1)
        ]
        return [
            Days(start, end - timedelta(days=1))
            for start, end in zip(starts, starts[1:])
        ]

    def covers(self, date_col: Column | str = "ds") -> Column:
        """Return a filter predicate for this range that supports partition pruning."""
        return (F.col(date_col) if isinstance(date_col, str) else date_col).between(
            self.first, self.last
        )
