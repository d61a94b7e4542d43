"""Backtest configuration: timeline and part eligibility criteria."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, datediff

from partcast.functions.literals import date_literal

Horizons = Sequence[int]

# Backtest defaults: horizons in days, timeline, part type, eligibility threshold and cohort size.
HORIZONS = (30, 60, 90)
HISTORY_START = date(2021, 6, 14)
CUTOFF = date(2023, 3, 16)
HOLDOUT_END = date(2023, 6, 14)
PART_TYPE = 10
MIN_MOVEMENTS = 50
COHORT_SIZE = 11

SEED = 42
WEEK = 7
ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range whose days are numbered from 1."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"day range starts on {self.first}, after its end on {self.last}"
            )

    @property
    def n_days(self) -> int:
        """The number of days in the range."""
        return (self.last - self.first).days + 1

    def contains(self, date_col: Column | str = "process_date") -> Column:
        """Return a range predicate on ``date_col`` that supports Parquet and JDBC pushdown."""
        date_col = col(date_col) if isinstance(date_col, str) else date_col
        return date_col.between(date_literal(self.first), date_literal(self.last))

    def day_number(self, date_col: Column | str = "process_date") -> Column:
        """Return the 1-based position of ``date_col`` in the range."""
        return datediff(date_col, date_literal(self.first)) + 1

    def date_of(self, day_number: Column) -> Column:
        """Return the date at a 1-based position in the range."""
        return date_add(date_literal(self.first), day_number - 1)

    def whole_months(self) -> DayRange:
        """Return the range trimmed to complete calendar months."""
        start = self.first if self.first.day == 1 else _next_month(self.first)
        return DayRange(start, (self.last + ONE_DAY).replace(day=1) - ONE_DAY)

    def month_starts(self) -> list[date]:
        """Return the first day of each calendar month that overlaps the range."""
        starts = [self.first.replace(day=1)]
        while (next_start := _next_month(starts[-1])) <= self.last:
            starts.append(next_start)
        return starts


@dataclass(frozen=True)
class Timeline:
    """History runs from ``start`` through ``cutoff``; the holdout follows through ``end``."""

    start: date = HISTORY_START
    cutoff: date = CUTOFF
    end: date = HOLDOUT_END
    horizons: Horizons = HORIZONS

    def __post_init__(self) -> None:
        if not self.start <= self.cutoff < self.end:
            raise ValueError(
                f"expected start <= cutoff < end, got {self.start}, {self.cutoff}, {self.end}"
            )
        horizons = list(self.horizons)
        if not horizons or horizons[0] < 1 or horizons != sorted(set(horizons)):
            raise ValueError(
                f"horizons must be positive and rising, got {self.horizons}"
            )

    @property
    def history(self) -> DayRange:
        """The training window available to forecasters."""
        return DayRange(self.start, self.cutoff)

    @property
    def holdout(self) -> DayRange:
        """The window used to evaluate forecasts."""
        return DayRange(self.cutoff + ONE_DAY, self.end)

    @property
    def span(self) -> DayRange:
        """The full date range, covering history and holdout."""
        return DayRange(self.start, self.end)


@dataclass(frozen=True)
class Eligibility:
    """Eligibility rule: at least ``min_movements`` valid rows of ``part_type``, over all dates."""

    part_type: int = PART_TYPE
    min_movements: int = MIN_MOVEMENTS

    def __post_init__(self) -> None:
        if self.min_movements < 1:
            raise ValueError(
                f"min_movements must be positive, got {self.min_movements}"
            )


TIMELINE = Timeline()
ELIGIBILITY = Eligibility()


def _next_month(day: date) -> date:
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)
