"""Date ranges that jobs derive from their run date."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lengths in days of the backfill window, the training lookback and the forecast horizon.
BACKFILL_DAYS = 1825
LOOKBACK_DAYS = 1460
HORIZON_DAYS = 365


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    @classmethod
    def ending(cls, last: date, days: int) -> DateRange:
        """Return the range of `days` days ending on `last`."""
        return cls(last - timedelta(days - 1), last)

    @classmethod
    def month_of(cls, day: date) -> DateRange:
        """Return the calendar month containing `day`."""
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def covers(self, column: Column | str = "date") -> Column:
        """Return a predicate that checks whether a date column is within the range."""
        return (F.col(column) if isinstance(column, str) else column).between(
            self.first, self.last
        )

    def days(self) -> Column:
        """Return all dates in the range as an array column."""
        return F.sequence(F.lit(self.first), F.lit(self.last))

    def chunks(self, days: int) -> list[DateRange]:
        """Split into consecutive ranges of `days` days; the last may be shorter."""
        starts = (
            self.first + timedelta(offset) for offset in range(0, len(self), days)
        )
        return [
            DateRange(start, min(start + timedelta(days - 1), self.last))
            for start in starts
        ]


def years_before(day: date, years: int) -> date:
    """Subtract `years` years from a date; 29 February becomes the 28th in non-leap years."""
    year = day.year - years
    return date(year, day.month, min(day.day, calendar.monthrange(year, day.month)[1]))


def backfill_window(run_date: date) -> DateRange:
    """Return the five-year window ending the day before the run date."""
    return DateRange.ending(run_date - timedelta(1), BACKFILL_DAYS)


def refresh_window(run_date: date) -> DateRange:
    """Return the two days that a poll covers: the run date and the day before."""
    return DateRange.ending(run_date, 2)


def mutable_period_start(run_date: date) -> date:
    """Return the start of the previous month. Tables store later days separately for updates."""
    return (run_date.replace(day=1) - timedelta(1)).replace(day=1)


def training_window(run_date: date) -> DateRange:
    """Return the date range used to train a seasonal forecast."""
    return DateRange(run_date - timedelta(LOOKBACK_DAYS), run_date)


def forecast_window(run_date: date) -> DateRange:
    """Return the date range of a forecast, starting the day after the run date."""
    return DateRange.ending(run_date + timedelta(HORIZON_DAYS), HORIZON_DAYS)


def quarter_to_date(run_date: date) -> DateRange:
    """Return the calendar quarter up to the run date, the holdout period for trained models."""
    first_month = (run_date.month - 1) // 3 * 3 + 1
    return DateRange(date(run_date.year, first_month, 1), run_date)


def dashboard_ranges(run_date: date) -> dict[str, DateRange]:
    """Return the dashboard date filters: the trailing day, week and year, and the last winter."""
    yesterday = run_date - timedelta(1)
    spring_start = date(run_date.year - (run_date.month < 3), 3, 1)
    return {
        "day": DateRange.ending(yesterday, 1),
        "week": DateRange.ending(yesterday, 7),
        "winter": DateRange(
            date(spring_start.year - 1, 12, 1), spring_start - timedelta(1)
        ),
        "year": DateRange(years_before(run_date, 1), yesterday),
    }
