"""Date and time expressions that are independent of the session time zone and parser policy."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberwind.functions.logic import first_match

SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}

_EPOCH = datetime(1970, 1, 1)
_DAY_MS = 86_400_000
_FIRST_MS = (date.min - _EPOCH.date()).days * _DAY_MS
_LAST_MS = ((date.max - _EPOCH.date()).days + 1) * _DAY_MS - 1

_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_COMPACT_DATE = r"^(?!0000)\d{8}(([01]\d|2[0-3])[0-5]\d[0-5]\d)?\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string as a date, returning null if invalid."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse the first eight characters as a yyyyMMdd date, returning null if invalid."""
    parts = text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    return F.concat_ws("-", *parts).try_cast("date")


def parse_date(text: Column) -> Column:
    """Parse yyyyMMdd, yyyyMMddHHmmss or yyyy-MM-dd as a date, returning null if invalid."""
    return F.when(text.rlike(_COMPACT_DATE), parse_compact_date(text)).otherwise(
        parse_iso_date(text)
    )


def epoch_ms_to_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date; null for 0 (unknown) or years outside 1-9999."""
    is_valid = (millis != 0) & millis.between(_FIRST_MS, _LAST_MS)
    return F.date_from_unix_date(
        F.floor(F.when(is_valid, millis) / _DAY_MS).cast("int")
    )


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return a wall-clock time as a TIMESTAMP_NTZ literal."""
    return F.lit(dt.isoformat(" ")).cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to whole seconds since the Unix epoch."""
    return (ts - timestamp_ntz_literal(_EPOCH)).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to microseconds since the Unix epoch."""
    return (
        (ts - timestamp_ntz_literal(_EPOCH)).cast("decimal(20, 6)") * 1_000_000
    ).cast("bigint")


def time_bucket(ts: Column, minutes: int) -> Column:
    """Return the index of the `minutes`-minute bucket containing a timestamp."""
    return F.floor(epoch_seconds(ts) / (minutes * 60))


def time_bucket_start(ts: Column, minutes: int) -> Column:
    """Return the start time of a timestamp's `time_bucket`."""
    return timestamp_ntz_literal(_EPOCH) + (time_bucket(ts, minutes) * minutes).cast(
        "interval minute"
    )


def year_month_key(day: Column | str) -> Column:
    """Return the year and month of a date as a yyyyMM integer."""
    return F.year(day) * 100 + F.month(day)


def date_parts(day: Column | str) -> dict[str, Column]:
    """Return the year, month and day columns for a date."""
    return {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}


def season(day: Column | str) -> Column:
    """Return the Northern Hemisphere meteorological season for a date."""
    month = F.month(day)
    return first_match(
        {name: month.isin(*months) for name, months in SEASON_MONTHS.items()}
    )


def is_in_revision_window(day: Column | str, fetched_at: Column) -> Column:
    """Check whether a poll may revise `day`, i.e. it is the fetch date or the day before."""
    return F.datediff(fetched_at.cast("date"), day).between(0, 1)
