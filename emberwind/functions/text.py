"""String cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Unlike `trim`, this includes tabs and line breaks."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def or_if_empty(text: Column, fallback: Column) -> Column:
    """Return `text`, or `fallback` if `text` is null or empty."""
    return F.when(text != "", text).otherwise(fallback)


def whole_number_text(number: Column) -> Column:
    """Format a numeric code as an integer string, e.g. 3.0 becomes '3'."""
    return number.try_cast("bigint").cast("string")
