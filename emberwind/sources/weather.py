"""Parsing of weather responses. The `daily` object has one array per measure, parallel to `time`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from emberwind.functions.dates import parse_iso_date
from emberwind.functions.text import whole_number_text
from emberwind.schemas import DOUBLE, TEXT, WEATHER_DAILY, WEATHER_MEASURES, struct_of
from emberwind.sources.deliveries import accepted, inspect_deliveries

# API field name for each stored measure. Only the temperature names differ.
API_FIELD_NAMES = {name: name for name in WEATHER_MEASURES} | {
    "temp_max": "temperature_2m_max",
    "temp_mean": "temperature_2m_mean",
    "temp_min": "temperature_2m_min",
    "apparent_temp_max": "apparent_temperature_max",
    "apparent_temp_mean": "apparent_temperature_mean",
    "apparent_temp_min": "apparent_temperature_min",
}
_MEASURE_ARRAY_TYPES = dict.fromkeys(API_FIELD_NAMES.values(), ArrayType(DOUBLE))
BODY = struct_of(daily=struct_of(time=ArrayType(TEXT), **_MEASURE_ARRAY_TYPES))

# Ordering used to select the latest delivery when several cover the same day.
RESPONSE_ORDER_COLUMNS = ["fetched_at", "response_id"]


def validate_weather_responses(responses: DataFrame) -> DataFrame:
    """Add `payload` and a rejection `reason`, which is 'uneven' for mismatched array lengths."""
    num_days_sql = "array_size(payload.daily.time)"
    lengths_match_sql = " AND ".join(
        f"array_size(payload.daily.{name}) <=> {num_days_sql}"
        for name in _MEASURE_ARRAY_TYPES
    )
    mismatch_reason = F.when(
        F.expr(f"{num_days_sql} > 0 AND NOT ({lengths_match_sql})"), "uneven"
    )
    return inspect_deliveries(responses, BODY).withColumn(
        "reason", F.coalesce("reason", mismatch_reason)
    )


def extract_daily_weather(
    responses: DataFrame, feed: str | None = None, distinct: bool = False
) -> DataFrame:
    """Return one row per valid date in each valid response.

    `feed` selects 'archive' or 'recent'; the default is both. City and coordinates come from the
    request. If `distinct` is set, deduplicate responses first.
    """
    valid_df = accepted(
        validate_weather_responses(
            responses.filter(F.col("feed") == feed) if feed else responses
        )
    )
    valid_df = valid_df.dropDuplicates(["response_id"]) if distinct else valid_df
    measure_exprs = (
        f"payload.daily.{api_name} AS {name}"
        for name, api_name in API_FIELD_NAMES.items()
    )
    request_columns = ["response_id", "feed", "fetched_at"]
    exploded_days = F.inline(F.arrays_zip("time", *WEATHER_MEASURES))
    return (
        valid_df.selectExpr(
            "*",
            "lat AS latitude",
            "lon AS longitude",
            "payload.daily.time",
            *measure_exprs,
        )
        .select(*request_columns, "latitude", "longitude", "city", exploded_days)
        .withColumn("date", parse_iso_date(F.col("time")))
        .withColumn("weather_code", whole_number_text(F.col("weather_code")))
        .filter("date IS NOT NULL")
        .select(*request_columns, *WEATHER_DAILY.names)
    )


def extract_fetch_day_weather(responses: DataFrame) -> DataFrame:
    """Return the weather for the fetch date of each valid response in the 'recent' feed."""
    return extract_daily_weather(responses, "recent").filter(
        "date = CAST(fetched_at AS DATE)"
    )
