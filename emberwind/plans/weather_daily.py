"""Build the daily weather table from archive downloads and polls of the last two days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwind.operators.picking import last_per_group
from emberwind.operators.running import as_of_join, versions
from emberwind.periods import BACKFILL_DAYS, backfill_window
from emberwind.schemas import CITY_DAY_KEY, WEATHER_DAILY, WEATHER_KEY
from emberwind.sources import aqi_polls, weather
from emberwind.sources.weather import RESPONSE_ORDER_COLUMNS, extract_daily_weather

ARCHIVE_REQUEST_DAYS = 365

# Polled temperatures, rain amounts, wind speed and UV are stored with two decimals.
POLLED_DECIMALS = 2
ROUNDED_MEASURES = """
    temp_max temp_mean temp_min apparent_temp_max apparent_temp_mean apparent_temp_min
    precipitation_sum rain_sum wind_speed_10m_max uv_index_max uv_index_clear_sky_max
""".split()
# Measures joined to live AQI polls, and measures tracked in the revision history.
HEADLINE_MEASURES = ["temp_max", "wind_speed_10m_max", "precipitation_sum"]
TRACKED_MEASURES = [
    "temp_max",
    "temp_mean",
    "temp_min",
    "precipitation_sum",
    "wind_speed_10m_max",
]


def get_latest_deliveries(
    days: DataFrame, keys: Sequence[str] = WEATHER_KEY
) -> DataFrame:
    """Return the latest record for each key, preserving any null values in it."""
    return last_per_group(days.drop("feed"), keys, RESPONSE_ORDER_COLUMNS)


def build_from_archive(
    responses: DataFrame, run_date: date, keys: Sequence[str] = WEATHER_KEY
) -> DataFrame:
    """Build one weather row per key from archive responses within the backfill window."""
    daily_df = extract_daily_weather(responses, "archive").filter(
        backfill_window(run_date).covers()
    )
    return get_latest_deliveries(daily_df, keys).select(*WEATHER_DAILY.names)


def round_polled_measures(days: DataFrame) -> DataFrame:
    """Round polled measures for storage using half-even (banker's) rounding."""
    return days.withColumns(
        {name: F.bround(name, POLLED_DECIMALS) for name in ROUNDED_MEASURES}
    )


def from_polls(responses: DataFrame) -> DataFrame:
    """Build the rows to upsert into the weather table from poll responses."""
    latest_df = get_latest_deliveries(extract_daily_weather(responses, "recent"))
    return round_polled_measures(latest_df).select(*WEATHER_DAILY.names)


def one_row_per_day(stored: DataFrame) -> DataFrame:
    """Deduplicate by city-day, keeping the row with the greatest latitude, then longitude."""
    return last_per_group(stored, CITY_DAY_KEY, ["latitude", "longitude"])


def find_missing_days(
    stored: DataFrame, responses: DataFrame, run_date: date
) -> DataFrame:
    """Return one archive row per city-day missing from the table, ignoring coordinates."""
    candidates_df = build_from_archive(responses, run_date, CITY_DAY_KEY)
    return candidates_df.join(stored, CITY_DAY_KEY, "left_anti").select(
        *WEATHER_DAILY.names
    )


def build_backfill_plan(
    cities: DataFrame, responses: DataFrame, run_date: date
) -> DataFrame:
    """List each city's yearly archive requests, newest first, with attempt count and status."""
    last_chunk = BACKFILL_DAYS // ARCHIVE_REQUEST_DAYS - 1
    chunk_end = F.date_sub(
        F.lit(backfill_window(run_date).last), F.col("chunk") * ARCHIVE_REQUEST_DAYS
    )
    chunk_start = F.date_sub("chunk_end", ARCHIVE_REQUEST_DAYS - 1)
    planned_df = (
        cities.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(last_chunk))))
        .withColumn("chunk_end", chunk_end)
        .select(
            "city",
            "chunk",
            chunk_start.alias("chunk_start"),
            "chunk_end",
            "latitude",
            "longitude",
        )
    )

    archive_df = responses.filter("feed = 'archive'").withColumnRenamed(
        "request_date", "chunk_end"
    )
    expected_dates = F.sequence(chunk_start, "chunk_end").cast("array<string>")
    is_complete = F.isnull("reason") & (
        F.array_size(F.array_except(expected_dates, "payload.daily.time")) == 0
    )
    attempts_df = (
        weather.validate_weather_responses(archive_df)
        .groupBy("city", "chunk_end")
        .agg(
            F.count_distinct("response_id").alias("attempts"),
            F.bool_or(is_complete).alias("done"),
        )
    )
    return (
        planned_df.join(attempts_df, ["city", "chunk_end"], "left")
        .fillna({"attempts": 0, "done": False})
        .select(*planned_df.columns, "attempts", "done")
    )


def build_revision_history(responses: DataFrame) -> DataFrame:
    """Return every version of each polled day with its validity interval, based on fetch time."""
    keys = ["city", "latitude", "longitude", "date"]
    daily_df = extract_daily_weather(responses, "recent").select(
        *keys, *RESPONSE_ORDER_COLUMNS, *TRACKED_MEASURES
    )
    deduplicated_df = last_per_group(daily_df, [*keys, "fetched_at"], ["response_id"])
    return versions(deduplicated_df, keys, "fetched_at", TRACKED_MEASURES)


def join_weather_as_of_polls(
    aqi_responses: DataFrame, weather_responses: DataFrame
) -> DataFrame:
    """Join each AQI poll to the latest weather for its city-day as of the poll's fetch time."""
    polls_df = (
        aqi_polls.get_poll_peaks(aqi_responses)
        .drop("parameter")
        .distinct()
        .withColumn("date", F.col("fetched_at").cast("date"))
    )
    recent_weather_df = weather.extract_daily_weather(
        weather_responses, "recent"
    ).filter("date >= CAST(fetched_at AS DATE)")
    weather_measures_df = recent_weather_df.selectExpr(
        *CITY_DAY_KEY,
        "response_id AS weather_response_id",
        "fetched_at AS weather_fetched_at",
        *HEADLINE_MEASURES,
    )
    order_cols = ["weather_fetched_at", "weather_response_id"]
    return as_of_join(
        polls_df, weather_measures_df, CITY_DAY_KEY, "fetched_at", order_cols
    ).drop("date")
