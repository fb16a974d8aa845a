"""Weather streaming jobs. Each takes streaming DataFrames and a warehouse and returns a writer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberwind.operators.rows import union_all
from emberwind.plans import weather_daily
from emberwind.plans.weather_daily import HEADLINE_MEASURES
from emberwind.schemas import WEATHER_DAILY, WEATHER_KEY, WEATHER_MEASURES
from emberwind.sources.aqi_polls import get_poll_peaks
from emberwind.sources.weather import (
    RESPONSE_ORDER_COLUMNS,
    extract_daily_weather,
    extract_fetch_day_weather,
)
from emberwind.storage.warehouse import Warehouse
from emberwind.streaming.sinks import create_upsert_writer
from emberwind.streaming.state import track_running_min_max


def upsert_days(responses: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the latest response for each polled day into `weather_daily`.

    The latest response is kept in state, so duplicates and late, older responses write nothing.
    """
    latest_cols = {"last": F.struct(*RESPONSE_ORDER_COLUMNS, *WEATHER_MEASURES)}
    latest_df = track_running_min_max(
        extract_daily_weather(responses, "recent"), WEATHER_KEY, greatest=latest_cols
    )
    updates_df = weather_daily.round_polled_measures(
        latest_df.select(*WEATHER_KEY, "last.*")
    )
    return create_upsert_writer(
        updates_df.select(*WEATHER_DAILY.names), warehouse.table("weather_daily")
    )


def current_conditions(
    aqi_responses: DataFrame, weather_responses: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert each city's latest air quality and weather into `live_conditions`.

    Both streams feed one stateful aggregation. State is one row per city, so no watermark is
    needed, and a city's row never expires, even if its feeds stop sending data.
    """
    aqi_df = get_poll_peaks(aqi_responses).filter("aqi >= 0")
    weather_df = extract_fetch_day_weather(weather_responses)
    observations_df = union_all(
        [
            aqi_df.select(
                "city",
                F.struct(*RESPONSE_ORDER_COLUMNS, "aqi", "parameter").alias("air"),
            ),
            weather_df.select(
                "city",
                F.struct(*RESPONSE_ORDER_COLUMNS, *HEADLINE_MEASURES).alias("weather"),
            ),
        ]
    )
    latest_cols = {name: F.col(name) for name in ("air", "weather")}
    conditions_df = track_running_min_max(
        observations_df, ["city"], greatest=latest_cols
    ).selectExpr(
        "city",
        "air.fetched_at AS aqi_fetched_at",
        "air.aqi",
        "air.parameter",
        "weather.fetched_at AS weather_fetched_at",
        *(f"weather.{name}" for name in HEADLINE_MEASURES),
    )
    return create_upsert_writer(conditions_df, warehouse.table("live_conditions"))
