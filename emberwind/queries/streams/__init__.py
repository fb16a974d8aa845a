"""Queries that run the streaming jobs over archived feeds.

Each query replays its feeds through the job in several micro-batches, with restarts between them,
and returns the resulting table. For live data, start the jobs in `emberwind.streaming` directly.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from emberwind.plans.fire_tracking import summarize_timeliness
from emberwind.sources.inputs import Inputs
from emberwind.storage.warehouse import Warehouse
from emberwind.streaming import air, fire, weather
from emberwind.streaming.landing import replay_feeds


def stream_weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily weather from streamed polls, keeping the latest delivery for each day."""
    return _replay_stream(
        spark, data_dir, weather.upsert_days, "weather_responses"
    ).read("weather_daily")


def stream_aqi_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the highest-AQI pollutant of each streamed poll exactly once."""
    return _replay_stream(spark, data_dir, air.append_polls, "aqi_responses").read(
        "live_aqi_polls"
    )


def stream_aqi_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-AQI pollutant per city and day across all streamed polls."""
    return _replay_stream(spark, data_dir, air.daily_max, "aqi_responses").read(
        "live_aqi_daily_max"
    )


def stream_aqi_window_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-AQI poll per city and six-hour window, including late-arriving polls."""
    return _replay_stream(spark, data_dir, air.window_peaks, "aqi_responses").read(
        "live_aqi_windows"
    )


def stream_aqi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per city and episode of poor air quality in the streamed polls."""
    return _replay_stream(spark, data_dir, air.alerts, "aqi_responses").read(
        "live_aqi_alerts"
    )


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the air quality and weather streams into each city's latest conditions."""
    feeds = ("aqi_responses", "weather_responses")
    return _replay_stream(spark, data_dir, weather.current_conditions, *feeds).read(
        "live_conditions"
    )


def stream_fire_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily fire totals from streamed pages. Each complete request overwrites its day."""
    return _replay_stream(spark, data_dir, fire.upsert_days, "fire_current_pages").read(
        "fire_daily"
    )


def stream_fire_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize on-time and late reports of streamed fires per city and day."""
    warehouse = _replay_stream(spark, data_dir, fire.track_fires, "fire_current_pages")
    return summarize_timeliness(warehouse.read("live_fires"))


def stream_new_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each fire that was reported on time once, even if its page arrives late."""
    return _replay_stream(
        spark, data_dir, fire.announce_fires, "fire_current_pages"
    ).read("live_new_fires")


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataStreamWriter],
    *feeds: str,
    target: str | None = None,
) -> Warehouse:
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    archives = {name: inputs.read(name) for name in feeds}
    replay_feeds(
        spark, archives, f"{warehouse.root}/landing", partial(job, warehouse=warehouse)
    )
    return warehouse
