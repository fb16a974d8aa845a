"""Summaries, rankings and statistics for analysts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberwind.plans import events, fire_tracking, trends
from emberwind.plans.daily_tables import DailyTables
from emberwind.queries import DEFAULT_RUN_DATE
from emberwind.sources.inputs import Inputs


def city_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weather, air quality and fires per city, year and season."""
    return trends.summarize_seasons(DailyTables.read(Inputs(spark, data_dir)))


def aqi_category_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days in each of the six AQI categories and find the worst day per city and year."""
    return trends.count_days_by_category(Inputs(spark, data_dir).read("aqi_daily"))


def city_rolling_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute air quality and fire metrics per city over trailing 7-day and 30-day windows."""
    inputs = Inputs(spark, data_dir)
    return trends.compute_rolling_trends(
        inputs.read("aqi_daily"), inputs.read("fire_daily")
    )


def hazard_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's consecutive days of heat, wind, poor air quality and high fire counts."""
    return events.find_hazard_streaks(DailyTables.read(Inputs(spark, data_dir)))


def fire_aqi_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each city's fire activity with its AQI at lags of up to a week."""
    inputs = Inputs(spark, data_dir)
    return trends.compute_lag_correlation(
        inputs.read("fire_daily"), inputs.read("aqi_daily")
    )


def fire_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fire rate for every combination of heat, wind and rain, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return trends.fire_rate_by_weather(
        inputs.read("weather_daily"), inputs.read("fire_daily")
    )


def city_risk_ranking(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank all cities by fire impact in each year, with the year-over-year change."""
    return trends.rank_cities_by_risk(
        Inputs(spark, data_dir).read("fire_daily"), run_date
    )


def largest_fires_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's ten largest fires on record."""
    return trends.get_largest_fires(Inputs(spark, data_dir).read("fire_history_pages"))


def fire_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each polled fire's initial reporting delay and its growth rate between polls."""
    return fire_tracking.compute_fire_growth(
        Inputs(spark, data_dir).read("fire_current_pages")
    )


def approx_aqi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of AQI per agency and pollutant."""
    return trends.aqi_percentiles(Inputs(spark, data_dir).read("monitor_lines"))


def approx_distinct_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of historical fires per city, per year and overall."""
    return trends.distinct_fires(Inputs(spark, data_dir).read("fire_history_pages"))
