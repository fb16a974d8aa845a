"""Queries for fire and AQI forecasts, their inputs and their accuracy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberwind.jobs import forecasts
from emberwind.periods import years_before
from emberwind.plans import aqi_forecast, outlooks
from emberwind.plans import fire_forecast as fire_plans
from emberwind.plans import pollutant_outlook as pollutant_plans
from emberwind.queries import DEFAULT_RUN_DATE
from emberwind.schemas import OUTLOOK_TABLES
from emberwind.sources.inputs import Inputs
from emberwind.storage.warehouse import Warehouse


def fire_forecast(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write a one-year forecast of daily fire counts, acres and labels per city."""
    warehouse = Warehouse.at(spark, target)
    forecasts.forecast_fires(Inputs(spark, data_dir), warehouse, run_date)
    return warehouse.read("fire_outlook")


def aqi_forecast_with_pollutant(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write a clamped AQI forecast and the dominant pollutant for each fire forecast day."""
    warehouse = Warehouse.at(spark, target)
    forecasts.forecast_aqi(Inputs(spark, data_dir), warehouse, run_date)
    return warehouse.read("aqi_outlook")


def aqi_forecast_simple(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write an AQI forecast for each fire forecast day, without defaults or clamping."""
    warehouse = Warehouse.at(spark, target)
    forecasts.forecast_aqi_simple(Inputs(spark, data_dir), warehouse, run_date)
    return warehouse.read("aqi_outlook_simple")


def fire_actual_and_forecast(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish observed and forecast fire days as a single view and return its rows."""
    inputs = Inputs(spark, data_dir)
    return forecasts.publish_fire_view(Warehouse.at(spark, target), inputs, inputs)


def seasonal_pollutant_forecast(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Forecast a year of daily AQI per city and pollutant using the fire forecast's method."""
    history_df = Inputs(spark, data_dir).read("aqi_daily")
    return aqi_forecast.seasonal_pollutant_forecast(history_df, run_date)


def pollutant_outlook(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Forecast daily AQI per city and pollutant from forecast fires and the last two weeks' weather."""
    input_dfs = map(
        Inputs(spark, data_dir).read, ("aqi_daily", "weather_daily", "fire_outlook")
    )
    return pollutant_plans.forecast(*input_dfs, run_date)


def fire_month_profile(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each city's fire activity by calendar month, as used by the forecast."""
    return fire_plans.month_profile(_read_fire_daily(spark, data_dir), run_date)


def fire_month_labels(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the typical incident, agency and source per city and calendar month."""
    return fire_plans.month_labels(_read_fire_daily(spark, data_dir), run_date)


def fire_day_profile(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each city's fire activity by day of year, as used by the forecast."""
    return fire_plans.day_profile(_read_fire_daily(spark, data_dir), run_date)


def fire_yoy_scale(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute each city's year-over-year scale factor from the last 90 days of fire activity."""
    return fire_plans.compute_yoy_scale(_read_fire_daily(spark, data_dir), run_date)


def aqi_weather_scaled(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Join AQI history to weather, imputing missing values and scaling to [0, 1]."""
    return aqi_forecast.build_scaled_history(
        *_read_aqi_and_weather(spark, data_dir), run_date
    )


def city_aqi_baseline(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the baseline AQI, weather factor and dominant pollutant for each city's forecast."""
    return aqi_forecast.AqiModel.fit(
        *_read_aqi_and_weather(spark, data_dir), run_date
    ).baselines


def fire_forecast_backtest(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Backtest the fire forecast as of one year earlier against a constant-mean baseline."""
    return fire_plans.backtest(
        _read_fire_daily(spark, data_dir), years_before(run_date, 1)
    )


def tune_fire_blend_weight(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Backtest candidate blend weights for the prior-year level on the past year's fires."""
    return fire_plans.evaluate_blend_weights(
        _read_fire_daily(spark, data_dir), years_before(run_date, 1)
    )


def aqi_outlook_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the accuracy of issued AQI forecasts by city and lead time in weeks."""
    inputs = Inputs(spark, data_dir)
    return outlooks.evaluate_aqi_accuracy(
        inputs.read("aqi_outlook"), inputs.read("aqi_daily")
    )


def fire_outlook_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each city-day's fire forecast changed between forecast runs."""
    return outlooks.compute_fire_revisions(Inputs(spark, data_dir).read("fire_outlook"))


def city_early_warnings(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return one row per city forecast to have high fire activity or poor air quality."""
    return outlooks.build_early_warnings(
        *map(Inputs(spark, data_dir).read, OUTLOOK_TABLES), run_date
    )


def _read_fire_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("fire_daily")


def _read_aqi_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.read("aqi_daily"), inputs.read("weather_daily")
