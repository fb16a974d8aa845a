"""Jobs that generate forecasts. Each table retains only the latest forecast."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from emberwind.plans import fire_forecast
from emberwind.plans.aqi_forecast import AqiModel
from emberwind.storage.catalog import create_or_alter_view
from emberwind.storage.scratch import scratch_scope
from emberwind.storage.warehouse import TableProvider, Warehouse

FIRE_VIEW = "fire_actual_and_forecast"


def forecast_fires(source: TableProvider, warehouse: Warehouse, run_date: date) -> None:
    """Forecast fires and publish with the actuals. Keep the old forecast if history is empty."""
    forecast_df = fire_forecast.forecast(source.read("fire_daily"), run_date)
    warehouse.table("fire_outlook").overwrite(forecast_df, keep_if_empty=True)
    publish_fire_view(warehouse, source, warehouse)


def publish_fire_view(
    warehouse: Warehouse, actuals: TableProvider, forecasts: TableProvider
) -> DataFrame:
    """Publish observed and forecast fire days as a single view in the warehouse database."""
    spark = warehouse.spark
    view_name = f"{warehouse.database}.{FIRE_VIEW}"
    query = fire_forecast.actual_and_forecast_sql(
        actuals.relation("fire_daily"), forecasts.relation("fire_outlook")
    )
    create_or_alter_view(spark, view_name, warehouse.root, query)
    return spark.table(view_name)


@scratch_scope()
def forecast_aqi(source: TableProvider, warehouse: Warehouse, run_date: date) -> None:
    """Forecast AQI and pollutant from the fire forecast. An empty result keeps the old forecast."""
    forecast_df = _fit_aqi_model(source, run_date).forecast(source.read("fire_outlook"))
    warehouse.table("aqi_outlook").overwrite(forecast_df, keep_if_empty=True)


@scratch_scope()
def forecast_aqi_simple(
    source: TableProvider, warehouse: Warehouse, run_date: date
) -> None:
    """Forecast AQI without guardrails. An empty result truncates the table."""
    forecast_df = _fit_aqi_model(source, run_date).simple_forecast(
        source.read("fire_outlook")
    )
    warehouse.table("aqi_outlook_simple").overwrite(forecast_df)


def _fit_aqi_model(source: TableProvider, run_date: date) -> AqiModel:
    return AqiModel.fit(
        source.read("aqi_daily"), source.read("weather_daily"), run_date
    )
