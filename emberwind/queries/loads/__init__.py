"""Backfills, refreshes and repairs of the daily tables.

A query that updates a table first copies it from `data_dir`, unless it already exists in `target`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberwind.jobs import ingest, repairs
from emberwind.queries import DEFAULT_RUN_DATE
from emberwind.sources.inputs import Inputs
from emberwind.storage.warehouse import Warehouse

DEFAULT_RELOAD_MONTHS = (date(2025, 6, 1), date(2025, 7, 1), date(2025, 8, 1))


def aqi_history_backfill(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the AQI table from five years of monitor files, keeping each city-day's peak."""
    warehouse = Warehouse.at(spark, target)
    ingest.backfill_aqi(Inputs(spark, data_dir), warehouse, run_date)
    return warehouse.read("aqi_daily")


def weather_history_backfill(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the weather table from five years of archive responses."""
    warehouse = Warehouse.at(spark, target)
    ingest.backfill_weather(Inputs(spark, data_dir), warehouse, run_date)
    return warehouse.read("weather_daily")


def fire_history_backfill(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the fire table from five years of history pages, including days with no fires."""
    warehouse = Warehouse.at(spark, target)
    ingest.backfill_fires(Inputs(spark, data_dir), warehouse, run_date)
    return warehouse.read("fire_daily")


def aqi_daily_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append each poll's highest-AQI pollutant to the AQI table."""
    inputs, warehouse = _init_warehouse_with_table(spark, data_dir, target, "aqi_daily")
    ingest.refresh_aqi(inputs, warehouse)
    return warehouse.read("aqi_daily")


def weather_daily_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest record for each polled day into the weather table."""
    inputs, warehouse = _init_warehouse_with_table(
        spark, data_dir, target, "weather_daily"
    )
    ingest.refresh_weather(inputs, warehouse)
    return warehouse.read("weather_daily")


def fire_daily_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each polled day into the fire table from its latest complete request."""
    inputs, warehouse = _init_warehouse_with_table(
        spark, data_dir, target, "fire_daily"
    )
    ingest.refresh_fires(inputs, warehouse)
    return warehouse.read("fire_daily")


def aqi_backfill_resume(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Backfill AQI in 30-day chunks, stop after one job, resume, and return a per-chunk report."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    ingest.backfill_aqi_in_chunks(inputs, warehouse, run_date, max_jobs=1)
    ingest.backfill_aqi_in_chunks(inputs, warehouse, run_date)
    return ingest.build_chunk_report(warehouse, run_date)


def aqi_month_reload(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[date] = DEFAULT_RELOAD_MONTHS,
    target: str | None = None,
) -> DataFrame:
    """Reload the given months of the AQI table from the monitor files."""
    inputs, warehouse = _init_warehouse_with_table(spark, data_dir, target, "aqi_daily")
    ingest.reload_aqi_months(inputs, warehouse, months)
    return warehouse.read("aqi_daily")


def weather_gap_repair(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Fill the weather table's missing city-days from archive responses."""
    inputs, warehouse = _init_warehouse_with_table(
        spark, data_dir, target, "weather_daily"
    )
    ingest.repair_weather_gaps(inputs, warehouse, run_date)
    return warehouse.read("weather_daily")


def aqi_daily_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the AQI table to the highest-AQI row per city-day and quarantine invalid rows."""
    _, warehouse = _init_warehouse_with_table(spark, data_dir, target, "aqi_daily")
    return repairs.deduplicate_aqi(warehouse)


def _init_warehouse_with_table(
    spark: SparkSession, data_dir: str, target: str | None, table_name: str
) -> tuple[Inputs, Warehouse]:
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    ingest.import_legacy_tables(inputs, warehouse, table_name)
    return inputs, warehouse
