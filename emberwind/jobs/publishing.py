"""Jobs that publish the marts and fire view to the catalog for access by name instead of path."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwind.jobs import ingest, marts
from emberwind.jobs.forecasts import FIRE_VIEW, publish_fire_view
from emberwind.operators.rows import union_with_tag
from emberwind.periods import DateRange
from emberwind.session import run_concurrently
from emberwind.sources.inputs import Inputs
from emberwind.storage.warehouse import LAYOUTS, Warehouse

PUBLISHED_TABLES = (
    "historical_analytics",
    "realtime_analytics",
    "forecast_analytics",
    FIRE_VIEW,
)


def publish_marts(warehouse: Warehouse, run_date: date) -> None:
    """Build the three marts and the fire view from the warehouse's own tables."""
    marts.build_marts(warehouse, warehouse, run_date)
    publish_fire_view(warehouse, warehouse, warehouse)


def publish_polled_fires(inputs: Inputs, warehouse: Warehouse, run_date: date) -> None:
    """Upsert polled fires and update the two downstream marts. The view needs no refresh."""
    ingest.refresh_fires(inputs, warehouse, log_changes=True)
    with warehouse.release() as release:
        run_concurrently(
            warehouse.spark,
            partial(marts.update_history_mart, release, fire_daily=1),
            partial(marts.build_realtime_mart, warehouse, release, run_date),
        )


def register_tables(warehouse: Warehouse) -> list[str]:
    """Register all existing tables and the fire view in the catalog, and return their names."""
    existing_tables = [name for name in LAYOUTS if warehouse.table(name).exists()]
    registered_names = [warehouse.relation(name) for name in existing_tables]
    if {"fire_daily", "fire_outlook"} <= set(existing_tables):
        publish_fire_view(warehouse, warehouse, warehouse)
        registered_names.append(f"{warehouse.database}.{FIRE_VIEW}")
    return registered_names


def read_date_ranges(
    spark: SparkSession, table_name: str, ranges: Mapping[str, DateRange]
) -> DataFrame:
    """Read each date range from a table and union the results with a leading `range_name`."""
    range_dfs = {
        label: spark.table(table_name).filter(date_range.covers())
        for label, date_range in ranges.items()
    }
    return union_with_tag(range_dfs, "range_name")


def summarize_published_tables(spark: SparkSession, database: str) -> DataFrame:
    """Summarize each table in `PUBLISHED_TABLES` per city, as seen by the given session."""
    columns = "city", "date", F.col("incident_count").cast("double"), "total_acres"
    tables = {
        name: spark.table(f"{database}.{name}").select(*columns)
        for name in PUBLISHED_TABLES
    }
    return (
        union_with_tag(tables, "table_name")
        .groupBy("table_name", "city")
        .agg(
            F.count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.zeroifnull(F.sum("incident_count")).alias("incidents"),
            F.zeroifnull(F.sum("total_acres")).alias("acres"),
        )
    )
