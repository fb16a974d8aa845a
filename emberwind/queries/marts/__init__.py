"""Queries that build, publish and snapshot the data marts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwind.jobs import ingest, marts, onboarding, publishing
from emberwind.jobs.snapshots import (
    REVISIONS_SNAPSHOT,
    SNAPSHOTS,
    record_revisions,
    snapshot_time,
    take_snapshot,
    build_version_overview,
)
from emberwind.operators.rows import union_with_tag
from emberwind.periods import DateRange, backfill_window, dashboard_ranges
from emberwind.plans import forecast_marts, observed_marts
from emberwind.queries import DEFAULT_RUN_DATE
from emberwind.schemas import DAILY_TABLES, OUTLOOK_TABLES
from emberwind.session import run_concurrently, short_scans, clone_session
from emberwind.sources.inputs import Inputs
from emberwind.storage.scratch import materialize, scratch_scope
from emberwind.storage.warehouse import Warehouse

# Default run dates for the snapshot backfills.
DEFAULT_HISTORY_RUNS = (date(2025, 9, 1), date(2025, 9, 8), date(2025, 9, 15))
DEFAULT_REALTIME_RUNS = tuple(date(2025, 9, day) for day in range(12, 16))
DEFAULT_FORECAST_RUNS = (date(2025, 6, 16), date(2025, 9, 13), date(2025, 9, 14))
DEFAULT_LOAD_TIMES = (snapshot_time(date(2025, 9, 14)), snapshot_time(DEFAULT_RUN_DATE))


def city_onboarding(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Backfill cities missing from the daily tables and return the updated history mart."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    ingest.import_legacy_tables(inputs, warehouse, *DAILY_TABLES)
    if not warehouse.table("historical_analytics").exists():
        marts.build_history_mart(warehouse, warehouse)
    onboarding.onboard_cities(inputs, warehouse, run_date)
    return warehouse.read("historical_analytics")


def publish_named_marts(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the marts and summarize them from another session, before and after a fire upsert."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, target, database)
    reader_session = clone_session(spark)
    ingest.import_legacy_tables(inputs, warehouse, *DAILY_TABLES, *OUTLOOK_TABLES)
    publishing.publish_marts(warehouse, run_date)
    before_df = materialize(
        publishing.summarize_published_tables(reader_session, warehouse.database), spark
    )
    publishing.publish_polled_fires(inputs, warehouse, run_date)
    after_df = materialize(
        publishing.summarize_published_tables(reader_session, warehouse.database), spark
    )
    return union_with_tag({"before": before_df, "after": after_df}, "stage")


def mart_range_reads(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    ranges: Mapping[str, DateRange] | None = None,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build the history mart and query date ranges by table name from another session."""
    warehouse = Warehouse.at(spark, target, database)
    marts.build_history_mart(Inputs(spark, data_dir), warehouse)
    table_name = warehouse.relation("historical_analytics")
    ranges = ranges or dashboard_ranges(run_date)
    return materialize(
        publishing.read_date_ranges(clone_session(spark), table_name, ranges), spark
    )


def marts_build_check_snapshot(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write the three marts, snapshot them if all key checks pass, and return the check results."""
    warehouse = Warehouse.at(spark, target)
    return marts.build_check_and_snapshot_marts(
        Inputs(spark, data_dir), warehouse, run_date
    )


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather, AQI and fire data per city-day, with calendar, comfort and risk features."""
    return marts.daily_features(Inputs(spark, data_dir))


def historical_analytics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the history mart: daily conditions with hazard flags and running fire totals."""
    warehouse = Warehouse.at(spark, target)
    marts.build_history_mart(Inputs(spark, data_dir), warehouse)
    return warehouse.read("historical_analytics")


def realtime_analytics(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write the realtime mart: daily features for the latest date with weather data."""
    warehouse = Warehouse.at(spark, target)
    marts.build_realtime_mart(Inputs(spark, data_dir), warehouse, run_date)
    return warehouse.read("realtime_analytics")


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fire and AQI forecasts per city-day, with season, risk and AQI range."""
    return marts.forecast_features(Inputs(spark, data_dir))


def forecast_analytics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the forecast mart: daily risk flags and tiers with per-city summary metrics."""
    warehouse = Warehouse.at(spark, target)
    marts.build_forecast_mart(Inputs(spark, data_dir), warehouse)
    return warehouse.read("forecast_analytics")


def dashboard_extracts(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write the realtime and forecast dashboard metrics in long format, one value per row."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    run_concurrently(
        spark,
        partial(marts.build_realtime_mart, inputs, warehouse, run_date),
        partial(marts.build_forecast_mart, inputs, warehouse),
    )
    marts.publish_dashboards(warehouse)
    return warehouse.read("dashboard_extracts")


def historical_dashboard(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write monthly, yearly and all-time history mart metrics, per city and overall."""
    warehouse = Warehouse.at(spark, target)
    marts.build_history_mart(Inputs(spark, data_dir), warehouse)
    marts.publish_historical_dashboard(warehouse)
    return warehouse.read("historical_dashboard")


def snapshot_historical(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = DEFAULT_HISTORY_RUNS,
    target: str | None = None,
) -> DataFrame:
    """Snapshot the history mart for each run date, using the preceding five years of data."""
    warehouse = Warehouse.at(spark, target)
    with scratch_scope():
        mart_df = historical_analytics(spark, data_dir)

        def build_mart_as_of(run_date: date) -> DataFrame:
            return mart_df.filter(backfill_window(run_date).covers())

        return _backfill_snapshots(
            warehouse, "historical_analytics", run_dates, build_mart_as_of
        )


def snapshot_realtime(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = DEFAULT_REALTIME_RUNS,
    target: str | None = None,
) -> DataFrame:
    """Snapshot the realtime mart for each run date; each new day expires the previous day's rows."""
    inputs = Inputs(spark, data_dir)
    features_df = marts.daily_features(inputs)
    weather_df = inputs.read("weather_daily")

    def build_mart_as_of(run_date: date) -> DataFrame:
        latest_date = observed_marts.get_latest_complete_date(weather_df, run_date)
        return materialize(observed_marts.realtime_analytics(features_df, latest_date))

    return _backfill_snapshots(
        Warehouse.at(spark, target), "realtime_analytics", run_dates, build_mart_as_of
    )


def snapshot_forecast(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = DEFAULT_FORECAST_RUNS,
    target: str | None = None,
) -> DataFrame:
    """Snapshot the forecast mart for each run date, using the forecasts generated on that date."""
    outlook_dfs = [Inputs(spark, data_dir).read(name) for name in OUTLOOK_TABLES]

    def build_mart_as_of(run_date: date) -> DataFrame:
        forecast_dfs = (
            df.filter(F.col("forecast_generated_at") == run_date) for df in outlook_dfs
        )
        features_df = forecast_marts.forecast_features(*forecast_dfs)
        return materialize(forecast_marts.forecast_analytics(features_df))

    return _backfill_snapshots(
        Warehouse.at(spark, target), "forecast_analytics", run_dates, build_mart_as_of
    )


def _init_warehouse_with_history_mart(
    spark: SparkSession, data_dir: str, target: str | None
) -> tuple[Inputs, Warehouse]:
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    ingest.import_legacy_tables(inputs, warehouse, *DAILY_TABLES)
    if not marts.history_lags_by(warehouse):
        marts.build_history_mart(warehouse, warehouse)
    return inputs, warehouse


@scratch_scope()
def _backfill_snapshots(
    warehouse: Warehouse,
    mart: str,
    days: Sequence[date],
    seen_on: Callable[[date], DataFrame],
) -> DataFrame:
    """Rebuild the mart as of each date concurrently, then take the snapshots in date order."""
    days = sorted(days)
    source_dfs = run_concurrently(
        warehouse.spark, *(partial(seen_on, day) for day in days)
    )
    with short_scans(warehouse.spark):
        for day, source_df in zip(days, source_dfs):
            take_snapshot(warehouse, SNAPSHOTS[mart], source_df, snapshot_time(day))
    return warehouse.read(SNAPSHOTS[mart].table)
