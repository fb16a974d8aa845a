"""Jobs that build, refresh, validate and publish the marts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwind.jobs.snapshots import SNAPSHOTS, snapshot_time, take_snapshot
from emberwind.operators.joins import apply_join_hint
from emberwind.operators.rows import union_all
from emberwind.periods import DateRange
from emberwind.plans import dashboards, forecast_marts, observed_marts, quality
from emberwind.plans.daily_tables import DailyTables
from emberwind.schemas import DAILY_TABLES, OUTLOOK_TABLES
from emberwind.session import run_concurrently, short_scans
from emberwind.storage.scratch import scratch_scope, staged
from emberwind.storage.warehouse import TableProvider, Warehouse

log = logging.getLogger(__name__)


def daily_features(source: TableProvider) -> DataFrame:
    """Build the feature model for the history and realtime marts. It is not persisted."""
    return observed_marts.daily_features(DailyTables.read(source))


def forecast_features(source: TableProvider) -> DataFrame:
    """Build the feature model for the forecast mart. It is not persisted."""
    return forecast_marts.forecast_features(*map(source.read, OUTLOOK_TABLES))


def build_history_mart(source: TableProvider, warehouse: Warehouse) -> None:
    """Write the history mart, sorted by city and date within each month.

    The running totals read the features twice, so the features are joined once and staged. The
    window shuffle also provides the output sort order.
    """
    mart = warehouse.table("historical_analytics").noting(
        _source_version_metadata(source)
    )
    with staged(
        daily_features(source).drop(*observed_marts.UNUSED_IN_HISTORY)
    ) as features_df:
        mart.as_dealt().overwrite(
            observed_marts.historical_analytics(features_df, in_ranges=True)
        )


def build_realtime_mart(
    source: TableProvider, warehouse: Warehouse, run_date: date
) -> None:
    """Write the realtime mart for the latest complete date."""
    latest_date = observed_marts.get_latest_complete_date(
        source.read("weather_daily"), run_date
    )
    mart_df = observed_marts.realtime_analytics(daily_features(source), latest_date)
    warehouse.table("realtime_analytics").overwrite(mart_df)


def build_forecast_mart(source: TableProvider, warehouse: Warehouse) -> None:
    """Write the forecast mart."""
    mart_df = forecast_marts.forecast_analytics(forecast_features(source))
    warehouse.table("forecast_analytics").overwrite(mart_df)


def build_marts(source: TableProvider, warehouse: Warehouse, run_date: date) -> None:
    """Write all three marts as a single release. If any build fails, none are updated."""
    with warehouse.release() as release:
        run_concurrently(
            warehouse.spark,
            partial(build_history_mart, source, release),
            partial(build_realtime_mart, source, release, run_date),
            partial(build_forecast_mart, source, release),
        )


def check_models(source: TableProvider, warehouse: Warehouse) -> None:
    """Run key checks on both feature models and the three stored marts, and write the results."""
    models = {
        "daily_features": daily_features(source),
        "forecast_features": forecast_features(source),
        **{mart: warehouse.read(mart) for mart in SNAPSHOTS},
    }
    warehouse.table("key_checks").overwrite(quality.key_check_report(models))


def checks_passed(warehouse: Warehouse) -> bool:
    """Return whether all stored checks passed, logging any failures (at most three per model)."""
    failed_checks = warehouse.read("key_checks").filter("NOT passed").collect()
    for check in failed_checks:
        log.warning(
            "%s fails %s in %d cases", check.model, check.check_name, check.failures
        )
    return not failed_checks


def snapshot_if_checks_passed(warehouse: Warehouse, run_date: date) -> bool:
    """Snapshot the three marts if all stored checks passed. Return whether snapshots were taken."""
    if not checks_passed(warehouse):
        return False
    steps = (
        partial(
            take_snapshot,
            warehouse,
            snapshot,
            warehouse.read(mart),
            snapshot_time(run_date),
        )
        for mart, snapshot in SNAPSHOTS.items()
    )
    with short_scans(warehouse.spark):
        run_concurrently(warehouse.spark, *steps)
    return True


def build_check_and_snapshot_marts(
    source: TableProvider, warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Build and validate the marts, snapshot them if all checks pass, and return the results."""
    build_marts(source, warehouse, run_date)
    check_models(source, warehouse)
    snapshots_taken = snapshot_if_checks_passed(warehouse, run_date)
    return warehouse.read("key_checks").withColumn(
        "snapshots_taken", F.lit(snapshots_taken)
    )


def history_lags_by(warehouse: Warehouse, **writes: int) -> bool:
    """Check whether the history mart lags the daily tables by exactly the given write counts."""
    return warehouse.table("historical_analytics").has_noted(
        _source_version_metadata(warehouse, **writes)
    )


def get_tables_ahead_of_history(warehouse: Warehouse) -> list[str]:
    """Return the daily tables whose current version is not recorded in the history mart."""
    source_versions = (
        warehouse.table("historical_analytics").progress().get("built from")
    )
    versions = dict(zip(DAILY_TABLES, source_versions or ()))
    return [
        name
        for name in DAILY_TABLES
        if versions.get(name) != warehouse.table(name).version()
    ]


def update_history_mart(warehouse: Warehouse, **writes: int) -> None:
    """Refresh the history mart incrementally if it lags by exactly `writes`; else rebuild it."""
    if history_lags_by(warehouse, **writes):
        _refresh_history_mart(warehouse, list(writes))
    else:
        build_history_mart(warehouse, warehouse)


def _refresh_history_mart(warehouse: Warehouse, changed_tables: Sequence[str]) -> None:
    """Incrementally refresh the history mart from the change logs of the given daily tables.

    Each changed city is recomputed from its earliest changed date, continuing the running totals
    of its earlier rows. Only months with stale rows are rewritten; the rest are only appended to.
    """
    mart = warehouse.table("historical_analytics").noting(
        _source_version_metadata(warehouse)
    )
    changes_df = union_all(warehouse.read(f"changed_{name}") for name in changed_tables)
    changes_by_city = changes_df.groupBy(F.col("city").alias("changed_city"))
    with staged(
        changes_by_city.agg(F.min("date").alias("redo_from"))
    ) as start_dates_df:
        earliest_date = start_dates_df.agg(F.min("redo_from")).first()[0] or date.max
        needs_recompute = F.expr("city = changed_city AND date >= redo_from")
        is_before_change = F.expr("city = changed_city AND date < redo_from")
        read_recent = partial(warehouse.read, days=DateRange(earliest_date, date.max))
        cities_df = apply_join_hint(start_dates_df)
        daily_dfs = (
            read_recent(name).join(cities_df, needs_recompute, "semi")
            for name in DAILY_TABLES
        )
        features_df = observed_marts.daily_features(DailyTables(*daily_dfs))
        prior_df = mart.read().join(cities_df, is_before_change, "semi")
        stale_periods = mart.periods_of(
            read_recent("historical_analytics").join(cities_df, needs_recompute, "semi")
        )
        unchanged_df = mart.read(stale_periods).join(cities_df, needs_recompute, "anti")
        with (
            staged(
                features_df.drop(*observed_marts.UNUSED_IN_HISTORY)
            ) as staged_features_df,
            # The sorted write samples its input first, which would evaluate the windows twice.
            staged(
                observed_marts.historical_analytics(staged_features_df, prior_df)
            ) as recomputed_df,
        ):
            mart.replace_periods(stale_periods, unchanged_df.unionByName(recomputed_df))


def publish_dashboards(warehouse: Warehouse) -> None:
    """Write the dashboard extracts from the stored realtime and forecast marts."""
    mart_dfs = map(warehouse.read, ("realtime_analytics", "forecast_analytics"))
    warehouse.table("dashboard_extracts").overwrite(
        dashboards.build_extracts(*mart_dfs)
    )


@scratch_scope()
def publish_historical_dashboard(warehouse: Warehouse) -> None:
    """Write the dashboard metrics from the stored history mart."""
    metrics_df = dashboards.historical(warehouse.read("historical_analytics"))
    warehouse.table("historical_dashboard").overwrite(metrics_df)


def _source_version_metadata(
    source: TableProvider, **version_lags: int
) -> dict[str, list[int] | None]:
    """Return metadata recording the daily table versions. Input directories are unversioned."""
    if not isinstance(source, Warehouse):
        return {"built from": None}
    versions = [
        source.table(name).version() - version_lags.get(name, 0)
        for name in DAILY_TABLES
    ]
    return {"built from": versions}
