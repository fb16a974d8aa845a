"""Snapshot jobs that maintain a versioned (SCD Type 2) history of each mart."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwind.functions.dates import timestamp_ntz_literal
from emberwind.operators.history import ValueChangeVersioning, TimestampVersioning
from emberwind.operators.rows import union_with_tag
from emberwind.plans.observed_marts import deduplicate_city_days
from emberwind.schemas import CITY_DAY_KEY
from emberwind.session import short_scans
from emberwind.storage.scratch import scratch_scope, staged
from emberwind.storage.warehouse import Warehouse

# Time of day (UTC) used to timestamp the nightly snapshots.
SNAPSHOT_TIME = time(4, 20)
_OVERVIEW_COLUMNS = """
    mart city date temp_max aqi parameter incident_count total_acres wildfire_risk_score
    impact_tier cumulative_incidents valid_from valid_to
""".split()


@dataclass(frozen=True)
class SnapshotConfig:
    """A history table and its versioning strategy. The key columns must include `date`."""

    table: str
    versioning: TimestampVersioning


# The version timestamp is `date`, which is also part of the key. These snapshots therefore record
# when a city-day is added to or removed from a mart, and retain the values it was added with.
SNAPSHOTS = {
    "historical_analytics": SnapshotConfig(
        "snapshot_historical", TimestampVersioning(CITY_DAY_KEY, "date")
    ),
    "realtime_analytics": SnapshotConfig(
        "snapshot_realtime", TimestampVersioning(CITY_DAY_KEY, "date")
    ),
    "forecast_analytics": SnapshotConfig(
        "snapshot_forecast",
        TimestampVersioning(
            [*CITY_DAY_KEY, "aqi_parameter"],
            "date",
            null_as={"aqi_parameter": "UNKNOWN"},
        ),
    ),
}
# This snapshot versions rows by load time, so it tracks revisions to a city-day's values.
REVISIONS_SNAPSHOT = SnapshotConfig(
    "snapshot_revisions", ValueChangeVersioning(CITY_DAY_KEY, "loaded_at")
)


def snapshot_time(run_date: date) -> datetime:
    """Return the snapshot timestamp for a run date."""
    return datetime.combine(run_date, SNAPSHOT_TIME)


@scratch_scope()
def take_snapshot(
    warehouse: Warehouse,
    snapshot: SnapshotConfig,
    source: DataFrame,
    run_time: datetime,
) -> None:
    """Merge the source into its history table, rewriting only the periods that change.

    Duplicate source keys are treated as absent and written to the `<snapshot>_set_aside` table.
    A run whose `run_time` is not later than the previous run's is a no-op.
    """
    table = warehouse.table(snapshot.table)
    versioning = snapshot.versioning
    run_ts = run_time.isoformat()
    if table.progress().get("last run", "") >= run_ts:
        return
    table.create(versioning.schema(source))
    duplicates_table = warehouse.table(f"{snapshot.table}_set_aside")
    if not table.periods():
        with staged(versioning.repeated(source)) as duplicate_keys_df:
            duplicates_table.overwrite(duplicate_keys_df)
            table.noting({"last run": run_ts}).load(
                versioning.first_versions(source, duplicate_keys_df)
            )
        return
    with staged(versioning.decide(table.read(), source, run_time)) as actions_df:
        duplicates_table.overwrite(
            actions_df.filter("source_rows > 1").select(*versioning.keys, "source_rows")
        )
        # Usually only the latest dates get new versions, so a date filter prunes the wide scan.
        date_range = (
            actions_df.dropna(subset="opens_at")
            .agg(F.min("date"), F.max("date"))
            .first()
        )
        incoming_df = source.filter(F.col("date").between(*date_range))
        table.noting({"last run": run_ts}).merge(
            actions_df.dropna(how="all", subset=["opens_at", "closes_at"]),
            lambda history_df, changes_df: versioning.apply(
                history_df, incoming_df, changes_df
            ),
        )


@scratch_scope()
def record_revisions(warehouse: Warehouse, load_time: datetime) -> None:
    """Snapshot the stored historical mart as of `load_time`, deduplicated by city-day."""
    deduped_df = deduplicate_city_days(warehouse.read("historical_analytics"))
    source = deduped_df.withColumn("loaded_at", timestamp_ntz_literal(load_time))
    with short_scans(warehouse.spark):
        take_snapshot(warehouse, REVISIONS_SNAPSHOT, source, load_time)


def build_version_overview(warehouse: Warehouse) -> DataFrame:
    """Union the three marts' snapshots into a common schema with each mart's key metrics."""
    column_mapping = {
        "avg_aqi": "aqi",
        "aqi_parameter": "parameter",
        "daily_impact_tier": "impact_tier",
        "forecast_impact_tier": "impact_tier",
    }
    snapshots_by_mart = {
        mart: warehouse.read(snapshot.table).withColumnsRenamed(column_mapping)
        for mart, snapshot in SNAPSHOTS.items()
    }
    return union_with_tag(snapshots_by_mart, "mart").select(*_OVERVIEW_COLUMNS)
