"""Repair jobs that deduplicate daily tables to one row per city-day, as the key checks require.

Rejected rows are quarantined before the table is rewritten, so a failure cannot lose them.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.jobs.ingest import get_earliest_date_per_city
from emberwind.operators.joins import find_duplicate_key_hashes, split_by_key_hashes
from emberwind.operators.rows import conform_to_schema
from emberwind.periods import mutable_period_start
from emberwind.plans import aqi_daily, weather_daily
from emberwind.schemas import AQI_DAILY, CITY_DAY_KEY
from emberwind.storage.scratch import materialize, scratch_scope
from emberwind.storage.table import Table
from emberwind.storage.warehouse import Warehouse


def deduplicate_aqi(warehouse: Warehouse) -> DataFrame:
    """Overwrite the AQI table with the worst AQI row per city-day.

    Returns the retained rows with their `merged_rows`. Only rows missing a city, date or AQI are
    quarantined.
    """
    table = warehouse.table("aqi_daily")
    invalid_df = table.read().filter(~aqi_daily.is_valid_row())
    _quarantine_rows(invalid_df, table, warehouse.table("rejected_aqi_rows"))
    deduped_df = materialize(aqi_daily.one_row_per_day(table.read()))
    table.overwrite(conform_to_schema(deduped_df, AQI_DAILY))
    return deduped_df


def repair_aqi(warehouse: Warehouse, run_date: date) -> None:
    """Keep the valid row with the worst AQI for each city-day and quarantine the rest."""
    tables = "aqi_daily", "rejected_aqi_rows"
    _repair_table(
        warehouse,
        *tables,
        run_date,
        aqi_daily.one_row_per_day,
        aqi_daily.is_valid_row(),
    )


def repair_weather(warehouse: Warehouse, run_date: date) -> None:
    """Keep the weather row of a single location for each city-day and quarantine the rest."""
    tables = "weather_daily", "rejected_weather_rows"
    _repair_table(
        warehouse, *tables, run_date, weather_daily.one_row_per_day, F.lit(True)
    )


@scratch_scope()
def _repair_table(
    warehouse: Warehouse,
    name: str,
    quarantine: str,
    run_date: date,
    choose: Callable[[DataFrame], DataFrame],
    usable: Column,
) -> None:
    """Rewrite only periods with duplicate or invalid rows, and log those city-days as changed.

    Valid rows with a unique city-day key are copied without being compared.
    """
    table = warehouse.table(name).by_day(mutable_period_start(run_date))
    key_hashes = find_duplicate_key_hashes(table.read(), CITY_DAY_KEY, also=~usable)
    _, flagged_df = split_by_key_hashes(table.read(), CITY_DAY_KEY, key_hashes)
    is_valid = ((F.count("*") == 1) & F.bool_and(usable)).alias("is_sound")
    bad_keys_df = materialize(
        flagged_df.groupBy(*CITY_DAY_KEY).agg(is_valid).filter("NOT is_sound")
    )
    periods = table.periods_of(bad_keys_df)
    clean_df, dirty_df = split_by_key_hashes(
        table.read(periods), CITY_DAY_KEY, key_hashes
    )
    deduped_df = materialize(
        choose(dirty_df).select(*dirty_df.columns).repartitionByRange("date", "city")
    )
    _quarantine_rows(dirty_df.exceptAll(deduped_df), table, warehouse.table(quarantine))
    warehouse.table(f"changed_{name}").append(get_earliest_date_per_city(bad_keys_df))
    repaired_df = clean_df.unionByName(deduped_df)
    table.fitted_to(repaired_df).replace_periods(periods, repaired_df)


def _quarantine_rows(rejected_df: DataFrame, source: Table, quarantine: Table) -> None:
    commit_metadata = {"taken from version": source.version()}
    if not quarantine.has_noted(commit_metadata):
        quarantine.noting(commit_metadata).append(rejected_df)
