"""Add newly configured cities to a live warehouse without modifying existing daily rows."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from emberwind.jobs import marts
from emberwind.jobs.ingest import REVISED_TABLES, get_earliest_date_per_city
from emberwind.jobs.quarantine import load_locations
from emberwind.operators.joins import apply_join_hint
from emberwind.periods import backfill_window, mutable_period_start
from emberwind.plans import aqi_daily, fire_daily, weather_daily
from emberwind.schemas import INPUT_SCHEMAS
from emberwind.session import run_concurrently
from emberwind.sources.inputs import Inputs
from emberwind.storage.scratch import materialize, scratch_scope
from emberwind.storage.warehouse import Warehouse


def onboard_cities(inputs: Inputs, warehouse: Warehouse, run_date: date) -> None:
    """Backfill valid cities missing from each daily table, then update the history mart.

    Responses are parsed and mart rows computed only for those cities. The job is idempotent: a
    rerun skips cities that already have rows in a table and completes any pending mart update.
    """

    def read_feed(feed: str, cities_df: DataFrame) -> DataFrame:
        return inputs.read(feed).join(
            apply_join_hint(cities_df.select("city")), "city", "left_semi"
        )

    def build_weather(cities_df: DataFrame) -> DataFrame:
        return weather_daily.build_from_archive(
            read_feed("weather_responses", cities_df), run_date
        )

    def build_aqi(cities_df: DataFrame) -> DataFrame:
        lines_df = inputs.monitor_lines([backfill_window(run_date)])
        return aqi_daily.build_from_monitor_lines(lines_df, cities_df)

    def build_fires(cities_df: DataFrame) -> DataFrame:
        return fire_daily.from_history(
            read_feed("fire_history_pages", cities_df), run_date
        )

    load_locations(inputs, warehouse)
    backfills = {
        "weather_daily": build_weather,
        "aqi_daily": build_aqi,
        "fire_daily": build_fires,
    }
    steps = (
        partial(_backfill_new_cities, warehouse, *backfill, run_date)
        for backfill in backfills.items()
    )
    run_concurrently(warehouse.spark, *steps)

    if tables_ahead := marts.get_tables_ahead_of_history(warehouse):
        backfilled = (
            n
            for n in tables_ahead
            if warehouse.table(n).has_noted(_table_version_metadata(warehouse, n))
        )
        marts.update_history_mart(warehouse, **dict.fromkeys(backfilled, 1))


@scratch_scope()
def _backfill_new_cities(
    warehouse: Warehouse,
    name: str,
    backfill: Callable[[DataFrame], DataFrame],
    run_date: date,
) -> None:
    table = warehouse.table(name)
    table.create(INPUT_SCHEMAS[name])
    existing_cities_df = table.read().select("city").distinct()
    new_cities_df = materialize(
        warehouse.read("locations").join(existing_cities_df, "city", "left_anti")
    )
    if (
        new_cities_df.isEmpty()
        or (backfill_df := materialize(backfill(new_cities_df))).isEmpty()
    ):
        return
    warehouse.table(f"changed_{name}").overwrite(
        get_earliest_date_per_city(backfill_df)
    )
    if name in REVISED_TABLES:
        table = table.by_day(mutable_period_start(run_date))
    table.noting(_table_version_metadata(warehouse, name, writes_ahead=1)).append(
        backfill_df
    )


def _table_version_metadata(
    warehouse: Warehouse, name: str, writes_ahead: int = 0
) -> dict[str, list[int]]:
    """Return version metadata that is valid until another job writes the table or its change log."""
    table = warehouse.table(name)
    change_log = warehouse.table(f"changed_{name}")
    return {"cities added in": [table.version() + writes_ahead, change_log.version()]}
