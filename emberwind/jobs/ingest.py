"""Jobs that load the three daily tables: backfills, daily refreshes and reloads."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from contextlib import nullcontext
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwind.periods import DateRange, backfill_window, mutable_period_start
from emberwind.plans import aqi_daily, fire_daily, weather_daily
from emberwind.schemas import CITY_DAY_KEY, WEATHER_DAILY, WEATHER_KEY
from emberwind.session import run_concurrently, short_scans
from emberwind.sources.inputs import Inputs
from emberwind.sources.locations import get_valid_cities
from emberwind.storage.scratch import scratch_scope, staged
from emberwind.storage.warehouse import Warehouse

CHUNK_DAYS = 30
CHUNKS_PER_JOB = 24
_CHUNK_METADATA_KEY = "chunked backfill"
# Tables whose existing rows can be updated by later polls.
REVISED_TABLES = ("weather_daily", "fire_daily")


def import_legacy_tables(
    inputs: Inputs, warehouse: Warehouse, *table_names: str
) -> None:
    """Copy legacy tables into the warehouse, skipping any that already exist."""

    def import_table(name: str) -> None:
        table = warehouse.table(name)
        df = inputs.read(name)
        if table.exists():
            return
        if name in REVISED_TABLES:
            # Estimate the current date as the 99th percentile to ignore far-future outliers.
            estimated_today = df.agg(F.percentile_approx("date", 0.99, 1000)).first()[0]
            table = table.by_day(
                estimated_today and mutable_period_start(estimated_today)
            )
        table.fitted_to(df).overwrite(df)

    with short_scans(warehouse.spark):
        run_concurrently(
            warehouse.spark, *(partial(import_table, name) for name in table_names)
        )


def backfill_weather(inputs: Inputs, warehouse: Warehouse, run_date: date) -> None:
    """Overwrite the weather table from five years of archive responses, even if there are none."""
    weather_df = weather_daily.build_from_archive(
        inputs.read("weather_responses"), run_date
    )
    warehouse.table("weather_daily").by_day(mutable_period_start(run_date)).overwrite(
        weather_df
    )


def backfill_aqi(inputs: Inputs, warehouse: Warehouse, run_date: date) -> None:
    """Overwrite the AQI table from five years of monitor files."""
    table = warehouse.table("aqi_daily").noting({_CHUNK_METADATA_KEY: None})
    aqi_df = read_daily_aqi(inputs, [backfill_window(run_date)])
    with short_scans(warehouse.spark), staged(aqi_df) as staged_df:
        table.fitted_to(staged_df).overwrite(staged_df)


@scratch_scope()
def backfill_fires(inputs: Inputs, warehouse: Warehouse, run_date: date) -> None:
    """Overwrite the fire table from five years of history pages, unless they contain no fires."""
    fires_df = fire_daily.from_history(inputs.read("fire_history_pages"), run_date)
    table = warehouse.table("fire_daily").by_day(mutable_period_start(run_date))
    table.overwrite(fires_df, keep_if_empty=True)


def refresh_weather(
    inputs: Inputs, warehouse: Warehouse, log_changes: bool = False
) -> None:
    """Upsert polled weather into the weather table."""
    with staged(
        weather_daily.from_polls(inputs.read("weather_responses"))
    ) as updates_df:
        if log_changes:
            warehouse.table("changed_weather_daily").overwrite(
                get_earliest_date_per_city(updates_df)
            )
        warehouse.table("weather_daily").upsert(updates_df, WEATHER_KEY, unique=True)


def refresh_aqi(
    inputs: Inputs, warehouse: Warehouse, log_changes: bool = False
) -> None:
    """Append each poll's worst pollutant to the AQI table."""
    polled_df = aqi_daily.from_polls(inputs.read("aqi_responses"))
    with staged(polled_df) if log_changes else nullcontext(polled_df) as updates_df:
        if log_changes:
            warehouse.table("changed_aqi_daily").overwrite(
                get_earliest_date_per_city(updates_df)
            )
        warehouse.table("aqi_daily").append(updates_df)


@scratch_scope()
def refresh_fires(
    inputs: Inputs, warehouse: Warehouse, log_changes: bool = False
) -> None:
    """Upsert polled daily fire records into the fire table."""
    with staged(fire_daily.from_polls(inputs.read("fire_current_pages"))) as updates_df:
        if log_changes:
            warehouse.table("changed_fire_daily").overwrite(
                get_earliest_date_per_city(updates_df)
            )
        warehouse.table("fire_daily").upsert(updates_df, CITY_DAY_KEY, unique=True)


def build_refresh_steps(
    inputs: Inputs, warehouse: Warehouse
) -> dict[str, Callable[[], None]]:
    """Return a refresh step per daily table. Each first logs its changes for the history mart."""
    jobs = {
        "weather_daily": refresh_weather,
        "aqi_daily": refresh_aqi,
        "fire_daily": refresh_fires,
    }
    return {
        name: partial(job, inputs, warehouse, log_changes=True)
        for name, job in jobs.items()
    }


def get_earliest_date_per_city(df: DataFrame) -> DataFrame:
    """Return the earliest `date` for each `city`."""
    return df.groupBy("city").agg(F.min("date").alias("date"))


def repair_weather_gaps(inputs: Inputs, warehouse: Warehouse, run_date: date) -> None:
    """Append missing weather city-days from archive responses, leaving existing rows unchanged."""
    table = warehouse.table("weather_daily")
    responses_df = inputs.read("weather_responses")
    table.create(WEATHER_DAILY)
    table.append(weather_daily.find_missing_days(table.read(), responses_df, run_date))


def reload_aqi_months(
    inputs: Inputs, warehouse: Warehouse, months: Iterable[date]
) -> None:
    """Reload only the months containing the given dates from the monitor files."""
    table = warehouse.table("aqi_daily")
    month_ranges = {DateRange.month_of(day) for day in months}
    periods = {
        period
        for month in month_ranges
        for period in table.periods(month.first, month.last)
    }
    table.replace_periods(periods, read_daily_aqi(inputs, month_ranges))


def backfill_aqi_in_chunks(
    inputs: Inputs,
    warehouse: Warehouse,
    run_date: date,
    chunks_per_job: int = CHUNKS_PER_JOB,
    max_jobs: int | None = None,
) -> None:
    """Load the pending 30-day chunks of the AQI backfill, stopping after `max_jobs` if given.

    Each job commits its rows and checkpoint atomically, so the backfill can be interrupted at any
    point. The first job overwrites the table; later jobs append, including after a restart.
    """
    table = warehouse.table("aqi_daily")
    window = backfill_window(run_date)
    checkpoint = table.progress().get(_CHUNK_METADATA_KEY)
    finished = (
        checkpoint["finished"]
        if checkpoint and checkpoint["run_date"] == str(run_date)
        else []
    )
    pending = [
        chunk for chunk in window.chunks(CHUNK_DAYS) if str(chunk.first) not in finished
    ]
    for start in range(0, len(pending), chunks_per_job)[:max_jobs]:
        batch, is_first = pending[start : start + chunks_per_job], not finished
        finished = [*finished, *(str(chunk.first) for chunk in batch)]
        target = table.noting(
            {_CHUNK_METADATA_KEY: {"run_date": str(run_date), "finished": finished}}
        )
        write = target.overwrite if is_first else target.append
        write(read_daily_aqi(inputs, [DateRange(batch[0].first, batch[-1].last)]))


def build_chunk_report(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Summarize the AQI table per backfill chunk, reporting zeros for empty chunks."""
    window = backfill_window(run_date)
    window_start = F.lit(window.first)
    stats_df = (
        warehouse.read("aqi_daily")
        .filter(window.covers())
        .groupBy(F.floor(F.datediff("date", window_start) / CHUNK_DAYS).alias("id"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("city").alias("cities"),
            F.count_distinct("date").alias("days"),
            F.sum("aqi").alias("aqi_sum"),
        )
    )
    chunk_start = F.date_add(window_start, (F.col("id") * CHUNK_DAYS).cast("int"))
    chunk_end = F.least(F.date_add(chunk_start, CHUNK_DAYS - 1), F.lit(window.last))
    chunk_ids_df = warehouse.spark.range(
        len(window.chunks(CHUNK_DAYS)), numPartitions=1
    )
    chunks_df = chunk_ids_df.withColumns(
        {"chunk_start": chunk_start, "chunk_end": chunk_end}
    )
    return chunks_df.join(stats_df, "id", "left").fillna(0).drop("id")


def read_daily_aqi(inputs: Inputs, days: Collection[DateRange]) -> DataFrame:
    """Build daily AQI rows from the monitor files for the given date ranges."""
    cities_df = get_valid_cities(inputs.read("locations"))
    return aqi_daily.build_from_monitor_lines(inputs.monitor_lines(days), cities_df)
