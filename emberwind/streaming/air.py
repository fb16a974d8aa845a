"""Air quality streaming jobs. Each takes input streams and a warehouse and returns a writer."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberwind.functions.air import HIGH_AQI
from emberwind.functions.dates import time_bucket_start
from emberwind.operators.picking import first_per_group
from emberwind.operators.rows import diff_by_key, union_all
from emberwind.operators.spatial import radius_join
from emberwind.plans import aqi_daily
from emberwind.plans.matching import MONITOR_RADIUS_KM, PLACE_DAY, pollutant_readings
from emberwind.schemas import CITY_DAY_KEY
from emberwind.sources.aqi_polls import get_poll_peaks
from emberwind.storage.scratch import staged
from emberwind.storage.table import Table
from emberwind.storage.warehouse import Warehouse
from emberwind.streaming.sinks import create_upsert_writer, create_idempotent_writer
from emberwind.streaming.state import track_running_min_max

# Session gap: consecutive high-AQI polls less than this far apart belong to the same alert.
ALERT_GAP = timedelta(hours=36)
WINDOW_MINUTES = 6 * 60

_PEAK_COLUMNS = ("worst.parameter", "worst.aqi", "worst.fetched_at AS peak_fetched_at")


def append_polls(responses: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate polls and append each one's highest-AQI pollutant to `live_aqi_polls`.

    The deduplication state holds every response ID seen.
    """

    def process_batch(table: Table, observations: DataFrame) -> None:
        table.append(aqi_daily.worst_pollutant_per_poll(observations))

    observations = aqi_daily.get_valid_observations(responses, distinct=True)
    return create_idempotent_writer(
        observations, warehouse.table("live_aqi_polls"), process_batch
    )


def daily_max(responses: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the earliest peak-AQI observation per city-day into `live_aqi_daily_max`."""
    daily_peaks = track_running_min_max(
        aqi_daily.get_valid_observations(responses),
        CITY_DAY_KEY,
        least={"worst": _severity_sort_key("position")},
        greatest={"last_fetched_at": F.col("fetched_at")},
    )
    updates = daily_peaks.selectExpr(*CITY_DAY_KEY, *_PEAK_COLUMNS, "last_fetched_at")
    return create_upsert_writer(updates, warehouse.table("live_aqi_daily_max"))


def window_peaks(
    responses: DataFrame, warehouse: Warehouse, minutes: int = WINDOW_MINUTES
) -> DataStreamWriter:
    """Upsert each city's earliest AQI peak per tumbling fetch-time window to `live_aqi_windows`."""
    polls = get_poll_peaks(responses).filter("aqi >= 0")
    polls = polls.withColumn(
        "window_start", time_bucket_start(F.col("fetched_at"), minutes)
    )
    keys = ["city", "window_start"]
    peaks = track_running_min_max(polls, keys, least={"worst": _severity_sort_key()})
    return create_upsert_writer(
        peaks.selectExpr(*keys, *_PEAK_COLUMNS), warehouse.table("live_aqi_windows")
    )


def monitor_city_max(
    monitor_lines: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert the peak-AQI monitor reading and reading count per city-day into `live_monitor_aqi`.

    Readings are pre-aggregated by location and day before the spatial join to the cities in
    `locations`. A single aggregation then merges the joined rows with the existing ones.
    """
    value_columns = ["readings", "line_id", "aqi", "aqsid", "parameter"]
    readings = pollutant_readings(monitor_lines).withColumn(
        "readings", F.lit(1).cast("bigint")
    )

    def get_peak_readings(
        rows: DataFrame, keys: list[str], **extra_aggs: Column
    ) -> DataFrame:
        order_by = [-F.col("aqi"), "line_id"]
        return first_per_group(
            rows, keys, order_by, readings=F.sum("readings"), **extra_aggs
        )

    def process_batch(table: Table, batch_df: DataFrame) -> None:
        cities = warehouse.read("locations")
        city_readings = radius_join(
            get_peak_readings(batch_df, PLACE_DAY), cities, MONITOR_RADIUS_KM
        )
        city_readings = city_readings.select(*CITY_DAY_KEY, *value_columns)
        table.create(city_readings.schema)
        batch_dates = F.broadcast(batch_df.select("date").distinct())
        existing = table.read(table.periods_of(batch_df)).join(
            batch_dates, "date", "left_semi"
        )
        combined = union_all(
            [city_readings.withColumn("is_new", F.lit(True)), existing]
        )
        daily_peaks = get_peak_readings(
            combined, CITY_DAY_KEY, is_new=F.bool_or("is_new")
        )
        with staged(daily_peaks.filter("is_new").drop("is_new")) as updates:
            table.revise(updates)

    target = warehouse.table("live_monitor_aqi")
    return create_idempotent_writer(
        readings.select(*PLACE_DAY, *value_columns), target, process_batch
    )


def alerts(responses: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Sessionize high-AQI polls by city and maintain one row per alert in `live_aqi_alerts`.

    Polls are deduplicated in the state store and merged into any alerts they could extend, so a
    late-arriving poll can bridge two alerts. Only changed alerts are written.
    """
    high_aqi_polls = (
        get_poll_peaks(responses)
        .filter(F.col("aqi") > HIGH_AQI)
        .dropDuplicates(["response_id"])
    )

    def process_batch(table: Table, polls: DataFrame) -> None:
        new_spans = _build_daily_spans(polls)
        table.create(new_spans.schema)
        lookback_date = polls.agg(
            (F.min("fetched_at") - F.lit(ALERT_GAP)).cast("date")
        ).first()[0]
        periods = table.periods(since=lookback_date) if lookback_date else set()
        existing_alerts = table.read(periods).join(new_spans, "city", "left_semi")
        merged_alerts = _merge_spans(existing_alerts.unionByName(new_spans))
        with staged(
            diff_by_key(existing_alerts, merged_alerts, table.layout.key)
        ) as updates:
            table.revise(updates)

    return create_idempotent_writer(
        high_aqi_polls, warehouse.table("live_aqi_alerts"), process_batch
    )


def _severity_sort_key(*tiebreakers: str) -> Column:
    """Build a struct that sorts observations by descending AQI, then by fetch time."""
    negated_aqi = (0 - F.col("aqi")).alias("mildness")
    return F.struct(
        negated_aqi, "fetched_at", "response_id", *tiebreakers, "parameter", "aqi"
    )


def _build_daily_spans(polls: DataFrame) -> DataFrame:
    """Build one span per city-day. Same-day polls fall within `ALERT_GAP`, so share an alert."""
    return (
        polls.groupBy("city", F.col("fetched_at").cast("date").alias("day"))
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("last_seen_at"),
            F.count("*").alias("polls"),
            F.max("aqi").alias("peak_aqi"),
        )
        .drop("day")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each city's spans (at most two per day) that overlap or are under `ALERT_GAP` apart."""
    city_window = Window.partitionBy("city").orderBy("started_at", "last_seen_at")
    previous_end = F.max("last_seen_at").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "starts_alert", F.col("started_at") >= previous_end + F.lit(ALERT_GAP)
        )
        .withColumn("alert", F.count_if("starts_alert").over(city_window))
        .groupBy("city", "alert")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("polls").alias("polls"),
            F.max("peak_aqi").alias("peak_aqi"),
        )
        .drop("alert")
    )
