"""The daily AQI table: peak AQI per city and day, built from monitor files and polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.functions.geo import haversine_km
from emberwind.functions.logic import all_of, nulls_last
from emberwind.functions.text import strip_whitespace
from emberwind.operators.picking import first_per_group
from emberwind.operators.rows import conform_to_schema
from emberwind.operators.spatial import radius_join
from emberwind.plans.matching import MONITOR_RADIUS_KM, PLACE_DAY, pollutant_readings
from emberwind.schemas import AQI_DAILY, CITY_DAY_KEY
from emberwind.session import get_rows_per_task, num_tasks_for_rows
from emberwind.sources import aqi_polls

_LABEL_COLUMNS = ("aqsid", "parameter", "site_name")
_COORDINATE_COLUMNS = ("latitude", "longitude")
_REGION_DEGREES = 2


def build_from_monitor_lines(lines_df: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the highest-AQI reading per city-day, filling null labels from the next highest.

    Before the join to cities, each location-day is reduced to the readings that can contribute a
    value, usually just one. Distance is computed only for the selected reading.
    """
    peak_readings = F.array_distinct(F.array_compact(F.array("worst", *_LABEL_COLUMNS)))
    candidates_df = (
        _select_peak_readings(pollutant_readings(lines_df), PLACE_DAY)
        .select("date", F.explode(peak_readings).alias("pick"))
        .select("date", "pick.*")
        .selectExpr("date", "-mildness AS aqi", *_LABEL_COLUMNS, *_COORDINATE_COLUMNS)
    )
    candidates_df = _repartition_readings(candidates_df, lines_df)
    city_coords = {"city_lat": F.col("latitude"), "city_lon": F.col("longitude")}
    matched_df = radius_join(
        candidates_df, cities.withColumns(city_coords), MONITOR_RADIUS_KM
    )
    distance_coords = (
        F.col(f"worst.{name}") for name in (*city_coords, *_COORDINATE_COLUMNS)
    )
    return (
        _select_peak_readings(matched_df, ["date", "city"], *city_coords)
        .select(
            *CITY_DAY_KEY,
            *(f"{name}.{name}" for name in _LABEL_COLUMNS),
            (-F.col("worst.mildness")).alias("aqi"),
            "worst.latitude",
            "worst.longitude",
            haversine_km(*distance_coords).alias("distance_km"),
        )
        .select(*AQI_DAILY.names)
    )


def _repartition_readings(readings: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Repartition readings based on the input line count, before the city join fans them out.

    Range partitioning by date lets each city-day be aggregated within one partition. If any file
    is too large for a single task, partition by date and region instead.
    """
    spark = lines_df.sparkSession
    size_aggs = (F.zeroifnull(agg_fn("count")) for agg_fn in (F.sum, F.max))
    total_lines, max_file_lines = (
        lines_df.groupBy("file_path").count().agg(*size_aggs).first()
    )
    if max_file_lines <= get_rows_per_task(spark):
        return readings.repartitionByRange(
            num_tasks_for_rows(spark, total_lines), "date"
        )
    region_keys = (
        F.floor(F.col(name) / _REGION_DEGREES) for name in _COORDINATE_COLUMNS
    )
    return readings.repartition(
        num_tasks_for_rows(spark, total_lines), "date", *region_keys
    )


def _select_peak_readings(
    readings: DataFrame, keys: list[str], *passthrough_cols: str
) -> DataFrame:
    """Select each key's peak reading (`worst`) and, per label column, the peak with that label set."""
    rank = F.struct(
        (-F.col("aqi")).alias("mildness"),
        *nulls_last(*_LABEL_COLUMNS),
        *_COORDINATE_COLUMNS,
        *passthrough_cols,
    )
    has_all_labels = F.col("fully_named")

    def min_rank_where(condition: Column) -> Column:
        # Nearly all readings have every label, and all four outputs share one aggregate for those.
        min_incomplete_rank = F.min(F.when(~has_all_labels & condition, F.col("rank")))
        return F.least(
            F.min(F.when(has_all_labels, F.col("rank"))), min_incomplete_rank
        )

    all_labels_flag = all_of(map(F.isnotnull, _LABEL_COLUMNS)).alias("fully_named")
    return (
        readings.select(*keys, rank.alias("rank"), all_labels_flag)
        .groupBy(*keys)
        .agg(
            min_rank_where(F.lit(True)).alias("worst"),
            *(
                min_rank_where(F.isnotnull(f"rank.{name}")).alias(name)
                for name in _LABEL_COLUMNS
            ),
        )
    )


def get_valid_observations(
    responses_df: DataFrame, distinct: bool = False
) -> DataFrame:
    """Return polled observations with a date and an AQI; `distinct` skips duplicate responses."""
    return aqi_polls.parse_observations(responses_df, distinct).filter(
        "date IS NOT NULL AND aqi IS NOT NULL"
    )


def worst_pollutant_per_poll(observations_df: DataFrame) -> DataFrame:
    """Select the first highest-AQI row of `get_valid_observations` per response and date."""
    peak_df = first_per_group(
        observations_df, ["response_id", "date"], [-F.col("aqi"), "position"]
    )
    return peak_df.select(
        "response_id", "date", "city", "fetched_at", "parameter", "aqi"
    )


def from_polls(responses_df: DataFrame) -> DataFrame:
    """Build daily AQI rows from poll responses. The site columns are null."""
    return conform_to_schema(
        worst_pollutant_per_poll(get_valid_observations(responses_df)), AQI_DAILY
    )


def is_valid_row() -> Column:
    """Return a predicate that checks for a non-null city, date and AQI."""
    return F.expr("city IS NOT NULL AND date IS NOT NULL AND aqi IS NOT NULL")


def one_row_per_day(aqi_daily: DataFrame) -> DataFrame:
    """Deduplicate to the valid row with the highest AQI per city-day, adding a `merged_rows` count."""
    order_by = [
        -F.col("aqi"),
        *nulls_last(*_LABEL_COLUMNS, "latitude", "longitude", "distance_km"),
    ]
    return first_per_group(
        aqi_daily.filter(is_valid_row()),
        CITY_DAY_KEY,
        order_by,
        merged_rows=F.count("*"),
    )


def filter_measured(aqi_daily: DataFrame) -> DataFrame:
    """Keep valid rows with a measured AQI; -1 is the sentinel for a missing measurement."""
    return aqi_daily.filter(is_valid_row() & (F.col("aqi") >= 0))


def compute_daily_peaks(aqi_daily: DataFrame) -> DataFrame:
    """Return the maximum measured `aqi` per city-day, collapsing rows from repeated appends."""
    return (
        filter_measured(aqi_daily).groupBy(*CITY_DAY_KEY).agg(F.max("aqi").alias("aqi"))
    )


def compute_pollutant_peaks(aqi_daily: DataFrame) -> DataFrame:
    """Like `compute_daily_peaks`, but per non-null pollutant name, with whitespace trimmed."""
    return (
        filter_measured(aqi_daily)
        .filter("parameter IS NOT NULL")
        .groupBy("city", strip_whitespace("parameter").alias("parameter"), "date")
        .agg(F.max("aqi").alias("aqi"))
    )
