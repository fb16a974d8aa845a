"""Marts built from observed data: daily features, history and the latest-day snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwind.functions import air, fire, weather
from emberwind.functions.dates import date_parts, year_month_key, season
from emberwind.functions.logic import nulls_last
from emberwind.operators.joins import find_duplicate_key_hashes, split_by_key_hashes
from emberwind.operators.picking import first_per_group
from emberwind.operators.running import Running, with_running
from emberwind.plans.daily_tables import DailyTables, has_complete_weather
from emberwind.schemas import CITY_DAY_KEY
from emberwind.session import num_tasks_for_rows
from emberwind.storage.scratch import materialize

# Columns published by the feature model and the history mart, in output order.
FEATURE_COLUMNS = """
    city date latitude longitude year month day
    temp_max temp_mean temp_min apparent_temp_max apparent_temp_mean apparent_temp_min
    precipitation_sum rain_sum precipitation_hours
    precipitation_probability_max precipitation_probability_mean precipitation_probability_min
    weather_code uv_index_max uv_index_clear_sky_max wind_speed_10m_max
    season is_rainy_day is_heavy_rain_day comfort_score
    avg_aqi site_name parameter aqi_label
    incident_count total_acres avg_acres max_acres
    most_common_incident most_common_agency most_common_source
    wildfire_risk_score weather_type
""".split()
HISTORY_COLUMNS = """
    city date year month season
    temp_max temp_mean temp_min wind_speed_10m_max uv_index_max
    precipitation_sum weather_type weather_code comfort_score
    avg_aqi aqi_parameter days_in_aqi_parameter_type aqi_label site_name
    incident_count total_acres avg_acres max_acres
    most_common_incident most_common_agency most_common_source
    wildfire_risk_score area_incident_impact_score
    abnormal_day_uv abnormal_day_temp_max abnormal_day_wind
    heat_wave_day high_wind_day high_uv_day high_incident_day high_wildfire_area_day
    cumulative_incidents cumulative_wildfire_area daily_impact_tier cumulative_high_impact_area
""".split()
# Features derived from other columns. The history mart recomputes them after its shuffle.
_DERIVED_COLUMNS = ("year", "month", "season", "comfort_score", "weather_type")
_EXTRA_INPUT_COLUMNS = ("parameter", "latitude", "longitude", "uv_index_clear_sky_max")
UNUSED_IN_HISTORY = (
    set(FEATURE_COLUMNS) - {*HISTORY_COLUMNS, *_EXTRA_INPUT_COLUMNS}
) | set(_DERIVED_COLUMNS)


def daily_features(daily: DailyTables) -> DataFrame:
    """Left join complete weather rows with daily fire data and mean AQI per site and pollutant.

    The AQI label is null for days without an AQI row, and the risk score is null for days without
    a fire row. Labels are added after the joins to keep them out of the shuffles.
    """
    weather_df = daily.weather.filter(has_complete_weather())
    # Partition by city-day so that the aggregation and the join share one shuffle.
    site_aqi_df = (
        daily.aqi.repartition(*CITY_DAY_KEY)
        .groupBy(*CITY_DAY_KEY, "site_name", "parameter")
        .agg(F.avg("aqi").alias("avg_aqi"))
        .withColumn("has_air", F.lit(True))
    )
    risk_score = fire.risk_score(
        *map(F.col, ("incident_count", "total_acres", "max_acres"))
    )
    fires_df = daily.fire.withColumn("wildfire_risk_score", risk_score)
    joined_df = weather_df.join(fires_df, CITY_DAY_KEY, "left").join(
        site_aqi_df, CITY_DAY_KEY, "left"
    )
    return joined_df.withColumns(_derived_day_columns()).select(*FEATURE_COLUMNS)


def _derived_day_columns() -> dict[str, Column]:
    precipitation = F.col("precipitation_sum")
    wind_speed = F.col("wind_speed_10m_max")
    return {
        **date_parts("date"),
        **weather.rain_flags(precipitation),
        "season": season("date"),
        "comfort_score": weather.comfort_score(
            F.col("temp_mean"), wind_speed, precipitation
        ),
        "weather_type": weather.weather_type(
            precipitation, F.col("uv_index_clear_sky_max")
        ),
        "aqi_label": F.when(F.col("has_air"), air.aqi_label(F.col("avg_aqi"))),
    }


def historical_analytics(
    features: DataFrame, prior_history: DataFrame | None = None, in_ranges: bool = False
) -> DataFrame:
    """Build the history mart by adding hazard flags, running totals and impact tiers to features.

    For an incremental build, pass the mart rows that precede each city's first feature row as
    `prior_history`. Set `in_ranges` to range-partition the output by month and city. `features`
    is scanned multiple times.
    """
    incidents = F.col("incident_count")
    acres = F.col("total_acres")
    running_totals = {
        "cumulative_incidents": Running(F.zeroifnull(incidents)),
        "cumulative_wildfire_area": Running(F.zeroifnull(acres)),
        "days_in_aqi_parameter_type": Running(
            F.lit(1).cast("bigint"), per=["aqi_parameter"]
        ),
    }
    sort_order = map(
        F.asc_nulls_last,
        ("date", "site_name", "aqi_parameter", "latitude", "longitude"),
    )
    base_df = (
        features.withColumnRenamed("parameter", "aqi_parameter")
        .withColumn("has_air", F.isnotnull("aqi_label"))
        .drop("aqi_label", *_DERIVED_COLUMNS)
    )
    derived_columns = {
        **_derived_day_columns(),
        **weather.hazard_flags(
            *map(F.col, ("temp_max", "wind_speed_10m_max", "uv_index_max"))
        ),
        **fire.fire_flags(incidents, acres),
        "area_incident_impact_score": fire.impact_score(incidents, acres),
        "daily_impact_tier": fire.daily_impact_tier(incidents, acres),
        "cumulative_high_impact_area": fire.cumulative_impact(
            F.col("cumulative_incidents"), F.col("cumulative_wildfire_area")
        ),
    }
    partition_options = {}
    if in_ranges:
        partition_options = {
            "blocks_per_era": 1,
            "tasks": num_tasks_for_rows(base_df.sparkSession, base_df.count()),
        }
    return (
        with_running(
            base_df,
            ["city"],
            year_month_key("date"),
            list(sort_order),
            running_totals,
            prior_history,
            **partition_options,
        )
        .withColumns(derived_columns)
        .select(*HISTORY_COLUMNS)
    )


def deduplicate_city_days(history: DataFrame) -> DataFrame:
    """Deduplicate the history mart by city-day, keeping the last row of the highest-AQI site.

    Most city-days have a single row and skip the shuffle. `history` is scanned multiple times.
    """
    highest_aqi_first = [
        F.isnull("avg_aqi"),
        -F.col("avg_aqi"),
        *nulls_last("aqi_parameter", "site_name"),
    ]
    unique_df, duplicates_df = split_by_key_hashes(
        history, CITY_DAY_KEY, find_duplicate_key_hashes(history, CITY_DAY_KEY)
    )
    deduplicated_df = first_per_group(
        duplicates_df,
        CITY_DAY_KEY,
        [*highest_aqi_first, -F.col("days_in_aqi_parameter_type")],
    )
    return unique_df.unionByName(
        materialize(deduplicated_df.repartitionByRange("date", "city"))
    )


def get_latest_complete_date(weather_daily: DataFrame, run_date: date) -> date | None:
    """Return the latest date on or before `run_date` with complete weather for any city."""
    complete_df = weather_daily.filter(
        has_complete_weather() & (F.col("date") <= run_date)
    )
    return complete_df.agg(F.max("date")).first()[0]


def realtime_analytics(features: DataFrame, day: date | None) -> DataFrame:
    """Build the latest-day mart by filtering features to the date from `get_latest_complete_date`.

    Cities with no data for that date yet are omitted. The date is a literal, so the filter is
    pushed down to the scans of all three daily tables.
    """
    return features.filter(F.col("date") == F.lit(day).cast("date"))
