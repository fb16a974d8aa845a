"""Summaries and statistics over the daily tables, counting each city-day once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwind.functions import air, fire, weather
from emberwind.functions.dates import season
from emberwind.operators.picking import last_per_group, top_n_per_group
from emberwind.operators.running import with_rank
from emberwind.operators.series import day_window
from emberwind.plans.aqi_daily import compute_daily_peaks
from emberwind.plans.daily_tables import (
    DailyTables,
    combine_aqi_and_fire_days,
    has_complete_weather,
)
from emberwind.schemas import CITY_DAY_KEY
from emberwind.sources.fire_pages import extract_history_features
from emberwind.sources.monitors import valid_readings
from emberwind.storage.scratch import materialize

ROLLING_DAYS = (7, 30)
MAX_LAG_DAYS = 7
TOP_FIRES_PER_CITY = 10
# Percentile rank error is at most 1/5000; distinct counts have a standard error under 1%.
PERCENTILES = (50, 90, 99)
PERCENTILE_ACCURACY = 5000
SKETCH_LOG2_SIZE = 14

_CATEGORY_NAMES = (
    "good",
    "moderate",
    "sensitive",
    "unhealthy",
    "very_unhealthy",
    "hazardous",
)


def summarize_seasons(daily_tables: DailyTables) -> DataFrame:
    """Aggregate weather, AQI and fire metrics per city, calendar year and season."""
    coordinate_cols = ["latitude", "longitude"]
    measure_cols = ["temp_mean", "temp_max", "wind_speed_10m_max", "precipitation_sum"]
    weather_df = daily_tables.weather.filter(has_complete_weather()).select(
        *CITY_DAY_KEY, *coordinate_cols, *measure_cols
    )
    return (
        last_per_group(weather_df, CITY_DAY_KEY, coordinate_cols)
        .join(
            combine_aqi_and_fire_days(daily_tables.aqi, daily_tables.fire),
            CITY_DAY_KEY,
            "left",
        )
        .groupBy("city", F.year("date").alias("year"), season("date").alias("season"))
        .agg(
            F.count("*").alias("days"),
            F.count_if(F.col("precipitation_sum") > 0).alias("rainy_days"),
            F.count_if(F.col("temp_max") >= weather.HEAT_WAVE).alias("heat_wave_days"),
            F.count_if(F.col("wind_speed_10m_max") >= weather.HIGH_WIND).alias(
                "high_wind_days"
            ),
            F.count_if(F.col("aqi") > air.HIGH_AQI).alias("high_aqi_days"),
            F.avg("temp_mean").alias("mean_temp"),
            F.avg("aqi").alias("mean_aqi"),
            F.max("aqi").alias("max_aqi"),
            *_fire_totals(),
        )
    )


def _fire_totals() -> list[Column]:
    return [
        F.zeroifnull(F.sum("incident_count")).alias("incidents"),
        F.zeroifnull(F.sum("total_acres")).alias("acres"),
    ]


def count_days_by_category(aqi_daily: DataFrame) -> DataFrame:
    """Count days in each AQI category per city and year, with the earliest date of peak AQI."""
    categories = zip(
        _CATEGORY_NAMES, [*air.CATEGORY_LIMITS, air.WORST_CATEGORY], strict=True
    )
    return (
        compute_daily_peaks(aqi_daily)
        .withColumn("label", air.aqi_label(F.col("aqi")))
        .groupBy("city", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("days"),
            *(
                F.count_if(F.col("label") == label).alias(f"{name}_days")
                for name, label in categories
            ),
            F.max("aqi").alias("worst_aqi"),
            F.min_by("date", F.struct(-F.col("aqi"), "date")).alias("worst_date"),
        )
    )


def compute_rolling_trends(aqi_daily: DataFrame, fire_daily: DataFrame) -> DataFrame:
    """Compute mean AQI and fire totals per city-day over the trailing 7 and 30 calendar days."""
    windows = {days: day_window(["city"], 1 - days, 0) for days in ROLLING_DAYS}
    rolling_means = (
        F.avg("aqi").over(window).alias(f"aqi_mean_{days}d")
        for days, window in windows.items()
    )
    rolling_sums = (
        F.zeroifnull(F.sum(column).over(window)).alias(f"{name}_{days}d")
        for name, column in (("incidents", "incident_count"), ("acres", "total_acres"))
        for days, window in windows.items()
    )
    return combine_aqi_and_fire_days(aqi_daily, fire_daily).select(
        *CITY_DAY_KEY, "aqi", *rolling_means, *rolling_sums
    )


def compute_lag_correlation(fire_daily: DataFrame, aqi_daily: DataFrame) -> DataFrame:
    """Correlate fire count and acres with the AQI 0 to 7 days later, per city and lag."""
    reading = F.when(F.isnotnull("aqi"), F.struct(F.col("date").alias("later"), "aqi"))
    week_ahead = F.collect_list(reading).over(day_window(["city"], 0, MAX_LAG_DAYS))
    return (
        combine_aqi_and_fire_days(aqi_daily, fire_daily)
        .withColumn("week_ahead", week_ahead)
        .dropna(subset=["incident_count", "total_acres"])
        .select(*CITY_DAY_KEY, "incident_count", "total_acres", F.inline("week_ahead"))
        .groupBy("city", F.datediff("later", "date").alias("lag_days"))
        .agg(
            F.count("*").alias("pairs"),
            _safe_correlation("incident_count", "aqi").alias("incident_corr"),
            _safe_correlation("total_acres", "aqi").alias("acres_corr"),
        )
    )


def _safe_correlation(x: str, y: str) -> Column:
    """Return Pearson's r, or null if either column is constant (the built-in divides by zero)."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def fire_rate_by_weather(weather_daily: DataFrame, fire_daily: DataFrame) -> DataFrame:
    """Compute fire rates for each combination of heat, wind and rain, with all subtotals."""
    conditions = {
        "heat": F.max("temp_max") >= weather.HEAT_WAVE,
        "wind": F.max("wind_speed_10m_max") >= weather.HIGH_WIND,
        "rain": F.max("precipitation_sum") > 0,
    }
    weather_flags_df = weather_daily.groupBy(*CITY_DAY_KEY).agg(
        *(
            F.when(condition, "yes").otherwise("no").alias(name)
            for name, condition in conditions.items()
        )
    )
    # The cube expands its input 8x, so pre-aggregate the daily rows to the eight combinations.
    condition_totals_df = (
        fire_daily.filter("incident_count IS NOT NULL")
        .join(weather_flags_df, CITY_DAY_KEY)
        .groupBy(*conditions)
        .agg(
            F.count("*").alias("days"),
            F.count_if(F.col("incident_count") > 0).alias("fire_days"),
            *_fire_totals(),
        )
    )
    total_days = F.sum("days")
    return (
        condition_totals_df.cube(*conditions)
        .agg(
            total_days.alias("days"),
            F.sum("fire_days").alias("fire_days"),
            (F.sum("fire_days") / total_days).alias("fire_day_share"),
            (F.sum("incidents") / total_days).alias("mean_incidents"),
            (F.sum("acres") / total_days).alias("mean_acres"),
        )
        .fillna("all", list(conditions))
    )


def rank_cities_by_risk(fire_daily: DataFrame, run_date: date) -> DataFrame:
    """Rank cities within each year by high-impact days, medium-impact days, then fire count."""
    tier = fire.daily_impact_tier(F.col("incident_count"), F.col("total_acres"))
    yearly_df = materialize(
        fire_daily.filter(F.col("date") <= run_date)
        .groupBy(F.year("date").alias("year"), "city")
        .agg(
            F.count_if(tier == "High").alias("high_days"),
            F.count_if(tier == "Medium").alias("medium_days"),
            *_fire_totals(),
        )
    )
    # Both counts are at most 366, so they can be packed into a single sort key.
    impact_score = F.col("high_days") * 1000 + F.col("medium_days")
    previous_year_window = (
        Window.partitionBy("city").orderBy("year").rangeBetween(-1, -1)
    )
    rank_change = F.max("risk_rank").over(previous_year_window) - F.col("risk_rank")
    ranked_df = with_rank(
        yearly_df, ["year"], -impact_score, -F.col("incidents"), "risk_rank"
    )
    return ranked_df.select(
        *yearly_df.columns, "risk_rank", rank_change.alias("rank_change")
    )


def get_largest_fires(pages: DataFrame, count: int = TOP_FIRES_PER_CITY) -> DataFrame:
    """Return each city's largest distinct fires, using the maximum reported acreage of each."""
    sort_key = F.struct(-F.col("gis_acres"), F.isnull("incident"), "incident")
    fires_df = (
        extract_history_features(pages, distinct=False)
        .filter("irwin_id IS NOT NULL AND gis_acres IS NOT NULL")
        .groupBy("irwin_id", "city")
        .agg(
            F.min(sort_key)["incident"].alias("incident"),
            F.max("gis_acres").alias("acres"),
        )
    )
    ranked_df = top_n_per_group(
        fires_df, ["city"], [F.desc("acres"), "irwin_id"], count, "size_rank"
    )
    return ranked_df.select("city", "size_rank", "irwin_id", "incident", "acres")


def aqi_percentiles(lines: DataFrame) -> DataFrame:
    """Estimate AQI percentiles per reporting agency and pollutant using mergeable sketches."""
    estimates = F.percentile_approx(
        "aqi", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        valid_readings(lines)
        .filter("parameter_name IS NOT NULL")
        .groupBy("agency", F.col("parameter_name").alias("parameter"))
        .agg(
            F.count("*").alias("readings"),
            *(estimates[index].alias(f"p{p}") for index, p in enumerate(PERCENTILES)),
            F.max("aqi").alias("max_aqi"),
        )
    )


def distinct_fires(pages: DataFrame) -> DataFrame:
    """Estimate distinct fire counts per city and year, per city, per year and overall.

    A theta sketch keeps the smallest hashes, so it is exact for small groups and independent
    of row order.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("irwin_id"), SKETCH_LOG2_SIZE)
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_LOG2_SIZE))
    grouping_levels = F.lit(["city_year", "city", "year", "all"])
    return (
        extract_history_features(pages)
        .filter("irwin_id IS NOT NULL AND fire_year IS NOT NULL")
        .groupBy("city", "fire_year")
        .agg(F.count("*").alias("features"), sketch.alias("sketch"))
        .cube("city", "fire_year")
        .agg(
            F.get(grouping_levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("features").alias("features"),
            estimate.alias("distinct_fires"),
        )
        .select("level", "city", "fire_year", "features", "distinct_fires")
    )
