"""Per-pollutant AQI forecast based on the fire forecast and recent weather.

Uses the `aqi_forecast` formula with two differences: each pollutant has its own baseline, and smoke
is weighted by a weather factor from the last two weeks, which decays exponentially toward the
city's long-term factor as lead time increases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.functions.numbers import clamp
from emberwind.operators.scaling import merge_column_stats, spread_totals
from emberwind.periods import DateRange, years_before
from emberwind.plans.aqi_daily import compute_pollutant_peaks
from emberwind.plans.aqi_forecast import (
    AQI_BOUNDS,
    FEATURES,
    HISTORY_YEARS,
    projected_aqi,
    weather_factor,
)
from emberwind.plans.outlooks import ISSUE_DATE_COLUMN, get_latest_fire_forecast
from emberwind.schemas import CITY_DAY_KEY
from emberwind.storage.scratch import materialize

RECENT_DAYS = 14
HALF_LIFE_DAYS = 7


def forecast(
    aqi_daily: DataFrame,
    weather_daily: DataFrame,
    fire_outlook: DataFrame,
    run_date: date,
) -> DataFrame:
    """Forecast AQI for each future fire forecast date and each pollutant measured in that city.

    Observations after the run date are ignored. A city without weather data gets a factor of 0.
    """
    in_history_window = DateRange(
        years_before(run_date, HISTORY_YEARS), run_date
    ).covers()
    grouped_peaks = compute_pollutant_peaks(
        aqi_daily.filter(in_history_window)
    ).groupBy("city", "parameter")
    measures = ["incident_count", "total_acres"]
    future_df = fire_outlook.filter(F.col("is_forecast") & (F.col("date") > run_date))
    fires_df = get_latest_fire_forecast(
        future_df.select(*CITY_DAY_KEY, *measures, ISSUE_DATE_COLUMN)
    ).fillna(0, measures)
    decay = F.pow(F.lit(0.5), F.datediff("date", F.lit(run_date)) / HALF_LIFE_DAYS)
    blended_factor = F.zeroifnull(
        F.col("usual") + (F.col("recent") - F.col("usual")) * decay
    )
    return (
        fires_df.join(
            _compute_weather_factors(weather_daily.filter(in_history_window), run_date),
            "city",
            "left",
        )
        .join(grouped_peaks.agg(F.avg("aqi").alias("base_aqi")), "city")
        .select(
            *CITY_DAY_KEY,
            "parameter",
            "base_aqi",
            blended_factor.alias("weather_factor"),
            clamp(projected_aqi(blended_factor), *AQI_BOUNDS).alias("aqi"),
        )
    )


def _compute_weather_factors(weather_daily: DataFrame, run_date: date) -> DataFrame:
    """Compute each city's long-term (`usual`) and `recent` weather factors in a single pass.

    A feature with no recent values is imputed with the city mean, falling back to the global mean.
    """
    is_recent = DateRange.ending(run_date, RECENT_DAYS).covers()
    columns = FEATURES.values()
    recent_aggs = (
        F.avg(F.when(is_recent, F.col(name))).alias(f"recent_{name}")
        for name in columns
    )
    city_stats_df = materialize(
        weather_daily.groupBy("city").agg(*map(spread_totals, columns), *recent_aggs)
    )
    global_stats = merge_column_stats(city_stats_df, columns)

    def compute_factor(means: dict[str, Column]) -> Column:
        return weather_factor(
            *(global_stats[name].scale(means[name]) for name in columns)
        )

    long_term_means = {
        n: global_stats[n].fill(F.try_divide(f"{n}.total", f"{n}.known"))
        for n in columns
    }
    recent_means = {
        name: F.coalesce(f"recent_{name}", long_term_means[name]) for name in columns
    }
    return city_stats_df.select(
        "city",
        compute_factor(long_term_means).alias("usual"),
        compute_factor(recent_means).alias("recent"),
    )
