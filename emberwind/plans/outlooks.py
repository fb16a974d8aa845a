"""Transformations on issued forecasts, where a table may hold several versions for one date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberwind.functions import fire
from emberwind.functions.air import HIGH_AQI, aqi_range
from emberwind.functions.logic import nulls_last
from emberwind.operators.picking import last_per_group
from emberwind.operators.rows import union_all
from emberwind.plans.aqi_daily import compute_daily_peaks
from emberwind.schemas import CITY_DAY_KEY

ISSUE_DATE_COLUMN = "forecast_generated_at"


def get_latest_fire_forecast(fire_outlook: DataFrame) -> DataFrame:
    """Return the latest forecast per city and date. A null issue date counts as the latest."""
    return last_per_group(fire_outlook, CITY_DAY_KEY, nulls_last(ISSUE_DATE_COLUMN))


def get_latest_aqi_forecast(aqi_outlook: DataFrame) -> DataFrame:
    """Return the latest forecast per city, date and pollutant, like `get_latest_fire_forecast`."""
    # A city-day has only one row per issue date, so partitioning by city-day is safe and avoids
    # another shuffle in downstream joins.
    partitioned_df = aqi_outlook.repartition(*CITY_DAY_KEY)
    return last_per_group(
        partitioned_df, [*CITY_DAY_KEY, "parameter"], nulls_last(ISSUE_DATE_COLUMN)
    )


def compute_fire_revisions(fire_outlook: DataFrame) -> DataFrame:
    """Compute the change between consecutive forecast versions for each city-day."""
    risk_score = fire.forecast_risk_score(
        *map(F.col, ("incident_count", "total_acres", "max_acres"))
    )
    current_version = F.struct(
        F.col(ISSUE_DATE_COLUMN).alias("issued"),
        F.zeroifnull("incident_count").alias("incidents"),
        F.zeroifnull("total_acres").alias("acres"),
        risk_score.alias("risk"),
    )
    # A city-day has at most one row per issue date.
    version_window = Window.partitionBy(*CITY_DAY_KEY).orderBy(ISSUE_DATE_COLUMN)
    return (
        fire_outlook.filter(F.col("is_forecast") & F.isnotnull(ISSUE_DATE_COLUMN))
        .withColumn("this", current_version)
        .withColumn("previous", F.lag("this").over(version_window))
        .filter("previous IS NOT NULL")
        .selectExpr(
            *CITY_DAY_KEY,
            ISSUE_DATE_COLUMN,
            "previous.issued AS previous_generated_at",
            "this.incidents - previous.incidents AS incident_change",
            "this.acres - previous.acres AS acres_change",
            "this.risk AS risk_score",
            "previous.risk AS previous_risk_score",
        )
    )


def evaluate_aqi_accuracy(aqi_outlook: DataFrame, aqi_daily: DataFrame) -> DataFrame:
    """Compare AQI forecasts with observed daily peaks, per city, issue date and lead week."""
    lead_days = F.datediff("date", ISSUE_DATE_COLUMN)
    forecast, actual = F.col("forecast"), F.col("aqi")
    return (
        aqi_outlook.withColumnRenamed("aqi", "forecast")
        .filter(F.col("is_forecast") & forecast.isNotNull() & (lead_days > 0))
        .join(compute_daily_peaks(aqi_daily), CITY_DAY_KEY)
        .groupBy(
            "city",
            ISSUE_DATE_COLUMN,
            F.ceil(lead_days / 7).cast("int").alias("lead_week"),
        )
        .agg(
            F.count("*").alias("days"),
            F.avg(forecast).alias("forecast_mean"),
            F.avg(actual).alias("actual_mean"),
            F.avg(F.abs(forecast - actual)).alias("mae"),
            F.count_if(aqi_range(forecast) == aqi_range(actual)).alias("range_hits"),
            F.count_if((actual > HIGH_AQI) & (forecast <= HIGH_AQI)).alias(
                "missed_high_days"
            ),
            F.count_if((forecast > HIGH_AQI) & (actual <= HIGH_AQI)).alias(
                "false_alarms"
            ),
        )
    )


def build_early_warnings(
    fire_outlook: DataFrame, aqi_outlook: DataFrame, run_date: date
) -> DataFrame:
    """Return the next date and count of high-impact fire days and high-AQI days per city.

    Cities with no such days in their forecast are omitted.
    """
    is_future_forecast = F.col("is_forecast") & (F.col("date") > run_date)
    is_high_impact = (
        fire.daily_impact_tier(F.col("incident_count"), F.col("total_acres")) == "High"
    )
    fires_df = fire_outlook.filter(is_future_forecast).select(
        *CITY_DAY_KEY, ISSUE_DATE_COLUMN, is_high_impact.alias("on_fire")
    )
    aqi_df = aqi_outlook.filter(is_future_forecast).select(
        *CITY_DAY_KEY, ISSUE_DATE_COLUMN, "parameter", "aqi"
    )
    is_fire_day = F.col("on_fire")
    is_high_aqi = F.col("aqi") > HIGH_AQI
    forecast_date = F.col("date")
    return (
        union_all([get_latest_fire_forecast(fires_df), get_latest_aqi_forecast(aqi_df)])
        .groupBy(*CITY_DAY_KEY)
        .agg(F.bool_or(is_fire_day).alias("on_fire"), F.max("aqi").alias("aqi"))
        .groupBy("city")
        .agg(
            F.min(F.when(is_fire_day, forecast_date)).alias("next_fire_date"),
            F.min(F.when(is_high_aqi, forecast_date)).alias("next_air_date"),
            F.count_if(is_fire_day).alias("fire_days"),
            F.count_if(is_high_aqi).alias("air_days"),
            F.count_if(is_fire_day & is_high_aqi).alias("both_days"),
            F.max("aqi").alias("peak_aqi"),
        )
        .filter("fire_days > 0 OR air_days > 0")
    )
