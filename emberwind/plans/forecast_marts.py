"""Forecast mart that joins the latest fire and AQI forecasts and adds per-city aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberwind.functions import air, fire
from emberwind.functions.dates import season
from emberwind.plans.outlooks import (
    ISSUE_DATE_COLUMN,
    get_latest_aqi_forecast,
    get_latest_fire_forecast,
)
from emberwind.schemas import CITY_DAY_KEY, FIRE_LABELS, FIRE_MEASURES

# Feature columns published by the mart, in output order.
OUTPUT_FEATURE_COLUMNS = """
    city date season incident_count total_acres max_acres
    most_common_incident most_common_agency most_common_source
    wildfire_risk_score aqi aqi_parameter aqi_range
""".split()


def forecast_features(fire_outlook: DataFrame, aqi_outlook: DataFrame) -> DataFrame:
    """Left join the latest fire and per-pollutant AQI forecasts; add season, risk and AQI range."""
    latest_fire_df = get_latest_fire_forecast(
        fire_outlook.select(
            *CITY_DAY_KEY, *FIRE_MEASURES, *FIRE_LABELS, ISSUE_DATE_COLUMN
        )
    )
    aqi_aliases = (
        f"{name} AS aqi_{name}"
        for name in ("parameter", "is_forecast", ISSUE_DATE_COLUMN)
    )
    latest_aqi_df = get_latest_aqi_forecast(aqi_outlook).selectExpr(
        *CITY_DAY_KEY, "aqi", *aqi_aliases
    )
    risk_score = fire.forecast_risk_score(
        *map(F.col, ("incident_count", "total_acres", "max_acres"))
    )
    derived_columns = {
        "season": season("date"),
        "wildfire_risk_score": risk_score,
        "aqi_range": air.aqi_range(F.col("aqi")),
    }
    return (
        latest_fire_df.withColumnRenamed(
            ISSUE_DATE_COLUMN, f"wildfire_{ISSUE_DATE_COLUMN}"
        )
        .join(latest_aqi_df, CITY_DAY_KEY, "left")
        .withColumns(derived_columns)
    )


def forecast_analytics(features: DataFrame) -> DataFrame:
    """Build the forecast mart with daily flags, impact tiers and per-city aggregates on each row.

    A day with two pollutants counts twice in the sums. A city has at most one row per date and
    issue date, which bounds the size of its window partition.
    """
    city_window = Window.partitionBy("city")
    flag_names = ("high_incident_day", "high_wildfire_area_day", "high_aqi_day")
    flag_counts = {f"{name}s": F.sum(name).over(city_window) for name in flag_names}
    summary_columns = {
        "forecast_days": F.max("day_number").over(city_window),
        **flag_counts,
        "aqi_parameter_types": F.size(
            F.collect_set("aqi_parameter").over(city_window)
        ).cast("bigint"),
        "days_in_aqi_parameter_types": F.count("*").over(city_window),
        "wildfire_incident_source": F.max("most_common_incident").over(city_window),
        "peak_risk": F.max("wildfire_risk_score").over(city_window),
    }
    impact_level = fire.area_impact_level(*map(F.col, (*flag_counts, "peak_risk")))
    return (
        add_daily_flags(features.repartition("city"))
        .withColumn(
            "day_number",
            F.dense_rank().over(city_window.orderBy("date")).cast("bigint"),
        )
        .withColumns(summary_columns)
        .withColumn("area_impact_level", impact_level)
        .drop("day_number", "peak_risk")
    )


def add_daily_flags(features: DataFrame) -> DataFrame:
    """Select the output features and add the daily fire flags, smoke flags and impact tier."""
    incidents, acres, risk_score = map(
        F.col, ("incident_count", "total_acres", "wildfire_risk_score")
    )
    return features.select(*OUTPUT_FEATURE_COLUMNS).withColumns(
        {
            **fire.fire_flags(incidents, acres),
            **fire.smoke_flags(F.col("aqi"), risk_score),
            "forecast_impact_tier": fire.forecast_impact_tier(
                incidents, acres, risk_score
            ),
        }
    )
