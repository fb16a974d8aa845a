"""Metrics for the latest-day, forecast and historical dashboards, in long format.

Each row holds one value: `dashboard` and `panel` identify where it is shown; `city` (null for all
cities), `period` and `category` are its dimensions; `metric` is its name.
Marts can contain duplicate city-days, so each is first deduplicated to its highest-AQI row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from emberwind.functions.air import HIGH_AQI
from emberwind.operators.picking import last_per_group
from emberwind.operators.rows import union_with_tag
from emberwind.plans.observed_marts import deduplicate_city_days
from emberwind.schemas import CITY_DAY_KEY

# Dimensions a panel can group by, with their data types.
_DIMENSIONS = {"city": "string", "period": "date", "category": "string"}
# History mart columns that the historical dashboard averages, sums, and counts days by.
_AVG_COLUMNS = ("temp_mean", "comfort_score", "avg_aqi")
_SUM_COLUMNS = """
    incident_count total_acres heat_wave_day high_wind_day high_uv_day
    high_incident_day high_wildfire_area_day
""".split()
_CATEGORY_COLUMNS = (
    "season",
    "weather_type",
    "aqi_label",
    "aqi_parameter",
    "daily_impact_tier",
)
_RISK_COLUMN = "wildfire_risk_score"


def build_extracts(realtime_df: DataFrame, forecast_df: DataFrame) -> DataFrame:
    """Build the latest-day and forecast metrics. A period is a day or the first day of a month."""
    extracts = {
        "latest_day": _build_latest_day_panels(realtime_df),
        "forecast": _forecast(forecast_df),
    }
    return union_with_tag(extracts, "dashboard")


def historical(mart_df: DataFrame) -> DataFrame:
    """Build the history mart metrics per month (yyyy-MM), per year (yyyy) and for 'all' time.

    City-days are pre-aggregated by month, then rolled up to years, all time and all cities.
    Day counts are aggregated separately from the measures, so each category holds only one value.
    """
    input_cols = [
        *_AVG_COLUMNS,
        *_SUM_COLUMNS,
        *_CATEGORY_COLUMNS,
        _RISK_COLUMN,
        "site_name",
        "days_in_aqi_parameter_type",
    ]
    days = deduplicate_city_days(mart_df.select(*CITY_DAY_KEY, *input_cols))
    days = days.withColumn("month", F.date_format("date", "yyyy-MM"))

    totals = {name: F.sum(name) for name in (*_AVG_COLUMNS, *_SUM_COLUMNS)}
    totals |= {f"{name}_days": F.count(name) for name in _AVG_COLUMNS}
    measures = {name: F.try_divide(name, f"{name}_days") for name in _AVG_COLUMNS}
    measures |= {name: F.col(name) for name in (*_SUM_COLUMNS, _RISK_COLUMN)}
    measure_map = F.map_from_arrays(F.lit(list(measures)), F.array(*measures.values()))
    monthly_df = days.groupBy("city", "month").agg(
        *(total.alias(name) for name, total in totals.items()),
        F.max(_RISK_COLUMN).alias(_RISK_COLUMN),
    )
    measures_df = (
        _roll_up_months(monthly_df)
        .agg(
            *(F.sum(name).alias(name) for name in totals),
            F.max(_RISK_COLUMN).alias(_RISK_COLUMN),
        )
        .select("city", "period", F.explode(measure_map).alias("metric", "value"))
        .withColumns({"panel": F.lit("measures"), "category": F.lit("all")})
    )

    category_map = F.map_from_arrays(
        F.lit(list(_CATEGORY_COLUMNS)), F.array(*_CATEGORY_COLUMNS)
    )
    categories_df = days.select(
        "city", "month", F.explode(category_map).alias("panel", "category")
    )
    day_counts_df = (
        _roll_up_months(
            categories_df.groupBy(*categories_df.columns).count(), "panel", "category"
        )
        .agg(F.sum("count").cast("double").alias("value"))
        .withColumn("metric", F.lit("days"))
    )
    columns = ["panel", "city", "period", "category", "metric", "value"]
    return measures_df.unionByName(day_counts_df).select(
        F.lit("historical").alias("dashboard"), *columns
    )


def _roll_up_months(monthly_df: DataFrame, *keys: str) -> GroupedData:
    """Group city-months by month, year and all time, both per city and across all cities."""
    return (
        monthly_df.withColumn(
            "period", F.explode(F.expr("array(month, left(month, 4), 'all')"))
        )
        .withColumn("city", F.explode(F.expr("array(city, NULL)")))
        .groupBy("city", "period", *keys)
    )


def _build_latest_day_panels(mart_df: DataFrame) -> DataFrame:
    order_by = ["avg_aqi", "parameter", "site_name", "latitude", "longitude"]
    air_category = "IF(avg_aqi IS NULL, 'No reading', aqi_label)"
    panels = {
        "overview": {"period": "date"},
        "cities": {"period": "date", "city": "city"},
        "air_categories": {"period": "date", "category": air_category},
        "weather_types": {"period": "date", "category": "weather_type"},
    }
    metrics = {
        "mean_temp": F.avg("temp_mean"),
        "max_temp": F.max("temp_max"),
        "max_wind": F.max("wind_speed_10m_max"),
        "max_uv": F.max("uv_index_max"),
        "mean_precipitation": F.avg("precipitation_sum"),
        "mean_comfort": F.avg("comfort_score"),
        **_shared_metrics("avg_aqi"),
    }
    return _aggregate_panels(
        last_per_group(mart_df, CITY_DAY_KEY, order_by), panels, metrics
    )


def _forecast(mart_df: DataFrame) -> DataFrame:
    month = "trunc(date, 'month')"
    panels = {
        "overview": {},
        "months": {"period": month},
        "cities": {"city": "city", "category": "area_impact_level"},
        "city_months": {"city": "city", "period": month},
        "seasons": {"category": "season"},
        "impact_tiers": {"category": "forecast_impact_tier"},
        "air_ranges": {"category": "IF(aqi IS NULL, 'No forecast', aqi_range)"},
        "pollutants": {"category": "coalesce(aqi_parameter, 'Unknown')"},
    }
    metrics = {
        "high_incident_days": F.sum("high_incident_day"),
        "extreme_risk_days": F.sum("extreme_risk_day"),
        **_shared_metrics("aqi"),
    }
    return _aggregate_panels(
        last_per_group(mart_df, CITY_DAY_KEY, ["aqi", "aqi_parameter"]), panels, metrics
    )


def _shared_metrics(aqi_col: str) -> dict[str, Column]:
    return {
        "city_days": F.count("*"),
        "mean_aqi": F.avg(aqi_col),
        "max_aqi": F.max(aqi_col),
        "bad_air_days": F.count_if(F.col(aqi_col) > HIGH_AQI),
        "incidents": F.sum("incident_count"),
        "acres": F.sum("total_acres"),
        "max_fire_risk": F.max("wildfire_risk_score"),
    }


def _aggregate_panels(
    days: DataFrame,
    panels: Mapping[str, Mapping[str, str]],
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Compute every metric for every panel in a single aggregation, dropping null values."""

    def build_group_key(panel: str) -> Column:
        dimensions = (
            F.expr(panels[panel].get(name, "NULL")).cast(data_type).alias(name)
            for name, data_type in _DIMENSIONS.items()
        )
        return F.struct(F.lit(panel).alias("panel"), *dimensions)

    keys = ["panel", *_DIMENSIONS]
    return (
        days.withColumn("cell", F.explode(F.array(*map(build_group_key, panels))))
        .groupBy(*(f"cell.{name}" for name in keys))
        .agg(*(metric.cast("double").alias(name) for name, metric in metrics.items()))
        .unpivot(keys, None, "metric", "value")
        .dropna(subset="value")
    )
