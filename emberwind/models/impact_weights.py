"""Per-city least-squares estimates of the AQI increase per fire and per acre burned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwind.periods import DateRange
from emberwind.plans.aqi_daily import compute_daily_peaks
from emberwind.schemas import CITY_DAY_KEY

# A fit needs at least this many days, and fire count and acres must not be nearly collinear.
MIN_DAYS = 30
MAX_SQUARED_CORRELATION = 0.9999


def fit_impact_weights(
    aqi_daily: DataFrame, fire_daily: DataFrame, days: DateRange
) -> DataFrame:
    """Fit `base_aqi + incident_weight * fires + acre_weight * acres` per city and report its RMSE.

    With two predictors the normal equations have a closed-form solution in terms of covariances,
    so one aggregation fits all cities. Cities with insufficient or degenerate data get nulls.
    """
    examples_df = (
        fire_daily.filter(days.covers())
        .select(
            *CITY_DAY_KEY,
            F.zeroifnull("incident_count").alias("fires"),
            F.zeroifnull("total_acres").alias("acres"),
        )
        .join(compute_daily_peaks(aqi_daily), CITY_DAY_KEY)
    )
    moments = examples_df.groupBy("city").agg(
        F.count("*").alias("days"),
        F.expr("min(fires) < max(fires) AND min(acres) < max(acres)").alias(
            "both_vary"
        ),
        *(F.avg(name).alias(f"mean_{name}") for name in ("fires", "acres", "aqi")),
        *(F.var_pop(name).alias(f"var_{name}") for name in ("fires", "acres", "aqi")),
        F.covar_pop("fires", "acres").alias("fires_acres"),
        F.covar_pop("fires", "aqi").alias("fires_aqi"),
        F.covar_pop("acres", "aqi").alias("acres_aqi"),
    )
    var_product = F.expr("var_fires * var_acres")
    covar_squared = F.expr("fires_acres * fires_acres")
    can_fit = (
        (F.col("days") >= MIN_DAYS)
        & F.col("both_vary")
        & (covar_squared <= MAX_SQUARED_CORRELATION * var_product)
    )
    weights = moments.withColumn(
        "divisor", F.when(can_fit, var_product - covar_squared)
    ).selectExpr(
        "*",
        "try_divide(fires_aqi * var_acres - acres_aqi * fires_acres, divisor) AS incident_weight",
        "try_divide(acres_aqi * var_fires - fires_aqi * fires_acres, divisor) AS acre_weight",
    )
    return weights.selectExpr(
        "city",
        "days",
        "mean_aqi - incident_weight * mean_fires - acre_weight * mean_acres AS base_aqi",
        "incident_weight",
        "acre_weight",
        "sqrt(abs(var_aqi - incident_weight * fires_aqi - acre_weight * acres_aqi)) AS rmse",
    )
