"""Two-stage year-ahead forecast: fires from history and climate, then AQI per pollutant from fires.

Weather is unknown a year ahead, so the first stage trains on each city's monthly normals: its fire
activity in that calendar month and overall, and the month's typical temperature, wind and
precipitation. Fire normals are computed leave-one-out, excluding each example's own month, so the
model learns how well they generalize to unseen data. The second stage regresses a pollutant's AQI
deviation from the city's baseline on the deviations of fire activity and climate from theirs.

Both stages train on city-months weighted by day count, about a thirtieth of the daily rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwind.functions.numbers import clamp
from emberwind.models import features
from emberwind.models.features import WEATHER_SIGNALS, smoothed_mean
from emberwind.operators.rows import repartition_for_explode
from emberwind.operators.seasonal import forecast_days
from emberwind.periods import DateRange, years_before
from emberwind.plans.aqi_daily import compute_pollutant_peaks
from emberwind.plans.aqi_forecast import AQI_BOUNDS, HISTORY_YEARS
from emberwind.plans.daily_tables import DailyTables
from emberwind.session import run_concurrently
from emberwind.storage.scratch import materialize

FIRE_TARGETS = ("incident_count", "total_acres")
# City means shrink towards PRIOR_RATE and monthly means towards the city mean.
# PRIOR_DAYS is the weight of the prior in both cases.
PRIOR_RATE, PRIOR_DAYS = 0.05, 30

_ANOMALY_FEATURES = [f"{name}_anomaly" for name in WEATHER_SIGNALS]
_SEASONAL_FEATURES = ["season_sin", "season_cos"]
_CITY_MONTH_KEY = ["city", "month"]


@dataclass(frozen=True)
class TwoStageModel:
    """Fitted models keyed by target, and the per-city statistics they use as inputs."""

    predictors: dict[str, PipelineModel]
    normals: DataFrame
    pollutants: DataFrame
    run_date: date

    @classmethod
    def fit(cls, daily_tables: DailyTables, run_date: date) -> TwoStageModel:
        """Train both stages on the five years up to the run date; later rows are never read."""
        in_history = DateRange(years_before(run_date, HISTORY_YEARS), run_date).covers()
        fire_months = materialize(
            _aggregate_monthly_fires(daily_tables.fire.filter(in_history))
        )
        normals = materialize(
            _compute_monthly_normals(
                fire_months, daily_tables.weather.filter(in_history)
            )
        )
        observed = fire_months.join(normals, _CITY_MONTH_KEY)
        aqi_months = materialize(
            _aggregate_monthly_aqi(daily_tables.aqi.filter(in_history), observed)
        )
        *fire_models, aqi_model = run_concurrently(
            normals.sparkSession,
            *(partial(_fit_fire_model, observed, target) for target in FIRE_TARGETS),
            partial(_fit_aqi_model, aqi_months),
        )
        pollutants = aqi_months.groupBy("city", "parameter").agg(
            F.first("usual").alias("usual")
        )
        predictors = {**dict(zip(FIRE_TARGETS, fire_models)), "aqi": aqi_model}
        return cls(predictors, normals, pollutants, run_date)

    def forecast(self) -> DataFrame:
        """Return a one-year daily forecast for each city with fire history.

        Each city-day has one row per measured pollutant, or a single row if there are none.
        """
        monthly_df = self.normals
        for target in FIRE_TARGETS:
            fire_features = _fire_features(target, leave_own_month_out=False)
            monthly_df = self._predict(target, monthly_df.withColumns(fire_features))
        aqi_inputs = monthly_df.join(self.pollutants, "city", "left").withColumns(
            _centered_aqi_predictors()
        )
        aqi = clamp(F.col("usual.aqi") + F.col("aqi"), *AQI_BOUNDS)
        monthly_df = self._predict("aqi", aqi_inputs).select(
            *_CITY_MONTH_KEY,
            *(F.round(target, 3).alias(target) for target in FIRE_TARGETS),
            "parameter",
            F.round(aqi, 2).alias("aqi"),
        )
        daily_df = forecast_days(
            repartition_for_explode(monthly_df, _CITY_MONTH_KEY), self.run_date
        )
        generated_at = F.lit(self.run_date).alias("forecast_generated_at")
        return daily_df.select(
            "city",
            "date",
            "horizon_day",
            *FIRE_TARGETS,
            "parameter",
            "aqi",
            generated_at,
        )

    def _predict(self, target: str, df: DataFrame) -> DataFrame:
        predictions = self.predictors[target].transform(df)
        return predictions.withColumnRenamed("prediction", target).drop("features")


def _year_and_month() -> list[Column]:
    return [F.year("date").alias("year"), F.month("date").alias("month")]


def _aggregate_monthly_fires(fire_daily: DataFrame) -> DataFrame:
    """Return the number of `days` and the daily mean of each target per city, year and month."""
    means = (F.avg(F.greatest(name, F.lit(0))).alias(name) for name in FIRE_TARGETS)
    return fire_daily.groupBy("city", *_year_and_month()).agg(
        F.count("*").alias("days"), *means
    )


def _compute_monthly_normals(
    fire_months: DataFrame, weather_daily: DataFrame
) -> DataFrame:
    """Return monthly and overall fire totals and climate features, in twelve rows per city."""
    totals = {
        "days": F.col("days"),
        **{name: F.col(name) * F.col("days") for name in FIRE_TARGETS},
    }
    fire_totals = fire_months.groupBy(*_CITY_MONTH_KEY).agg(
        *(F.sum(total).alias(f"month_{name}") for name, total in totals.items())
    )
    climate = (
        features.aggregate_weather_signals(weather_daily)
        .groupBy("city", F.month("date").alias("month"))
        .agg(*(F.avg(name).alias(name) for name in WEATHER_SIGNALS))
    )
    city_window = Window.partitionBy("city")
    angle = F.col("month") * (2 * math.pi / 12)
    derived_columns = {
        **{f"city_{name}": F.sum(f"month_{name}").over(city_window) for name in totals},
        **{
            f"{n}_anomaly": F.zeroifnull(F.col(n) - F.avg(n).over(city_window))
            for n in WEATHER_SIGNALS
        },
        "season_sin": F.sin(angle),
        "season_cos": F.cos(angle),
    }
    return (
        fire_months.select("city")
        .distinct()
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(fire_totals, _CITY_MONTH_KEY, "left")
        .join(climate, _CITY_MONTH_KEY, "left")
        .withColumns(derived_columns)
    )


def _fire_features(target: str, leave_own_month_out: bool) -> dict[str, Column]:
    excluded_days = F.col("days") if leave_own_month_out else F.lit(0)
    excluded_total = excluded_days * F.col(target) if leave_own_month_out else F.lit(0)

    def smoothed_normal(scope: str, prior: Column | float) -> Column:
        total = F.col(f"{scope}_{target}") - excluded_total
        days = F.col(f"{scope}_days") - excluded_days
        return smoothed_mean(total, days, prior, PRIOR_DAYS)

    city_normal = smoothed_normal("city", PRIOR_RATE)
    return {
        "city_normal": F.log(city_normal),
        "month_lift": F.log(smoothed_normal("month", city_normal) / city_normal),
    }


def _fit_fire_model(observed: DataFrame, target: str) -> PipelineModel:
    """Fit a Poisson regression for a month's fire activity relative to its city's normal."""
    feature_cols = ["month_lift", *_ANOMALY_FEATURES, *_SEASONAL_FEATURES]
    examples_df = observed.withColumns(
        _fire_features(target, leave_own_month_out=True)
    ).select(F.col(target).alias("label"), "days", "city_normal", *feature_cols)
    estimator = GeneralizedLinearRegression(
        family="poisson",
        offsetCol="city_normal",
        weightCol="days",
        regParam=0.01,
        tol=1e-3,
    )
    return features.fit(estimator, materialize(examples_df), feature_cols)


def _aqi_predictors() -> dict[str, Column]:
    fire_predictors = {name: F.log1p(name) for name in FIRE_TARGETS}
    return {**fire_predictors, **{name: F.col(name) for name in _ANOMALY_FEATURES}}


def _aggregate_monthly_aqi(aqi_daily: DataFrame, observed: DataFrame) -> DataFrame:
    """Return the mean `aqi` and its predictors per city, pollutant, year and month.

    The `usual` struct holds their baselines: day-weighted means per city and pollutant.
    """
    series_keys = ["city", "parameter"]
    monthly_df = (
        compute_pollutant_peaks(aqi_daily)
        .groupBy(*series_keys, *_year_and_month())
        .agg(
            F.count("*").alias("days"),
            F.avg(clamp(F.col("aqi"), *AQI_BOUNDS)).alias("aqi"),
        )
        .join(observed.drop("days"), ["city", "year", "month"], "left")
    )
    window = Window.partitionBy(*series_keys)
    days = F.col("days")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * days).over(window) / F.sum(
            F.when(value.isNotNull(), days)
        ).over(window)

    values = {"aqi": F.col("aqi"), **_aqi_predictors()}
    baselines = F.struct(
        *(weighted_mean(value).alias(name) for name, value in values.items())
    )
    return monthly_df.select(*series_keys, "days", *values, baselines.alias("usual"))


def _centered_aqi_predictors() -> dict[str, Column]:
    return {
        f"{name}_excess": F.zeroifnull(value - F.col(f"usual.{name}"))
        for name, value in _aqi_predictors().items()
    }


def _fit_aqi_model(aqi_months: DataFrame) -> PipelineModel:
    centered_predictors = _centered_aqi_predictors()
    examples_df = aqi_months.withColumns(
        {**centered_predictors, "label": F.col("aqi") - F.col("usual.aqi")}
    )
    estimator = LinearRegression(solver="normal", weightCol="days", regParam=0.01)
    return features.fit(estimator, examples_df, centered_predictors)
