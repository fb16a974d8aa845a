"""Year-ahead fire forecast, with its seasonal profiles and backtests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.functions.numbers import stable_round
from emberwind.operators import seasonal
from emberwind.operators.seasonal import SeasonalModel
from emberwind.periods import forecast_window, training_window
from emberwind.schemas import CITY_DAY_KEY, FIRE_LABELS, FIRE_MEASURES, FIRE_OUTLOOK

WEIGHT_STEP_PERCENT = 5
ERROR_TOLERANCE = 1e-9


def forecast(fire_daily: DataFrame, run_date: date) -> DataFrame:
    """Forecast one year of daily measures and labels per city, tagged with the run date.

    Rows after the run date only affect the labels, so a city with no other rows gets zeros.
    """
    return (
        _build_seasonal_model(fire_daily, run_date)
        .forecast(month_labels(fire_daily, run_date))
        .withColumns(
            {"is_forecast": F.lit(True), "forecast_generated_at": F.lit(run_date)}
        )
        .select(*FIRE_OUTLOOK.names)
    )


def actual_and_forecast_sql(actual_table: str, forecast_table: str) -> str:
    """Build a SQL query that unions observed and forecast rows using the forecast schema."""
    shared_columns = ", ".join([*FIRE_MEASURES[1:], *FIRE_LABELS])
    return f"""
        SELECT {", ".join(FIRE_OUTLOOK.names)} FROM {forecast_table}
        UNION ALL
        SELECT date, city, CAST(incident_count AS DOUBLE), {shared_columns}, false, 0, NULL FROM {actual_table}
    """


def month_labels(fire_daily: DataFrame, run_date: date) -> DataFrame:
    """Return the forecast's incident, agency and source labels per city and calendar month."""
    recent_df = fire_daily.filter(F.col("date") >= training_window(run_date).first)
    return seasonal.compute_month_labels(recent_df, ["city"], FIRE_LABELS)


def month_profile(fire_daily: DataFrame, run_date: date) -> DataFrame:
    """Return the component means and blended level per city, measure and calendar month."""
    blend_columns = {
        f"{name}_blend": seasonal.blended_level(name) for name in FIRE_MEASURES
    }
    stat_names = ["level", "month_mean", "prev_year_mean", "blend"]
    return (
        _build_seasonal_model(fire_daily, run_date)
        .month_profile()
        .withColumns(blend_columns)
        .select("city", "month", "days", _unpivot_measures(*stat_names))
        .select("city", "measure", "month", "days", *stat_names)
    )


def day_profile(fire_daily: DataFrame, run_date: date) -> DataFrame:
    """Return each measure's mean per city and day of year, absolute and relative to its month."""
    return _build_seasonal_model(fire_daily, run_date).day_profile()


def compute_yoy_scale(fire_daily: DataFrame, run_date: date) -> DataFrame:
    """Compare the last 90 days with the same period a year earlier, per city and measure."""
    levels_df = _build_seasonal_model(fire_daily, run_date).levels()
    return levels_df.select(
        "city", _unpivot_measures("current_mean", "previous_mean", "scale")
    )


def backtest(fire_daily: DataFrame, as_of: date) -> DataFrame:
    """Compute errors per city and measure for the `as_of` forecast and a flat-mean baseline."""
    forecast_columns = {
        f"{name}_forecast": seasonal.prediction(name) for name in FIRE_MEASURES
    }
    error = F.col("forecast") - F.col("actual")
    return (
        _join_terms_with_actuals(fire_daily, as_of, FIRE_MEASURES)
        .withColumns(forecast_columns)
        .select("city", _unpivot_measures("forecast", "actual", "level"))
        .withColumn("forecast", stable_round(F.col("forecast"), seasonal.DECIMALS))
        .groupBy("city", "measure")
        .agg(
            F.count("*").alias("days"),
            F.avg("forecast").alias("forecast_mean"),
            F.avg("actual").alias("actual_mean"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(F.col("level") - F.col("actual"))).alias("flat_mae"),
        )
    )


def evaluate_blend_weights(fire_daily: DataFrame, as_of: date) -> DataFrame:
    """Backtest the incident count forecast for each candidate weight on the prior-year level."""
    weights = F.sequence(F.lit(0), F.lit(100), F.lit(WEIGHT_STEP_PERCENT))
    predicted = seasonal.prediction("incident_count", F.col("weight_percent") / 100)
    error = F.col("error")
    errors_df = (
        _join_terms_with_actuals(fire_daily, as_of, ["incident_count"])
        .withColumn("weight_percent", F.explode(weights))
        .withColumn("error", predicted - F.col("incident_count_actual"))
        .groupBy("weight_percent")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )
    # There are only 21 rows (one per weight), so it is safe to collect them into an array.
    best_trials = F.filter(
        "trials", lambda trial: trial["rmse"] <= F.col("lowest") + ERROR_TOLERANCE
    )
    return (
        errors_df.agg(
            F.collect_list(F.struct("*")).alias("trials"), F.min("rmse").alias("lowest")
        )
        .select(
            F.array_min(best_trials["weight_percent"]).alias("best"), F.inline("trials")
        )
        .withColumn("is_best", F.col("weight_percent") == F.col("best"))
        .drop("best")
    )


def _unpivot_measures(*stat_names: str) -> Column:
    """Build a generator expression that unpivots `<measure>_<stat>` into one row per `measure`."""

    def build_measure_struct(measure: str) -> Column:
        stat_columns = (F.col(f"{measure}_{stat}").alias(stat) for stat in stat_names)
        return F.struct(F.lit(measure).alias("measure"), *stat_columns)

    return F.inline(F.array(*map(build_measure_struct, FIRE_MEASURES)))


def _build_seasonal_model(
    fire_daily: DataFrame, run_date: date, measures: Sequence[str] = FIRE_MEASURES
) -> SeasonalModel:
    return SeasonalModel(fire_daily, ["city"], measures, run_date)


def _join_terms_with_actuals(
    fire_daily: DataFrame, as_of: date, measures: Sequence[str]
) -> DataFrame:
    actual_columns = (
        F.zeroifnull(name).cast("double").alias(f"{name}_actual") for name in measures
    )
    actuals_df = fire_daily.filter(forecast_window(as_of).covers()).select(
        *CITY_DAY_KEY, *actual_columns
    )
    return (
        _build_seasonal_model(fire_daily, as_of, measures)
        .terms()
        .join(actuals_df, CITY_DAY_KEY)
    )
