"""Feature engineering and training helpers shared by the ML models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.functions.logic import flag
from emberwind.schemas import CITY_DAY_KEY

WEATHER_SIGNALS = ("temp", "wind", "wet")
WEATHER_FEATURES = [*WEATHER_SIGNALS, *(f"{name}_unknown" for name in WEATHER_SIGNALS)]


def aggregate_weather_signals(weather_daily: DataFrame) -> DataFrame:
    """Return one row per city-day with maximum `temp` and `wind`, and `wet` (1 if it rained)."""
    return weather_daily.groupBy(*CITY_DAY_KEY).agg(
        F.max("temp_max").alias("temp"),
        F.max("wind_speed_10m_max").alias("wind"),
        (F.max("precipitation_sum") > 0).cast("double").alias("wet"),
    )


def weather_features() -> dict[str, Column]:
    """Build `WEATHER_FEATURES`: zero-filled signals, plus null flags so models learn the fill."""
    missing_indicators = {
        f"{name}_unknown": flag(F.isnull(name)) for name in WEATHER_SIGNALS
    }
    return {
        **{name: F.zeroifnull(name) for name in WEATHER_SIGNALS},
        **missing_indicators,
    }


def smoothed_mean(
    total: Column, count: Column, prior: Column | float, prior_weight: float
) -> Column:
    """Return the mean shrunk towards `prior`, which counts as `prior_weight` observations."""
    return (F.zeroifnull(total) + prior * prior_weight) / (
        F.zeroifnull(count) + prior_weight
    )


def fit(
    estimator: Estimator, training_df: DataFrame, feature_cols: Iterable[str]
) -> PipelineModel:
    """Fit an estimator on the given feature columns and the `label` column."""
    if training_df.isEmpty():
        raise ValueError("there are no examples to train on")
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(training_df)
