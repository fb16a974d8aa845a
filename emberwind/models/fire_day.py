"""Logistic regression for the probability of fire per city-day, from weather and fire history."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.models import features
from emberwind.operators.series import day_window
from emberwind.schemas import CITY_DAY_KEY

# Smoothing prior: the fire-day rate assumed for a city with no history, and its weight in days.
PRIOR_RATE, PRIOR_DAYS = 0.25, 5
ROLLING_WINDOW_DAYS = (7, 30, 90)

FEATURES = [
    "odds_ever",
    *(f"odds_{days}d" for days in ROLLING_WINDOW_DAYS),
    *features.WEATHER_FEATURES,
]


def build_examples(fire_daily: DataFrame, weather_daily: DataFrame) -> DataFrame:
    """Build labeled examples for the city-days that have both a fire count and weather data.

    Fire features use only earlier days, to avoid label leakage.
    """

    def cumulative_counts(days_ago: int) -> tuple[Column, Column]:
        """Return running counts of fire days and of all days, up to `days_ago` days back.

        Subtracting two running counts avoids computing a sliding window.
        """
        window = day_window(["city"], None, -days_ago)
        return F.zeroifnull(F.sum("label").over(window)), F.count("label").over(window)

    fire_days, total_days = cumulative_counts(1)
    rates = {
        "odds_ever": features.smoothed_mean(
            fire_days, total_days, PRIOR_RATE, PRIOR_DAYS
        )
    }
    for window_days in ROLLING_WINDOW_DAYS:
        older_fire_days, older_total_days = cumulative_counts(window_days + 1)
        rates[f"odds_{window_days}d"] = features.smoothed_mean(
            fire_days - older_fire_days,
            total_days - older_total_days,
            rates["odds_ever"],
            PRIOR_DAYS,
        )
    return (
        fire_daily.filter("incident_count IS NOT NULL")
        .select(
            *CITY_DAY_KEY, (F.col("incident_count") > 0).cast("double").alias("label")
        )
        .withColumns(rates)
        .withColumns({name: F.log(F.col(name) / (1 - F.col(name))) for name in rates})
        .join(features.aggregate_weather_signals(weather_daily), CITY_DAY_KEY)
        .withColumns(features.weather_features())
    )


def train(examples_df: DataFrame) -> PipelineModel:
    """Fit the model on the output of `build_examples`."""
    return features.fit(
        LogisticRegression(maxIter=25, regParam=1e-3, tol=1e-4), examples_df, FEATURES
    )


def score(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    """Return the actual outcome and the predicted fire `probability` for each example."""
    return model.transform(examples_df).select(
        *CITY_DAY_KEY,
        F.col("label").cast("boolean").alias("had_fire"),
        vector_to_array(F.col("probability"))[1].alias("probability"),
    )
