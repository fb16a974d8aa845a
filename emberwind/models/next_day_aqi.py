"""Linear regression for next-day AQI, from a city's recent air quality, fires and weather."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwind.functions.numbers import clamp
from emberwind.models import features
from emberwind.operators.series import day_window
from emberwind.plans.aqi_forecast import AQI_BOUNDS
from emberwind.plans.daily_tables import DailyTables, combine_aqi_and_fire_days
from emberwind.schemas import CITY_DAY_KEY

# Feature name -> (signal, window length in days, or None for all history).
# Each window ends on the day before the predicted day.
ROLLING_MEAN_SPECS = {
    "aqi_1d": ("level", 1),
    "aqi_3d": ("level", 3),
    "aqi_14d": ("level", 14),
    "aqi_ever": ("level", None),
    "fires_1d": ("fires", 1),
    "fires_3d": ("fires", 3),
    "burnt_1d": ("burnt", 1),
    "burnt_3d": ("burnt", 3),
}
FEATURES = [*ROLLING_MEAN_SPECS, *features.WEATHER_FEATURES]


def examples(daily_tables: DailyTables) -> DataFrame:
    """Build labeled examples for the city-days with an AQI on both that day and the previous day.

    All features are available by the end of the previous day.
    """
    signals = {
        "level": clamp(F.col("aqi"), *AQI_BOUNDS),
        "fires": F.log1p(F.greatest("incident_count", F.lit(0))),
        "burnt": F.log1p(F.greatest("total_acres", F.lit(0))),
    }
    rolling_means = {
        name: F.avg(signal).over(
            day_window(["city"], None if days is None else 1 - days, 0)
        )
        for name, (signal, days) in ROLLING_MEAN_SPECS.items()
    }
    return (
        combine_aqi_and_fire_days(daily_tables.aqi, daily_tables.fire)
        .join(
            features.aggregate_weather_signals(daily_tables.weather),
            CITY_DAY_KEY,
            "left",
        )
        .withColumns({**signals, **features.weather_features()})
        .withColumns(
            {
                **rolling_means,
                "actual_aqi": F.max("aqi").over(day_window(["city"], 1, 1)),
            }
        )
        .dropna(subset=["aqi", "actual_aqi"])
        .select(
            "city",
            F.date_add("date", 1).alias("date"),
            "actual_aqi",
            clamp(F.col("actual_aqi"), *AQI_BOUNDS).alias("label"),
            *FEATURES,
        )
    )


def train(examples_df: DataFrame) -> PipelineModel:
    """Fit the model on the output of `examples` in a single pass."""
    return features.fit(
        LinearRegression(solver="normal", regParam=0.01), examples_df, FEATURES
    )


def score(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    """Return the actual and predicted AQI for each example."""
    predicted_aqi = clamp(F.col("prediction"), *AQI_BOUNDS).alias("predicted_aqi")
    return model.transform(examples_df).select(
        *CITY_DAY_KEY, "actual_aqi", predicted_aqi
    )
