"""Machine learning alternatives to the fixed weights and thresholds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberwind.jobs import learning
from emberwind.models.city_clusters import build_city_profiles, cluster_cities
from emberwind.models.impact_weights import fit_impact_weights
from emberwind.periods import DateRange, quarter_to_date, years_before
from emberwind.plans.aqi_forecast import HISTORY_YEARS
from emberwind.plans.daily_tables import DailyTables
from emberwind.queries import DEFAULT_RUN_DATE
from emberwind.sources.inputs import Inputs
from emberwind.storage.warehouse import Warehouse


def fit_fire_impact_weights(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate each city's AQI increase per fire and per acre from five years of history."""
    inputs = Inputs(spark, data_dir)
    training_range = DateRange(years_before(run_date, HISTORY_YEARS), run_date)
    return fit_impact_weights(
        inputs.read("aqi_daily"), inputs.read("fire_daily"), training_range
    )


def fire_day_classifier(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Train and save a fire probability model, then score the quarter to date."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    return learning.train_fire_day_classifier(
        inputs, warehouse, quarter_to_date(run_date)
    )


def next_day_aqi_model(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Train and save a next-day AQI model, then score the quarter to date."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    return learning.train_next_day_aqi(inputs, warehouse, quarter_to_date(run_date))


def city_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into three clusters by climate, air quality and fire activity."""
    return cluster_cities(
        build_city_profiles(DailyTables.read(Inputs(spark, data_dir)))
    )


def learned_two_stage_forecast(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Train and save models that forecast a year of fires, then per-pollutant AQI from them."""
    warehouse = Warehouse.at(spark, target)
    learning.issue_learned_forecast(Inputs(spark, data_dir), warehouse, run_date)
    return warehouse.read("learned_outlook")
