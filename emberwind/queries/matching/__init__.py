"""Queries that match monitors and fires to cities and to each other."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberwind.plans import events, smoke_sources
from emberwind.queries import DEFAULT_RUN_DATE
from emberwind.sources.inputs import Inputs
from emberwind.sources.locations import get_valid_cities


def large_fire_smoke_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare AQI within 60 km of each large fire for the three days before and from discovery."""
    inputs = Inputs(spark, data_dir)
    return events.compute_smoke_impact(
        inputs.read("fire_perimeters"), inputs.read("monitor_lines")
    )


def fire_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each perimeter to a complex of remapped and adjacent fires."""
    return events.assign_fire_complexes(Inputs(spark, data_dir).read("fire_perimeters"))


def regional_smoke_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of poor air quality spanning neighbouring cities and consecutive days."""
    return events.find_smoke_episodes(*_read_with_cities(spark, data_dir, "aqi_daily"))


def smoke_source_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each city-day with unhealthy AQI to recent nearby fires and the largest one upwind."""
    daily_dfs = map(Inputs(spark, data_dir).read, ("aqi_daily", "weather_daily"))
    return smoke_sources.attribute_smoke_sources(
        *daily_dfs, *_read_with_cities(spark, data_dir, "fire_perimeters")
    )


def _read_with_cities(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.read(table_name), get_valid_cities(inputs.read("locations"))
