"""Shared access to the three daily tables for marts, reports and models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.operators.rows import union_all
from emberwind.plans.aqi_daily import filter_measured
from emberwind.schemas import CITY_DAY_KEY, DAILY_TABLES
from emberwind.storage.warehouse import TableProvider


@dataclass(frozen=True)
class DailyTables:
    """The three daily tables, which most marts and reports read together."""

    weather: DataFrame
    aqi: DataFrame
    fire: DataFrame

    @classmethod
    def read(cls, provider: TableProvider) -> DailyTables:
        """Read the daily tables from an input folder or a warehouse."""
        return cls(*map(provider.read, DAILY_TABLES))

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return dict(zip(DAILY_TABLES, (self.weather, self.aqi, self.fire)))


def has_complete_weather() -> Column:
    """Return a predicate that checks a weather row has the values the marts require."""
    return F.expr("temp_mean IS NOT NULL AND precipitation_sum IS NOT NULL")


def combine_aqi_and_fire_days(aqi_daily: DataFrame, fire_daily: DataFrame) -> DataFrame:
    """Return the maximum `aqi`, `incident_count` and `total_acres` per city-day in either table."""
    max_aggs = (
        F.max(name).alias(name) for name in ("aqi", "incident_count", "total_acres")
    )
    return (
        union_all([filter_measured(aqi_daily), fire_daily])
        .groupBy(*CITY_DAY_KEY)
        .agg(*max_aggs)
    )
