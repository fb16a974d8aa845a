"""Data quality queries for missing, duplicate or invalid data in feeds and stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberwind.jobs import ingest
from emberwind.periods import backfill_window
from emberwind.plans import reconciliation, schema_drift, weather_daily
from emberwind.plans.daily_tables import DailyTables
from emberwind.queries import DEFAULT_RUN_DATE
from emberwind.schemas import DAILY_TABLES, OUTLOOK_TABLES
from emberwind.sources.inputs import Inputs
from emberwind.sources.locations import get_valid_cities
from emberwind.storage.warehouse import Warehouse


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each JSON feed's fields by day and value type, flagging new fields."""
    inputs = Inputs(spark, data_dir)
    return schema_drift.profile_field_types(
        {feed: inputs.read(feed) for feed in schema_drift.RECORD_SPECS}
    )


def weather_backfill_plan(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List each city's five yearly archive requests with their completion status."""
    inputs = Inputs(spark, data_dir)
    cities_df = get_valid_cities(inputs.read("locations"))
    return weather_daily.build_backfill_plan(
        cities_df, inputs.read("weather_responses"), run_date
    )


def _read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return {name: inputs.read(name) for name in (*DAILY_TABLES, *OUTLOOK_TABLES)}
