"""Queries that parse raw feeds into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from emberwind.plans import weather_daily
from emberwind.sources import aqi_polls, fire_pages, monitors, weather
from emberwind.sources.inputs import Inputs
from emberwind.storage.scratch import create_scratch_folder
from emberwind.storage.warehouse import Warehouse


def monitor_file_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw monitor lines back to daily text files and parse them into valid readings."""
    scratch_dir = create_scratch_folder(spark).path
    monitors.write_monitor_files(
        Inputs(spark, data_dir).read("monitor_lines"), scratch_dir
    )
    lines_df = monitors.read_monitor_files(spark, scratch_dir, monitors.PART_FILE_GLOB)
    return monitors.valid_readings(lines_df)


def aqi_observation_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid AQI poll responses into one row per pollutant observation."""
    return aqi_polls.parse_observations(
        Inputs(spark, data_dir).read("aqi_responses"), distinct=True
    )


def weather_response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid weather response, archive or recent, into one row per day."""
    return weather.extract_daily_weather(
        Inputs(spark, data_dir).read("weather_responses"), distinct=True
    )


def fire_history_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid fire history pages into one row per feature."""
    return fire_pages.extract_history_features(
        Inputs(spark, data_dir).read("fire_history_pages")
    )


def fire_current_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid polled fire pages into one row per feature, with name and discovery date."""
    parsed_df = fire_pages.parse_current_pages(
        Inputs(spark, data_dir).read("fire_current_pages")
    )
    features_df = fire_pages.extract_current_features(
        fire_pages.deduplicate_pages(parsed_df)
    )
    return features_df.drop("request_date", "discovered_ms")


def weather_revision_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every revision of each polled weather day with its validity interval."""
    revisions_df = weather_daily.build_revision_history(
        Inputs(spark, data_dir).read("weather_responses")
    )
    return Warehouse.at(spark, target).store("weather_revisions", revisions_df)


def aqi_poll_weather_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each AQI poll to the latest weather for its city as of the poll's fetch time."""
    response_dfs = map(
        Inputs(spark, data_dir).read, ("aqi_responses", "weather_responses")
    )
    return weather_daily.join_weather_as_of_polls(*response_dfs)
