"""Parsing of the configured cities, whose coordinates are manually entered strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwind.functions.geo import is_valid_coordinate
from emberwind.functions.numbers import to_number


def parse_locations(locations: DataFrame) -> DataFrame:
    """Parse each city's coordinates as numbers (null if unparseable) and add `is_valid`."""
    parsed_df = locations.select(
        "city",
        to_number(F.col("lat")).alias("latitude"),
        to_number(F.col("lon")).alias("longitude"),
    )
    return parsed_df.withColumn(
        "is_valid", is_valid_coordinate(F.col("latitude"), F.col("longitude"))
    )


def get_valid_cities(locations: DataFrame) -> DataFrame:
    """Return `city`, `latitude` and `longitude` for cities with valid coordinates."""
    return parse_locations(locations).filter("is_valid").drop("is_valid")
