"""Fire perimeters, represented as bounding boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwind.functions.dates import epoch_ms_to_date


def with_fire_date(perimeters: DataFrame) -> DataFrame:
    """Add `fire_date`, the UTC discovery date, or null if it is unknown."""
    return perimeters.withColumn("fire_date", epoch_ms_to_date(F.col("discovered_ms")))


def get_valid_perimeters(perimeters: DataFrame) -> DataFrame:
    """Keep perimeters whose bounds are valid coordinates with min <= max, and add `fire_date`."""
    return with_fire_date(perimeters).filter(
        "min_lon >= -180 AND min_lon <= max_lon AND max_lon <= 180 "
        "AND min_lat >= -90 AND min_lat <= max_lat AND max_lat <= 90"
    )
