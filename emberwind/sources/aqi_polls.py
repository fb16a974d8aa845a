"""Parsing of current air quality polls. Each body is an array with one observation per pollutant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from emberwind.functions.dates import parse_iso_date
from emberwind.schemas import DOUBLE, TEXT, struct_of
from emberwind.sources.deliveries import accepted, inspect_deliveries

BODY_SCHEMA = ArrayType(struct_of(DateObserved=TEXT, ParameterName=TEXT, AQI=DOUBLE))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed `payload` and, for invalid responses, a rejection `reason`."""
    return inspect_deliveries(responses, BODY_SCHEMA)


def parse_observations(responses: DataFrame, distinct: bool = False) -> DataFrame:
    """Return one typed row per observation in each valid response.

    If `distinct` is set, deduplicate responses first. Aggregations that select a single top row
    do not need that shuffle.
    """
    valid_df = accepted(validate_responses(responses))
    valid_df = valid_df.dropDuplicates(["response_id"]) if distinct else valid_df
    return valid_df.select(
        "*", F.posexplode("payload").alias("position", "item")
    ).select(
        "response_id",
        "position",
        "city",
        "fetched_at",
        parse_iso_date(F.trim("item.DateObserved")).alias("date"),
        F.col("item.ParameterName").alias("parameter"),
        F.col("item.AQI").alias("aqi"),
    )


def get_poll_peaks(responses: DataFrame) -> DataFrame:
    """Return each valid response's maximum `aqi` and the first pollutant with that value.

    Duplicate responses are kept.
    """
    max_aqi = F.array_max("payload.AQI")
    peak_position = F.array_position("payload.AQI", max_aqi).cast("int")
    return accepted(validate_responses(responses)).select(
        "response_id",
        "city",
        "fetched_at",
        max_aqi.alias("aqi"),
        F.get("payload.ParameterName", peak_position - 1).alias("parameter"),
    )
