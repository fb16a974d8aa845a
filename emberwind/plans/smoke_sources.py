"""Attribute each city's high-AQI days to the fires that may have caused them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwind.functions.air import HIGH_AQI
from emberwind.functions.geo import angle_between, bearing
from emberwind.operators.picking import first_per_group
from emberwind.plans import aqi_daily, weather_daily
from emberwind.plans.matching import perimeters_near_cities
from emberwind.schemas import CITY_DAY_KEY
from emberwind.storage.scratch import materialize

# A fire is a candidate source until RECENT_DAYS after discovery. It is upwind if its bearing is
# within UPWIND_DEGREES of the wind direction.
RECENT_DAYS = 7
UPWIND_DEGREES = 90


def attribute_smoke_sources(
    aqi_df: DataFrame,
    weather_df: DataFrame,
    perimeters_df: DataFrame,
    cities_df: DataFrame,
) -> DataFrame:
    """Summarize recent nearby fires for each high-AQI day and identify the largest upwind fire.

    Fires with multiple perimeters are deduplicated, keeping the largest perimeter.
    """
    high_aqi_days_df = materialize(_get_high_aqi_days(aqi_df, weather_df, cities_df))
    bbox_center = F.expr("(min_lat + max_lat) / 2"), F.expr("(min_lon + max_lon) / 2")
    # Explode each perimeter into one row per active date to turn a range join into an equi-join.
    active_dates = F.sequence("fire_date", F.date_add("fire_date", RECENT_DAYS))
    candidates_df = (
        perimeters_near_cities(perimeters_df, cities_df)
        .withColumn(
            "bearing", bearing(F.col("latitude"), F.col("longitude"), *bbox_center)
        )
        .withColumn("date", F.explode(active_dates))
        .withColumn("unnamed", F.when(F.isnull("irwin_id"), F.col("perimeter_id")))
        .select(
            *CITY_DAY_KEY,
            "irwin_id",
            "unnamed",
            "perimeter_id",
            "incident",
            "acres",
            "bearing",
        )
        .join(high_aqi_days_df.drop("aqi"), CITY_DAY_KEY)
    )
    largest_first = [F.isnull("acres"), -F.col("acres"), "perimeter_id"]
    is_upwind = (
        angle_between(F.col("bearing"), F.col("wind_direction")) < UPWIND_DEGREES
    )
    fire_summary_df = (
        first_per_group(
            candidates_df, [*CITY_DAY_KEY, "irwin_id", "unnamed"], largest_first
        )
        .groupBy(*CITY_DAY_KEY)
        .agg(
            F.count("*").alias("fires"),
            F.sum("acres").alias("total_acres"),
            F.count_if(is_upwind).alias("upwind"),
            F.min(
                F.when(is_upwind, F.struct(*largest_first, "incident", "acres"))
            ).alias("source"),
        )
    )
    return high_aqi_days_df.join(fire_summary_df, CITY_DAY_KEY, "left").selectExpr(
        *high_aqi_days_df.columns,
        "zeroifnull(fires) AS fires",
        "zeroifnull(total_acres) AS total_acres",
        "IF(wind_direction IS NULL, NULL, zeroifnull(upwind)) AS upwind_fires",
        *(
            f"source.{name} AS source_{name}"
            for name in ("perimeter_id", "incident", "acres")
        ),
    )


def _get_high_aqi_days(
    aqi_df: DataFrame, weather_df: DataFrame, cities_df: DataFrame
) -> DataFrame:
    wind_df = weather_df.selectExpr(
        *CITY_DAY_KEY,
        "latitude",
        "longitude",
        "wind_direction_10m_dominant AS wind_direction",
    )
    peaks_df = aqi_daily.compute_daily_peaks(aqi_df.filter(F.col("aqi") > HIGH_AQI))
    peaks_df = peaks_df.join(wind_df, CITY_DAY_KEY, "left")
    deduplicated_df = weather_daily.one_row_per_day(peaks_df).join(
        cities_df, "city", "left_semi"
    )
    return deduplicated_df.select(*CITY_DAY_KEY, "aqi", "wind_direction")
