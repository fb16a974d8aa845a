"""Track individual fires across polls to measure reporting delay and growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwind.functions.dates import epoch_micros, is_in_revision_window, time_bucket
from emberwind.schemas import CITY_DAY_KEY
from emberwind.sources.fire_pages import extract_current_features, parse_current_pages

_FIRE_KEY_COLUMNS = ["city", "incident_name", "discovered_ms"]
_MICROS_PER_HOUR = 3_600_000_000
_BLOCK_MINUTES = 60


def extract_fire_observations(pages_df: DataFrame) -> DataFrame:
    """Extract all fire observations that have a discovery date.

    `is_timely` marks those fetched within the revision window, when a refresh could still use them.
    """
    return (
        extract_current_features(parse_current_pages(pages_df))
        .withColumnRenamed("fire_date", "date")
        .filter("date IS NOT NULL")
        .withColumn("is_timely", is_in_revision_window("date", F.col("fetched_at")))
    )


def summarize_timeliness(fires_df: DataFrame) -> DataFrame:
    """Count the `live_fires` rows inside and outside the two-day refresh window, per city-day."""
    return fires_df.groupBy(*CITY_DAY_KEY).agg(
        F.count_if("is_timely").alias("timely_fires"),
        F.count_if(~F.col("is_timely")).alias("late_fires"),
        F.zeroifnull(F.sum("timely_acres")).alias("timely_acres"),
    )


def compute_fire_growth(pages_df: DataFrame) -> DataFrame:
    """Return one row per fire with its poll count, reporting delay, sizes and growth rates.

    A poll groups all observations with the same fetch time, and its size is their maximum acreage.
    Growth is measured in acres per day between consecutive polls with a non-null size. Polls are
    pre-aggregated into hourly buckets so that no window partition holds all polls of a fire.
    """
    size = F.struct(epoch_micros(F.col("fetched_at")).alias("micros"), "acres")
    size = F.when(F.isnotnull("acres"), size)
    null_rate = F.lit(None).cast("double")
    polls_df = (
        extract_fire_observations(pages_df)
        .groupBy(*_FIRE_KEY_COLUMNS, "fetched_at")
        .agg(F.max("acres").alias("acres"))
    )
    segments_df = polls_df.withColumns(
        {
            "block": time_bucket(F.col("fetched_at"), _BLOCK_MINUTES),
            "polls": F.lit(1),
            **dict.fromkeys(("first_seen_at", "last_seen_at"), F.col("fetched_at")),
            **dict.fromkeys(("first_size", "last_size"), size),
            **dict.fromkeys(("last_rate", "peak_rate"), null_rate),
        }
    )
    delay_micros = epoch_micros(F.col("first_seen_at")) - F.col("discovered_ms") * 1000
    return _merge_poll_segments(
        _merge_poll_segments(segments_df, [*_FIRE_KEY_COLUMNS, "block"]),
        _FIRE_KEY_COLUMNS,
    ).select(
        *_FIRE_KEY_COLUMNS,
        "polls",
        "first_seen_at",
        "last_seen_at",
        (delay_micros / _MICROS_PER_HOUR).alias("delay_hours"),
        F.col("first_size.acres").alias("first_acres"),
        F.col("last_size.acres").alias("last_acres"),
        "last_rate",
        "peak_rate",
    )


def _merge_poll_segments(segments_df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive poll segments into one per key, including growth rates between segments."""
    # Segments with a null size sort first, so they never separate two segments that have a size.
    previous_size = F.lag("last_size").over(
        Window.partitionBy(*keys).orderBy("first_size")
    )
    return (
        segments_df.withColumn("before", previous_size)
        .withColumn("bridge", _growth_rate(F.col("before"), F.col("first_size")))
        .groupBy(*keys)
        .agg(
            F.sum("polls").alias("polls"),
            *(F.min(name).alias(name) for name in ("first_seen_at", "first_size")),
            *(F.max(name).alias(name) for name in ("last_seen_at", "last_size")),
            F.max_by(F.coalesce("last_rate", "bridge"), "last_size.micros").alias(
                "last_rate"
            ),
            F.max(F.greatest("peak_rate", "bridge")).alias("peak_rate"),
        )
    )


def _growth_rate(start_size: Column, end_size: Column) -> Column:
    elapsed_days = (end_size["micros"] - start_size["micros"]) / (24 * _MICROS_PER_HOUR)
    return (end_size["acres"] - start_size["acres"]) / elapsed_days
