"""Mergeable quantile sketches of non-negative numbers, stored as DataFrame rows.

Implements DDSketch (Masson, Rim and Lee, 2019): values are counted in buckets whose bounds grow
geometrically. Sketches merge by adding counts, so the result does not depend on partitioning or on
retries, and a sketch has at most a few thousand rows regardless of input size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
MIN_TRACKED_VALUE = 1e-4
_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sketch a column's non-null values per key, returning the keys, `bucket` and `count`."""
    scaled = F.greatest(F.col(value_col) / MIN_TRACKED_VALUE, F.lit(1.0))
    bucket = F.ceil(F.log(scaled) / math.log(_GAMMA)).alias("bucket")
    return df.filter(F.col(value_col).isNotNull()).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same keys, for example across sources or days."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the `count` of values and the named quantiles for each key.

    Estimates are accurate to `RELATIVE_ERROR`; values up to `MIN_TRACKED_VALUE` are reported as 0.
    """
    key_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(key_window.orderBy("bucket")) / F.sum(
        "count"
    ).over(key_window)
    bucket_midpoint = (
        MIN_TRACKED_VALUE * 2 / (1 + _GAMMA) * F.pow(F.lit(_GAMMA), "bucket")
    )
    value = F.when(F.col("bucket") > 0, bucket_midpoint).otherwise(0.0)
    quantile_columns = [
        F.min(F.when(F.col("reached") >= quantile, value)).alias(name)
        for name, quantile in quantiles.items()
    ]
    cumulative_df = sketches.withColumn("reached", cumulative_fraction)
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"), *quantile_columns
    )
