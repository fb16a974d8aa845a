"""Compute exact global row numbers without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.llm.arrays import counts_to_offsets
from emberwind.llm.frames import Materializer, unique_column_name
from emberwind.operators.joins import apply_join_hint

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str, store: Materializer
) -> DataFrame:
    """Add a 1-based row number `rank_col`, sorted by `order_by`, which must have no ties.

    Each task sorts and numbers one range partition, and only the partition sizes are collected.
    Range partitioning reads the input twice, so materialize expensive inputs first.
    """
    partition_col = unique_column_name(df, "lane")
    offset_col = unique_column_name(df, "before")
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = store(sorted_df.withColumn(rank_col, F.monotonically_increasing_id()))
    numbered_df = numbered_df.withColumn(
        partition_col, F.shiftright(rank_col, _ROW_BITS)
    )
    sizes = numbered_df.groupBy(partition_col).count().toArrow().sort_by(partition_col)
    offsets = pa.table(
        {
            partition_col: sizes[partition_col],
            offset_col: counts_to_offsets(sizes["count"].to_numpy())[:-1],
        }
    )
    joined_df = numbered_df.join(
        apply_join_hint(df.sparkSession.createDataFrame(offsets)), partition_col
    )
    rank = F.col(offset_col) + F.col(rank_col) % (1 << _ROW_BITS) + 1
    return joined_df.withColumn(rank_col, rank).drop(partition_col, offset_col)
