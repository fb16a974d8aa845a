"""Per-group selection of rows and values: first, last, top N and mode.

Every operator reduces each input partition before the shuffle (map-side), so a group of any size
reaches its reducer as a few rows per map task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortKey = Sequence[Column | str]


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: SortKey, **aggregates: Column
) -> DataFrame:
    """Return the row with the smallest sort key in each group, plus the group's `aggregates`.

    Nulls sort first; see `nulls_last`. An aggregate replaces any input column of the same name.
    """
    return _select_row_per_group(rows, keys, order_by, F.min_by, aggregates)


def last_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: SortKey, **aggregates: Column
) -> DataFrame:
    """Like `first_per_group`, but return the row with the largest sort key."""
    return _select_row_per_group(rows, keys, order_by, F.max_by, aggregates)


def _select_row_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortKey,
    select_fn: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    selected_df = rows.groupBy(*keys).agg(
        select_fn(F.struct(*value_cols), F.struct(*order_by)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    output_cols = dict.fromkeys([*rows.columns, *aggregates])
    return selected_df.select(
        *(f"_row.{name}" if name in value_cols else name for name in output_cols)
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: SortKey, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit on the map side, by default for `n` up to 1,000.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def mode_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    label_cols: Sequence[str],
    **agg_fns: Callable[[Column | str], Column],
) -> DataFrame:
    """Return each label column's most frequent non-null value per group; ties go to the smallest.

    The built-in `mode` holds all values of a group in one in-memory map. This uses a regular
    aggregation instead, which is distributed and can spill to disk. `agg_fns` maps additional
    columns to `F.sum`, `F.min` or `F.max`, computed in the same pass.
    """
    value_counts = (
        rows.select(
            *keys,
            *agg_fns,
            F.posexplode(F.array(*label_cols)).alias("_label", "_value"),
        )
        .groupBy(*keys, "_label", "_value")
        .agg(
            F.count("*").alias("_tally"),
            *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()),
        )
    )
    label_index = F.col("_label")
    sort_key = F.when(F.isnotnull("_value"), F.struct(-F.col("_tally"), "_value"))
    return value_counts.groupBy(*keys).agg(
        # Each input row was exploded once per label, so use only the first to avoid double counting.
        *(
            agg_fn(F.when(label_index == 0, F.col(name))).alias(name)
            for name, agg_fn in agg_fns.items()
        ),
        *(
            F.min(F.when(label_index == index, sort_key))["_value"].alias(name)
            for index, name in enumerate(label_cols)
        ),
    )
