"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwind.llm.arrays import slice_by_weight, run_starts
from emberwind.llm.texts import to_utf8_bytes
from emberwind.operators.joins import apply_join_hint
from emberwind.session import overriding
from emberwind.storage.scratch import staged

Materializer = Callable[[DataFrame], DataFrame]
ColumnDeriver = Callable[[Column], Mapping[str, Column]]

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_CHUNK_WEIGHT = 1 << 17


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that stages a DataFrame in the shared checkpoint directory until exit.

    Staged data survives executor loss, so its shuffle files are cleaned up immediately.
    Use `materialize` instead for results that must outlive the `with` block.
    """
    with overriding(spark, _STEP_SETTINGS), ExitStack() as stack:
        yield lambda df: stack.enter_context(staged(df))


def text_digest() -> Column:
    """Return a 128-bit hash of `text` for use as a join or grouping key, treating null as empty."""
    return F.unhex(F.substring(F.sha2(to_utf8_bytes(), 256), 1, 32))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, derive: ColumnDeriver
) -> DataFrame:
    """Add the columns that `derive` builds from an expensive expression, evaluating it only once."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(derive(F.col(temp_col))))
        .drop(temp_col)
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, **join_keys: Column
) -> tuple[DataFrame, str]:
    """Left join a materialized lookup table that has at most one row per join key.

    `join_keys` maps lookup column names to expressions over `df`. Returns `df` with the matching
    row as a new struct column (null if unmatched), along with that column's name. The join is
    null-safe. The lookup table is broadcast only if its measured size is small enough.
    """
    match_col = unique_column_name(df, "found")
    left_keys, right_keys = (
        {key: unique_column_name(df, f"{prefix}_{key}") for key in join_keys}
        for prefix in ("own", "key")
    )
    values = F.struct(
        *(name for name in lookup_df.columns if name not in join_keys)
    ).alias(match_col)
    right_df = apply_join_hint(
        lookup_df.select(
            *(F.col(key).alias(right_keys[key]) for key in join_keys), values
        )
    )
    # Project the keys first so expensive expressions are not re-evaluated at each step of the join.
    left_df = df.withColumns(
        {left_keys[key]: value for key, value in join_keys.items()}
    )
    conditions = [
        F.col(left_keys[key]).eqNullSafe(F.col(right_keys[key])) for key in join_keys
    ]
    return (
        left_df.join(right_df, conditions, "left").drop(
            *left_keys.values(), *right_keys.values()
        ),
        match_col,
    )


def map_sorted_groups(
    df: DataFrame,
    sort_cols: list[str],
    kernel: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
    weight: str | None = None,
) -> DataFrame:
    """Sort rows and pass `kernel` many complete groups per call, which `applyInArrow` cannot do.

    The first of `sort_cols` is the integer grouping key, and group sizes must be bounded. Groups
    are batched up to a fixed row count, or a fixed sum of the `weight` column if one is given.
    """

    def split_into_chunks(table: pa.Table) -> Iterator[pa.Table]:
        group_starts = run_starts(table[sort_cols[0]].to_numpy())
        weights = table[weight].to_numpy() if weight else np.ones(len(table), np.int64)
        bounds = np.append(group_starts, len(table))
        for group_slice in slice_by_weight(
            np.add.reduceat(weights, group_starts), _CHUNK_WEIGHT
        ):
            yield table[bounds[group_slice.start] : bounds[group_slice.stop]]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            *complete_chunks, last_chunk = split_into_chunks(
                pa.Table.from_batches([*pending, batch])
            )
            yield from map(kernel, complete_chunks)
            pending = last_chunk.to_batches()
        if pending:
            yield kernel(pa.Table.from_batches(pending))

    return (
        df.repartition(sort_cols[0])
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(process_partition, schema)
    )
