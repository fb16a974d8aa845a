"""General-purpose DataFrame helpers for schema alignment, unions, upserts and diffs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberwind.session import get_parallelism


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of the schema, filling missing ones with null."""
    existing_cols = set(df.columns)
    missing_cols = {
        f.name: F.lit(None).cast(f.dataType)
        for f in schema
        if f.name not in existing_cols
    }
    return df.withColumns(missing_cols).select(*schema.names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_tag(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union the DataFrames like `union_all`, adding each one's name as the first column."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def add_column_without_pushdown(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column that downstream filters can use without recomputing it.

    Predicate pushdown through a projection inlines the expression into the filter, once per
    reference. Pushdown stops at a generator, so the value is exploded from a one-element array.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def repartition_for_explode(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Repartition a small DataFrame across the cluster before an explode multiplies its rows.

    Adaptive query execution sizes tasks by their input and would run the explode in too few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def upsert(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all updates plus the existing rows with no matching key. Null keys never match."""
    unchanged_df = existing_df.join(updates_df.select(*keys), list(keys), "left_anti")
    return unchanged_df.unionByName(updates_df).select(*existing_df.columns)


def diff_by_key(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserted and updated rows of `after_df`, plus deleted keys with null values.

    The keys must be unique and non-null on both sides.
    """
    values = F.struct(*(name for name in after_df.columns if name not in keys))
    old_df = before_df.select(*keys, values.alias("_old"))
    new_df = after_df.select(*keys, values.alias("_new"))
    changed_df = old_df.join(new_df, list(keys), "full").filter("NOT _old <=> _new")
    return changed_df.select(*keys, "_new.*").select(*after_df.columns)
