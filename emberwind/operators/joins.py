"""Join strategies for cases where Spark's default plan is not safe at scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from emberwind.storage.scratch import materialize

BROADCAST_LIMIT_CONF_KEY = "spark.emberwind.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20
ROWS_PER_SALT_CONF_KEY = "spark.emberwind.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 500_000


def measure_size_bytes(df: DataFrame) -> int:
    """Return the in-memory size of a DataFrame in bytes, measured by scanning its rows."""
    column_sizes = [
        _value_size_bytes(df[field.name], field.dataType) for field in df.schema
    ]
    return df.agg(F.zeroifnull(F.sum(sum(column_sizes, F.lit(8))))).first()[0]


def broadcast_limit(df: DataFrame) -> int:
    """Return the library's broadcast size limit in bytes, from the DataFrame's session config."""
    return _get_int_conf(df, BROADCAST_LIMIT_CONF_KEY, DEFAULT_BROADCAST_LIMIT)


def rows_per_salt(df: DataFrame) -> int:
    """Return the target number of rows per salt bucket, from the DataFrame's session config."""
    return _get_int_conf(df, ROWS_PER_SALT_CONF_KEY, DEFAULT_ROWS_PER_SALT)


def apply_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the measured size is within the limit, else a sort-merge join.

    Spark's size estimate does not account for exploded rows, so it is not used here. In a
    sort-merge join, adaptive query execution (AQE) splits skewed partitions.
    """
    can_broadcast = measure_size_bytes(df) <= broadcast_limit(df)
    return F.broadcast(df) if can_broadcast else df.hint("merge")


def find_duplicate_key_hashes(
    df: DataFrame, keys: Sequence[str], also: Column | None = None
) -> DataFrame:
    """Return materialized hashes of the keys that are duplicated or have a row matching `also`."""
    weight = F.lit(1) if also is None else F.when(also, 2).otherwise(1)
    hash_weights = df.groupBy(F.xxhash64(*keys).alias("_hash")).agg(
        F.sum(weight).alias("_weight")
    )
    return apply_join_hint(
        materialize(hash_weights.filter("_weight > 1").select("_hash"))
    )


def split_by_key_hashes(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (unmatched, matched) by whether their key hash is in `hashes`.

    `hashes` comes from `find_duplicate_key_hashes`. Rows with the same key stay together, and a key
    whose hash collides with a listed one counts as matched.
    """
    hash_matches = F.xxhash64(*keys) == F.col("_hash")
    return df.join(hashes, hash_matches, "left_anti"), df.join(
        hashes, hash_matches, "left_semi"
    )


def prefilter_by_keys(keys_df: DataFrame, *dfs: DataFrame) -> list[DataFrame]:
    """Filter join inputs to the key hashes in `keys_df`, if those are small enough to broadcast.

    This never shuffles the inputs. Hash collisions may let non-matching rows through.
    """
    key_hash = F.xxhash64(
        *(F.col(key.name).cast(key.dataType) for key in keys_df.schema)
    )
    hashes = keys_df.select(key_hash.alias("_hash"))
    if measure_size_bytes(hashes) > broadcast_limit(hashes):
        return list(dfs)
    return [
        df.join(F.broadcast(hashes), key_hash == F.col("_hash"), "left_semi")
        for df in dfs
    ]


def salted_join(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a per-key `summary`, salting hot keys based on the row counts in `count_col`.

    AQE does not split a skewed key when the other side was just aggregated on it. Instead, a hot
    key's summary row is replicated once per salt, and its rows are salted by row hash, which is
    deterministic across task retries. `summary` is read several times, so materialize it first.
    """
    num_salts = F.ceil(F.col(count_col) / rows_per_salt(df))
    hot_keys = summary.select(*keys, num_salts.alias("_parts")).filter("_parts > 1")
    salt = F.zeroifnull(F.pmod(F.xxhash64(*df.columns), F.col("_parts")))
    salted_summary = summary.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        df.join(apply_join_hint(hot_keys), list(keys), "left")
        .withColumn("_salt", salt)
        .join(salted_summary, [*keys, "_salt"], how)
        .drop("_parts", "_salt")
    )


def _value_size_bytes(value: Column, data_type: DataType) -> Column:
    slot_size = F.lit(8).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return slot_size + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (
                _value_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_size * 2,
        )
    if isinstance(data_type, ArrayType):
        array_size = F.aggregate(
            value,
            slot_size,
            lambda acc, x: acc + _value_size_bytes(x, data_type.elementType),
        )
        return slot_size + F.zeroifnull(array_size)
    return slot_size


def _get_int_conf(df: DataFrame, conf_key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(conf_key, str(default)))
