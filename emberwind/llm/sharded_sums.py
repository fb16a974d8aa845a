"""Sum lookup values over long lists of keys when the lookup table is too large to broadcast.

A join would shuffle one row per key. Instead, each batch of lists sends one request array to each
table shard and receives one response array. Shards are replicated (one `lane` per replica) as many
times as the hottest shard requires, so group sizes stay bounded as the data grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwind.llm.arrays import to_list_array, counts_to_offsets
from emberwind.llm.memory import set_default_arrow_batch_size

# Taking a key modulo this prime mixes its bytes and gives the same result in Spark and NumPy.
_PRIME = 1_000_000_007
# Number of lookups a replica serves for each table entry copied to it.
_LOOKUPS_PER_REPLICA = 16


def sum_values(
    key_lists_df: DataFrame, lookup_df: DataFrame, shard_size: int
) -> DataFrame:
    """Sum the lookup values of each `row`'s `keys` into `total`. Rows without keys are omitted.

    `lookup_df` must be materialized and contain each referenced `key` exactly once, with its
    `value` and its reference count, `times`.
    """
    n_shards = lookup_df.count() // shard_size + 1
    by_shard = lookup_df.groupBy(
        (F.pmod("key", F.lit(_PRIME)) % n_shards).alias("shard")
    )
    max_shard_lookups = (
        by_shard.agg(F.sum("times").alias("times")).agg(F.max("times")).first()[0]
    )
    n_replicas = (max_shard_lookups or 0) // (_LOOKUPS_PER_REPLICA * shard_size) + 1

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack_requests(batch, n_shards) for batch in batches)

    set_default_arrow_batch_size()
    requests_df = (
        key_lists_df.select("row", "keys")
        .filter(F.array_size("keys") > 0)
        .mapInArrow(
            pack_batches,
            "batch bigint, shard bigint, rows array<bigint>, keys array<bigint>",
        )
        .withColumn("lane", F.pmod(F.xxhash64("batch"), F.lit(n_replicas)))
    )
    replica_id = F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1))
    ).alias("lane")
    shards_df = by_shard.agg(
        F.sort_array(F.collect_list(F.struct("key", "value"))).alias("entries")
    )
    shards_df = shards_df.select("shard", "entries.key", "entries.value", replica_id)
    return (
        requests_df.groupBy("shard", "lane")
        .cogroup(shards_df.groupBy("shard", "lane"))
        .applyInArrow(
            _lookup_values, "batch bigint, rows array<bigint>, values array<double>"
        )
        .groupBy("batch")
        .applyInArrow(_sum_responses, "row bigint, total double")
    )


def _pack_requests(key_lists: pa.RecordBatch, n_shards: int) -> pa.RecordBatch:
    """Group a batch's keys and row ids by shard, using the first row id as the batch id."""
    keys = key_lists["keys"].flatten().to_numpy()
    row_ids = np.repeat(
        key_lists["row"].to_numpy(), key_lists["keys"].value_lengths().to_numpy()
    )
    shards, shard_indices = np.unique(keys % _PRIME % n_shards, return_inverse=True)
    order = np.argsort(shard_indices, kind="stable")
    return pa.record_batch(
        {
            "batch": np.repeat(row_ids[:1], len(shards)),
            "shard": shards,
            "rows": to_list_array(row_ids[order], shard_indices[order], len(shards)),
            "keys": to_list_array(keys[order], shard_indices[order], len(shards)),
        }
    )


def _lookup_values(questions: pa.Table, shard: pa.Table) -> pa.Table:
    flat_values = _flatten_column(shard, "value")[
        np.searchsorted(
            _flatten_column(shard, "key"), _flatten_column(questions, "keys")
        )
    ]
    offsets = counts_to_offsets(pc.list_value_length(questions["keys"]).to_numpy())
    values = pa.ListArray.from_arrays(offsets.astype(np.int32), flat_values)
    return questions.select(["batch", "rows"]).append_column("values", values)


def _sum_responses(answers: pa.Table) -> pa.Table:
    row_ids, row_indices = np.unique(
        _flatten_column(answers, "rows"), return_inverse=True
    )
    return pa.table(
        {
            "row": row_ids,
            "total": np.bincount(row_indices, _flatten_column(answers, "values")),
        }
    )


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()
