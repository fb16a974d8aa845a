"""Bin-pack document chunks into training sequences, planning on chunk lengths alone.

Chunks of equal length are interchangeable, so best-fit decreasing (Ding et al., 2024) runs on the
length histogram, which has at most `capacity` rows regardless of corpus size, and fills whole
ranges of sequences at a time. Each chunk is then assigned a slot by its rank within its length.
The result matches a single global best-fit pass rather than one pass per partition.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberwind.llm.frames import unique_column_name, join_lookup, stored_steps
from emberwind.operators.joins import apply_join_hint, rows_per_salt
from emberwind.session import get_parallelism
from emberwind.storage.scratch import materialize

# Lanes (salt buckets) are hash-partitioned, which is only balanced if each task gets many.
_LANES_PER_TASK = 32


class SlotAllocation(NamedTuple):
    """Slots for the chunks of a given `length` with ranks `first_rank` to `end_rank - 1`.

    Consecutive sequences from `first_sequence` each hold `per_sequence` chunks from `offset` on.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Run best-fit decreasing on a histogram of chunk lengths."""
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    # Ranges of equally full sequences: (free space, first sequence, count). All start out empty.
    ranges = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, n_sequences = ranges.pop(
                bisect_left(ranges, (length,))
            )
            # A sequence that receives a chunk remains the best fit until the next no longer fits.
            per_sequence = min(free_space // length, count - rank)
            n_used = min(n_sequences, (count - rank) // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    rank + n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            insort(ranges, (free_space - per_sequence * length, first_sequence, n_used))
            if n_used < n_sequences:
                insort(
                    ranges, (free_space, first_sequence + n_used, n_sequences - n_used)
                )
    return plan


def pack_pieces(chunks_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within that sequence, leaving no gaps.

    Only `length` is read, so duplicate rows and rows with nulls elsewhere each get a slot. The
    order of equal-length chunks is unspecified. Empty input produces empty output. Raises
    `ValueError` if a length is null or not in 1 to `capacity`; `tokenize_and_chunk` never
    produces such lengths.
    """
    spark = chunks_df.sparkSession
    row_id_col, salt_col, rank_col, slots_col = (
        unique_column_name(chunks_df, n) for n in ("row", "lane", "rank", "slots")
    )
    with stored_steps(spark):
        chunks_df = materialize(
            chunks_df.withColumn(row_id_col, F.monotonically_increasing_id())
        )
    length = F.col("length")
    valid_length = F.when(length.between(1, capacity), length)
    histogram = dict(chunks_df.groupBy(valid_length).count().collect())
    plan = pa.Table.from_pylist(
        [entry._asdict() for entry in plan_slots(histogram, capacity)],
        pa.schema([(name, pa.int64()) for name in SlotAllocation._fields]),
    )

    # Salt common lengths to avoid skew; each bucket's ranks start where the previous bucket's end.
    # Chunks may carry their token IDs, so buckets are sized by tokens as well as by rows.
    rows_per_bucket = min(
        rows_per_salt(chunks_df), sum(histogram.values()) // get_parallelism(spark) + 1
    )
    n_buckets = _LANES_PER_TASK * get_parallelism(spark)
    tokens_per_bucket = (
        sum(size * count for size, count in histogram.items()) // n_buckets + 1
    )
    counts = ((size, histogram.get(size, 0)) for size in range(capacity + 1))
    salt_counts = ",".join(
        str(max(n // rows_per_bucket, n * size // tokens_per_bucket) + 1)
        for size, n in counts
    )
    salted_df = chunks_df.withColumn(
        salt_col,
        F.pmod(F.xxhash64(row_id_col), F.expr(f"array({salt_counts})")[length]),
    )
    bucket_sizes_df = salted_df.groupBy("length", F.col(salt_col).alias("lane")).count()
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    rank_offsets_df = materialize(
        bucket_sizes_df.select("length", "lane", rank_offset.alias("before"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", salt_col).orderBy(row_id_col))
        - 1
    )
    ranked_df = salted_df.withColumn(rank_col, rank_in_bucket)
    ranked_df, lookup_col = join_lookup(
        ranked_df, rank_offsets_df, length=length, lane=F.col(salt_col)
    )
    ranked_df = ranked_df.withColumn(
        rank_col, F.col(lookup_col)["before"] + F.col(rank_col)
    )

    plan_df = apply_join_hint(
        spark.createDataFrame(plan).select(F.struct("*").alias(slots_col))
    )
    slot = F.col(slots_col)
    relative_rank = F.col(rank_col) - F.col(slots_col)["first_rank"]
    join_condition = (
        (length == slot["length"])
        & (relative_rank >= 0)
        & (F.col(rank_col) < slot["end_rank"])
    )
    output_cols = {
        "sequence_id": slot["first_sequence"]
        + F.call_function("div", relative_rank, slot["per_sequence"]),
        "offset": slot["offset"] + relative_rank % slot["per_sequence"] * length,
    }
    return (
        ranked_df.join(plan_df, join_condition)
        .withColumns(output_cols)
        .drop(row_id_col, salt_col, rank_col, lookup_col, slots_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per `sequence_id` with `ids`, `doc_ids` and `offsets`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
