"""Find suffixes that share a prefix with another suffix, using distributed prefix doubling.

As in suffix-array construction (Manber and Myers, 1993), every position has a rank that identifies
its first `h` bytes. Sorting the pairs (own rank, rank at offset `h`) and reranking doubles `h`.
Positions with a unique rank are dropped, and iteration stops at the target length.

A rank is the smallest position with the same prefix. Within a repeated passage, positions and ranks
increase together, so they are run-length encoded and shuffled as one row: `position`, `rank` and
`length`. Identical runs are aggregated before sorting, so a passage that occurs in every document
is ranked only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwind.llm.arrays import (
    to_binary_array,
    columns_to_numpy,
    expand_counts,
    counts_to_offsets,
    run_starts,
)
from emberwind.llm.frames import Materializer, map_sorted_groups, stored_steps
from emberwind.llm.minimizers import minimizer_runs, doubling_steps
from emberwind.llm.texts import TextBatch, slice_texts_by_size
from emberwind.operators.joins import apply_join_hint

# Runs are split at ranks that are multiples of this, which bounds the distinct runs sorted together.
PAGE_SIZE = 256
RUNS_PER_BUCKET = PAGE_SIZE * PAGE_SIZE // 2
_RUN_SCHEMA = "origin bigint, position bigint, length bigint"


def find_repeated_positions(
    strings_df: DataFrame,
    match_length: int,
    initial_length: int,
    store_result: Materializer,
    runs_per_bucket: int = RUNS_PER_BUCKET,
) -> DataFrame:
    """Return the runs of positions whose next `match_length` bytes also occur elsewhere.

    Matches never cross a string boundary. `strings_df` has `bytes` and `origin`, the global position
    of the first byte; the position ranges of different strings must not overlap. The result has
    `origin`, `position`, `length` and `rank`. Initial ranks come from comparing `initial_length`
    bytes directly.
    """
    prefix_length = min(initial_length, match_length)
    with stored_steps(strings_df.sparkSession) as store:
        runs_df = _split_skewed_buckets(
            store(_build_initial_runs(strings_df, prefix_length)),
            prefix_length,
            runs_per_bucket,
            store,
        )
        ranks_df = store_result(
            _rank_duplicate_keys(
                runs_df,
                ["bytes"],
                lambda table: _prefix_keys(table, prefix_length),
                store,
            )
        )
    for step in doubling_steps(prefix_length, match_length):
        if ranks_df.isEmpty():
            break
        with stored_steps(strings_df.sparkSession) as store:
            ranks_df = store_result(
                _rank_duplicate_keys(
                    store(_join_offset_ranks(ranks_df, step)),
                    ["rank", "ahead"],
                    _rank_pair_keys,
                    store,
                )
            )
    return ranks_df


def _rank_duplicate_keys(
    runs_df: DataFrame,
    key_cols: list[str],
    expand_keys: Callable[[pa.Table], np.ndarray],
    store: Materializer,
) -> DataFrame:
    """Rank each position by the smallest position with the same key, and drop unique keys.

    The `key_cols` of a run determine the keys of all its positions, which `expand_keys` returns as
    one row per position. Positions with equal keys must be in runs of the same `bucket`.
    """

    def rank_buckets(table: pa.Table) -> pa.RecordBatch:
        first_positions, copy_counts, lengths = columns_to_numpy(
            table, "first", "copies", "length"
        )
        run_idx, offsets = expand_counts(lengths)
        key_ids = _factorize_rows(expand_keys(table))
        min_positions = np.full(len(run_idx), np.iinfo(np.int64).max)
        np.minimum.at(min_positions, key_ids, first_positions[run_idx] + offsets)
        duplicate_idx = np.flatnonzero(
            np.bincount(key_ids, copy_counts[run_idx])[key_ids] > 1
        )
        run_idx, offsets, ranks = (
            run_idx[duplicate_idx],
            offsets[duplicate_idx],
            min_positions[key_ids[duplicate_idx]],
        )
        starts = run_starts(
            run_idx, ranks - offsets, duplicate_idx - np.arange(len(duplicate_idx))
        )
        buckets, content_hashes = (
            ids[run_idx[starts]] for ids in columns_to_numpy(table, "bucket", "content")
        )
        columns = [
            buckets,
            content_hashes,
            offsets[starts],
            np.diff(starts, append=len(run_idx)),
            ranks[starts],
        ]
        return pa.record_batch(
            columns, names=["bucket", "content", "skipped", "length", "rank"]
        )

    content_hash = F.xxhash64(*key_cols, "length").alias("content")
    distinct_df = store(
        runs_df.groupBy("bucket", *key_cols, "length").agg(
            F.min("position").alias("first"), F.count("*").alias("copies")
        )
    )
    schema = "bucket bigint, content bigint, skipped bigint, length bigint, rank bigint"
    ranked_df = map_sorted_groups(
        distinct_df.select("*", content_hash),
        ["bucket", *key_cols],
        rank_buckets,
        schema,
        weight="length",
    )
    return (
        runs_df.select("origin", "position", "bucket", content_hash)
        .join(store(ranked_df), ["bucket", "content"])
        .selectExpr("origin", "position + skipped AS position", "length", "rank")
    )


def _factorize_rows(keys: np.ndarray) -> np.ndarray:
    """Assign an integer code to each matrix row, so rows share a code only if they are equal."""
    row_type = pa.binary(keys.shape[1] * keys.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(keys), [None, pa.py_buffer(np.ascontiguousarray(keys))]
    )
    return rows.dictionary_encode().indices.to_numpy()


def _prefix_keys(table: pa.Table, prefix_length: int) -> np.ndarray:
    texts = TextBatch.of(table["bytes"].combine_chunks(), separator=b"")
    run_idx, offsets = expand_counts(table["length"].to_numpy())
    return sliding_window_view(texts.data, prefix_length)[
        texts.offsets[run_idx] + offsets
    ]


def _rank_pair_keys(table: pa.Table) -> np.ndarray:
    run_idx, offsets = expand_counts(table["length"].to_numpy())
    return np.stack(
        [
            ranks[run_idx] + offsets
            for ranks in columns_to_numpy(table, "rank", "ahead")
        ],
        axis=1,
    )


def _build_initial_runs(strings_df: DataFrame, prefix_length: int) -> DataFrame:
    """Split the strings into runs, each with the `bytes` that cover all its prefixes.

    Equal prefixes have the same minimizer, which is used as the `bucket`.
    """
    minimizer_length = max(prefix_length // 3, 1)
    max_run_bytes = 2 * prefix_length - minimizer_length

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts_by_size(batch["bytes"]):
                texts = TextBatch.of(batch["bytes"][row_slice], separator=b"")
                runs, minimizers = minimizer_runs(
                    texts, prefix_length, minimizer_length
                )
                origins = batch["origin"][row_slice].to_numpy()[runs.owners]
                sizes = runs.ends - runs.starts + prefix_length - 1
                windows = sliding_window_view(
                    np.pad(texts.data, (0, max_run_bytes)), max_run_bytes
                )[runs.starts]
                yield pa.record_batch(
                    {
                        "origin": origins,
                        "position": origins + runs.starts - texts.offsets[runs.owners],
                        "length": runs.ends - runs.starts,
                        "bucket": minimizers.view(np.int64),
                        "bytes": to_binary_array(
                            windows[np.arange(max_run_bytes) < sizes[:, None]],
                            counts_to_offsets(sizes),
                        ),
                    }
                )

    return strings_df.select("origin", "bytes").mapInArrow(
        split_into_runs, f"{_RUN_SCHEMA}, bucket bigint, bytes binary"
    )


def _split_skewed_buckets(
    runs_df: DataFrame, prefix_length: int, max_runs: int, store: Materializer
) -> DataFrame:
    """Split buckets with more than `max_runs` distinct runs by hashing each full prefix."""
    cardinality_df = runs_df.groupBy("bucket").agg(
        F.count_distinct(F.xxhash64("bytes")).alias("variety")
    )
    skewed_df = store(
        cardinality_df.filter(F.col("variety") > max_runs).select("bucket")
    )
    if skewed_df.isEmpty():
        return runs_df
    skewed_df = apply_join_hint(skewed_df)
    prefix_expr = f"substring(bytes, int(skipped) + 1, {prefix_length})"
    rebucketed_df = (
        runs_df.join(skewed_df, "bucket", "left_semi")
        .selectExpr("*", "explode(sequence(0, length - 1)) AS skipped")
        .selectExpr(
            "origin",
            "position + skipped AS position",
            "1L AS length",
            f"xxhash64({prefix_expr}) AS bucket",
            f"{prefix_expr} AS bytes",
        )
    )
    return runs_df.join(skewed_df, "bucket", "left_anti").unionByName(rebucketed_df)


def _join_offset_ranks(ranks_df: DataFrame, step: int) -> DataFrame:
    """Pair each run's `rank` with the rank `step` bytes `ahead`, where neither is unique."""

    def pair_ranks(table: pa.Table) -> pa.RecordBatch:
        origins, starts, lengths, ranks = columns_to_numpy(
            table, "origin", "position", "length", "rank"
        )
        merged_idx = run_starts(
            origins, ranks - starts, starts - counts_to_offsets(lengths)[:-1]
        )
        origins, rank_shifts, starts = (
            origins[merged_idx],
            (ranks - starts)[merged_idx],
            starts[merged_idx],
        )
        ends = starts + np.add.reduceat(lengths, merged_idx)
        boundaries = np.unique(
            np.concatenate([starts, ends, starts - step, ends - step])
        )
        positions = boundaries[:-1]
        run_idx, ahead_idx = (
            np.searchsorted(starts, positions + offset, side="right") - 1
            for offset in (0, step)
        )
        has_both_ranks = (
            (run_idx >= 0)
            & (positions < ends[run_idx])
            & (positions + step < ends[ahead_idx])
        )
        columns = [
            origins[run_idx],
            positions,
            np.diff(boundaries),
            positions + rank_shifts[run_idx],
            positions + step + rank_shifts[ahead_idx],
        ]
        pairs = pa.record_batch(
            columns, names=["origin", "position", "length", "rank", "ahead"]
        )
        return pairs.filter(
            pa.array(has_both_ranks & (origins[run_idx] == origins[ahead_idx]))
        )

    schema = f"{_RUN_SCHEMA}, rank bigint, ahead bigint"
    pages_expr = f"sequence(rank div {PAGE_SIZE}, (rank + length - 1) div {PAGE_SIZE})"
    return (
        map_sorted_groups(ranks_df, ["origin", "position"], pair_ranks, schema)
        .selectExpr("*", f"explode({pages_expr}) AS page")
        .selectExpr("*", f"greatest(page * {PAGE_SIZE} - rank, 0) AS skipped")
        .selectExpr(
            "origin",
            "position + skipped AS position",
            f"least((page + 1) * {PAGE_SIZE} - rank, length) - skipped AS length",
            "xxhash64(page, ahead - rank) AS bucket",
            "rank + skipped AS rank",
            "ahead + skipped AS ahead",
        )
    )
