"""A smoothed unigram model, used as the baseline for language model scores."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.llm.arrays import columns_to_numpy, to_list_array, to_struct_array
from emberwind.llm.frames import unique_column_name, join_lookup, stored_steps
from emberwind.llm.texts import (
    Kernel,
    TextBatch,
    apply_text_kernel,
    to_utf8_bytes,
    slice_texts_by_size,
)
from emberwind.storage.scratch import materialize

SMOOTHING = 0.5
MAX_BROADCAST_WORDS = 1 << 20


def compute_unigram_scores(
    docs: DataFrame,
    training_df: DataFrame,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Add `n_tokens`, `n_known`, `train_tokens` and `base_score` to the documents and drop `text`.

    A text's tokens are its ASCII-lowercased words plus an end token; null or empty text has only
    the end token. `base_score` is the sum of their log10 probabilities with additive smoothing:
    0.5 is added to the count of each distinct token in `training_df` and to one shared unknown
    token. Duplicate rows are counted and scored independently. If `training_df` is empty, all
    tokens are unknown and every score is 0.

    All words are counted by 64-bit hash. Up to `max_broadcast_words` of the most frequent are
    broadcast. The rest are joined, and none of them is frequent enough to be a hot key.
    """
    row_id_col = unique_column_name(docs, "row")
    common_col = unique_column_name(docs, "common")
    with stored_steps(docs.sparkSession) as store:
        counts_df = store(
            training_df.select(to_utf8_bytes().alias("text"))
            .mapInArrow(_count_words, "word bigint, count bigint")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        frequency_bucket = F.floor(F.log2("count")).alias("level")
        bucket_stats = (
            counts_df.groupBy(frequency_bucket)
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
        n_texts = training_df.count()
        total_tokens, vocab_size, min_broadcast_bucket = n_texts, 0, 64
        for bucket, n_words, n_occurrences in sorted(bucket_stats, reverse=True):
            total_tokens, vocab_size = (
                total_tokens + n_occurrences,
                vocab_size + n_words,
            )
            min_broadcast_bucket = (
                bucket if vocab_size <= max_broadcast_words else min_broadcast_bucket
            )

        common_word_stats = _look_up_words(
            counts_df.where(frequency_bucket >= min_broadcast_bucket)
        )
        scored_df = docs.withColumn(common_col, common_word_stats).drop("text")
        scored_df = materialize(
            scored_df.withColumn(row_id_col, F.monotonically_increasing_id())
        )
        rare_word_stats_df = materialize(
            scored_df.select(
                F.col(row_id_col).alias("row"),
                F.explode(f"{common_col}.others").alias("word"),
            )
            .join(counts_df.where(frequency_bucket < min_broadcast_bucket), "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_known"),
                F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("gain"),
            )
        )

    # Each token scores the unknown-token log probability plus a gain based on its training count.
    joined_df, rare_col = join_lookup(
        scored_df, rare_word_stats_df, row=F.col(row_id_col)
    )
    n_known, gain = (
        F.col(common_col)[name] + F.zeroifnull(F.col(rare_col)[name])
        for name in ("n_known", "gain")
    )
    n_tokens = F.col(common_col)["n_words"] + 1
    end_token_known = int(n_texts > 0)
    unknown_log_prob = math.log10(
        SMOOTHING / (total_tokens + SMOOTHING * (vocab_size + end_token_known + 1))
    )
    output_columns = {
        "n_tokens": n_tokens,
        "n_known": n_known + end_token_known,
        "train_tokens": F.lit(total_tokens).cast("long"),
        "base_score": n_tokens * unknown_log_prob
        + gain
        + math.log10(n_texts / SMOOTHING + 1),
    }
    return joined_df.withColumns(output_columns).drop(row_id_col, common_col, rare_col)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    batch = TextBatch.of(texts, lower_case=True)
    words = batch.words()
    return words.owners, batch.hashes(words).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [
            _words(batch["text"][text_slice])[1]
            for text_slice in slice_texts_by_size(batch["text"])
        ]
        words, counts = np.unique(np.concatenate(hashes), return_counts=True)
        yield pa.record_batch({"word": words, "count": counts})


def _look_up_words(counts_df: DataFrame) -> Column:
    """Return each text's `n_words`, `n_known` and `gain`, with unmatched words in `others`."""
    lookup_table = columns_to_numpy(counts_df.toArrow(), "word", "count")
    counts_broadcast = counts_df.sparkSession.sparkContext.broadcast(lookup_table)

    def create_kernel() -> Kernel:
        index = pd.Index(counts_broadcast.value[0])
        gains = np.log10(counts_broadcast.value[1] / SMOOTHING + 1)

        def score(texts: pa.Array) -> pa.Array:
            text_indices, words = _words(texts)
            vocab_indices = index.get_indexer(words)
            is_matched = vocab_indices >= 0
            return to_struct_array(
                n_words=np.bincount(text_indices, minlength=len(texts)),
                n_known=np.bincount(text_indices[is_matched], minlength=len(texts)),
                gain=np.bincount(
                    text_indices[is_matched],
                    gains[vocab_indices[is_matched]],
                    len(texts),
                ).astype(float),
                others=to_list_array(
                    words[~is_matched], text_indices[~is_matched], len(texts)
                ),
            )

        return score

    return_type = "n_words bigint, n_known bigint, gain double, others array<bigint>"
    return apply_text_kernel(create_kernel, return_type)
