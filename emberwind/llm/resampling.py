"""Sample documents that resemble a target corpus using importance resampling.

Both corpora are modelled as bags of hashed word n-grams (Xie et al., 2023). A document's weight is
its log-likelihood ratio under the target and source models. Adding Gumbel noise and taking the top
scores samples without replacement, in proportion to the likelihood ratio. Log values are stored as
integer thousandths and the noise is derived from a hash of the id, so sampling is deterministic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.llm.arrays import to_struct_array
from emberwind.llm.frames import (
    unique_column_name,
    join_lookup,
    stored_steps,
    with_derived_columns,
)
from emberwind.llm.ngram_buckets import NgramHasher
from emberwind.llm.ranking import with_rank
from emberwind.llm.texts import apply_text_kernel, to_utf8_bytes, slice_texts_by_size
from emberwind.llm.totals import sum_arrays_across_partitions
from emberwind.storage.scratch import materialize

UNITS_PER_NAT = 1000
_METRIC_FIELDS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class ImportanceResampler:
    """Samples a fraction (`share`, rounded down) of documents with at least `min_words` words."""

    share: float = 0.05
    min_words: int = 20
    buckets: int = 10_000
    longest: int = 3
    seed: int = 42

    def apply(
        self, docs: DataFrame, target: DataFrame, with_text: bool = True
    ) -> DataFrame:
        """Add `n_words`, `n_features`, `weight`, `score` and, for sampled documents, `rank`.

        Ranks start at 1 and are ordered by descending score, then ascending `doc_id`. A null id
        sorts first and is hashed as an empty string. Null or empty text has no features and weight
        0; long text is never truncated. Duplicate rows are counted separately and get consecutive
        ranks, up to the sample size. An empty target is treated as uniform over all buckets. Empty
        input returns no rows.

        The scored documents are materialized once; if `with_text` is false, `text` is dropped first.
        """
        weighted_df = with_derived_columns(
            docs,
            self._measures(self.gains(docs, target)),
            lambda metrics: {name: metrics[name] for name in _METRIC_FIELDS},
        )
        row_id_col = unique_column_name(weighted_df, "row")
        sampling_columns = {
            "score": F.col("weight") + self._noise(),
            row_id_col: F.monotonically_increasing_id(),
        }
        with stored_steps(docs.sparkSession) as store:
            scored_df = weighted_df.withColumns(sampling_columns)
            scored_df = materialize(scored_df if with_text else scored_df.drop("text"))
            eligible_df = scored_df.filter(F.col("n_words") >= self.min_words)
            candidates_df = eligible_df.select(
                "score", "doc_id", F.col(row_id_col).alias("row")
            )
            sample_size = math.floor(candidates_df.count() * Fraction(str(self.share)))
            ranked_df = with_rank(
                candidates_df, [F.desc("score"), "doc_id", "row"], "rank", store
            )
            sampled_df = materialize(
                ranked_df.filter(F.col("rank") <= sample_size).select("row", "rank")
            )
        joined_df, match_col = join_lookup(scored_df, sampled_df, row=F.col(row_id_col))
        return joined_df.withColumn("rank", F.col(match_col)["rank"]).drop(
            row_id_col, match_col
        )

    def draw(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return only the sampled rows from `apply`."""
        return self.apply(docs, target).filter("rank IS NOT NULL")

    def gains(self, docs: DataFrame, target: DataFrame) -> np.ndarray:
        """Return the log ratio of each bucket's probability in `target` to that in `docs`."""
        source_counts, target_counts = (
            self._histogram(corpus) + 1 for corpus in (docs, target)
        )
        ratios = (
            target_counts * source_counts.sum() / (source_counts * target_counts.sum())
        )
        return np.array(
            [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios], np.int64
        )

    def _histogram(self, corpus: DataFrame) -> np.ndarray:
        hasher = NgramHasher(self.buckets, self.longest)

        def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
            for text_slice in slice_texts_by_size(batch["text"]):
                for _, buckets in hasher.by_length(batch["text"][text_slice]):
                    counts += np.bincount(buckets, minlength=len(counts))

        return sum_arrays_across_partitions(
            corpus.select(to_utf8_bytes().alias("text")), update_counts, (self.buckets,)
        )

    def _measures(self, log_ratios: np.ndarray) -> Column:
        hasher = NgramHasher(self.buckets, self.longest)

        def compute_metrics(texts: pa.Array) -> pa.Array:
            counts = []
            weights = np.zeros(len(texts), np.int64)
            for text_indices, buckets in hasher.by_length(texts):
                counts.append(np.bincount(text_indices, minlength=len(texts)))
                weights += np.bincount(
                    text_indices, log_ratios[buckets], len(texts)
                ).astype(np.int64)
            return to_struct_array(
                n_words=counts[0], n_features=sum(counts), weight=weights
            )

        return apply_text_kernel(
            lambda: compute_metrics,
            ", ".join(f"{name} bigint" for name in _METRIC_FIELDS),
        )

    def _noise(self) -> Column:
        hash_input = F.concat_ws(
            "", F.lit(f"{self.seed}:"), F.col("doc_id").cast("string")
        )
        hash_value = F.conv(F.substring(F.sha2(hash_input, 256), 1, 8), 16, 10).cast(
            "double"
        )
        return F.floor(-UNITS_PER_NAT * F.ln(-F.ln((hash_value + 0.5) / 2**32)))
