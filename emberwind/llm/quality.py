"""Quality filtering with adaptive thresholds per language and source.

Distributions differ between groups: German words are long, and forums contain many symbols. Each
signal is therefore summarized with a quantile sketch per language and source, and the resulting
thresholds are joined back to the documents. A document is rejected if it is an outlier in its group.

A null text has no words and fails, and long texts are not truncated. A null language or source forms
its own group. Duplicate rows are each counted and get the same result. Thresholds are inclusive, and
empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.llm import sketches
from emberwind.llm.arrays import mix64, to_struct_array
from emberwind.llm.frames import (
    unique_column_name,
    join_lookup,
    stored_steps,
    with_derived_columns,
)
from emberwind.llm.texts import (
    ByteSpans,
    TextBatch,
    is_whitespace,
    apply_text_kernel,
    compute_ngram_hashes,
)
from emberwind.storage.scratch import materialize

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts. High outliers are flagged, as are low ones if `two_sided` is set.

    `flat_spread` is a lower bound on a group's spread, applied only when the sketch cannot estimate
    it: when the median equals an outer decile, or when the 10th percentile is zero.
    Any text may exceed its upper threshold by an absolute count of `allowance`.
    """

    count: str
    per: str
    flat_spread: float
    two_sided: bool = False
    allowance: int = 0


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.4, two_sided=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.02),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.09),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.04),
    # One line of contact details can triple this ratio in a short text that is otherwise fine.
    "non_letters": QualitySignal("n_non_letters", "word_chars", 0.05, allowance=30),
}


@dataclass(frozen=True)
class QualityRules:
    """A document quality filter with configurable strictness.

    A text fails the base rules if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of them are in repeated n-grams; such texts do not affect the thresholds.
    Other texts may be up to `tolerance` spreads from their group's median. The statistics of a group
    with fewer than `min_documents` are shrunk towards its language's, and a language's towards the
    corpus's. Each group's bounds are capped at `leeway` times its language's tolerance, so that a
    uniformly low-quality source cannot pass by setting its own baseline.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tolerance: float = 5.0
    leeway: float = 3.0
    min_documents: int = 50

    def assess(self, docs_df: DataFrame) -> DataFrame:
        """Add `COUNT_FIELDS`, `base_failed`, `outliers` and `kept`, and drop `text`.

        `outliers` lists the signals that are outside their thresholds. Texts are read once.
        """
        counts_df = with_derived_columns(
            docs_df, _counts(), lambda result: {n: result[n] for n in COUNT_FIELDS}
        )
        counts_df = materialize(counts_df.drop("text"))
        counts = F.struct(*COUNT_FIELDS)
        joined_df, thresholds_col = self._with_thresholds(counts_df, counts)
        outliers = _outlier_signals(counts, F.col(thresholds_col))
        base_failed = self._base_failed(counts)
        is_valid = ~base_failed & (F.size(outliers) == 0)
        result_columns = {
            "base_failed": base_failed,
            "outliers": outliers,
            "kept": is_valid,
        }
        return joined_df.withColumns(result_columns).drop(thresholds_col)

    def keep(self, docs_df: DataFrame) -> DataFrame:
        """Return the passing documents unchanged. Texts are read twice rather than materialized."""
        counts_col = unique_column_name(docs_df, "counts")
        counts = F.col(counts_col)
        # The generator blocks predicate pushdown, which would recompute the counts for every text.
        counts_df = docs_df.withColumn(counts_col, F.explode(F.array(_counts())))
        joined_df, thresholds_col = self._with_thresholds(counts_df, counts)
        is_valid = ~self._base_failed(counts) & (
            F.size(_outlier_signals(counts, F.col(thresholds_col))) == 0
        )
        return joined_df.where(is_valid).drop(counts_col, thresholds_col)

    def thresholds(self, docs_df: DataFrame) -> DataFrame:
        """Return a struct of `low` and `high` for each of `SIGNALS`, per `lang` and `source`."""
        return self._thresholds(docs_df, _counts())

    def _base_failed(self, counts: Column) -> Column:
        is_repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        return (counts["n_words"] < self.min_words) | is_repetitive

    def _with_thresholds(self, df: DataFrame, counts: Column) -> tuple[DataFrame, str]:
        thresholds_df = self._thresholds(df, counts)
        return join_lookup(
            df, thresholds_df, lang=F.col("lang"), source=F.col("source")
        )

    def _thresholds(self, df: DataFrame, counts: Column) -> DataFrame:
        counts_df, counts = df.select("lang", "source", counts.alias("counts")), F.col(
            "counts"
        )
        passes_base = ~self._base_failed(counts)
        ratios = [
            F.when(passes_base, _signal_ratio(counts, name)).alias(name)
            for name in SIGNALS
        ]
        values_df = counts_df.select("lang", "source", *ratios).unpivot(
            ["lang", "source"], list(SIGNALS), "signal", "value"
        )
        with stored_steps(df.sparkSession) as store:
            sketches_df = store(
                sketches.sketch(values_df, ["lang", "source", "signal"], "value")
            )
            signal, lang = F.col("signal"), F.col("lang")
            stats_df = _compute_signal_stats(sketches_df, "lang", "source")
            stats_df, lang_stats_col = join_lookup(
                stats_df,
                store(_compute_signal_stats(sketches_df, "lang")),
                lang=lang,
                signal=signal,
            )
            stats_df, corpus_stats_col = join_lookup(
                stats_df, store(_compute_signal_stats(sketches_df)), signal=signal
            )

            lang_stats = self._blended(F.col(lang_stats_col), F.col(corpus_stats_col))
            group_stats = self._blended(
                F.struct("count", "median", "spread"), lang_stats
            )
            group_margin = self.tolerance * group_stats["spread"]
            lang_margin = self.leeway * self.tolerance * lang_stats["spread"]
            bounds = F.struct(
                F.greatest(
                    group_stats["median"] - group_margin,
                    lang_stats["median"] - lang_margin,
                ).alias("low"),
                F.least(
                    group_stats["median"] + group_margin,
                    lang_stats["median"] + lang_margin,
                ).alias("high"),
            )
            bounds_by_signal = [
                F.max(F.when(signal == name, bounds)).alias(name) for name in SIGNALS
            ]
            return materialize(
                stats_df.groupBy("lang", "source").agg(*bounds_by_signal)
            )

    def _blended(self, stats: Column, prior: Column) -> Column:
        weight = F.least(stats["count"] / self.min_documents, F.lit(1.0))
        blends = {
            n: weight * stats[n] + (1 - weight) * prior[n] for n in ("median", "spread")
        }
        return F.struct(
            *(F.coalesce(blend, prior[n]).alias(n) for n, blend in blends.items())
        )


def _compute_signal_stats(sketches_df: DataFrame, *keys: str) -> DataFrame:
    """Merge the sketches by `keys` and return each signal's `count`, `median` and `spread`.

    Low-quality texts skew one tail, so the spread is twice the distance from the median to the
    nearer of the 10th and 90th percentiles.
    """
    keys = [*keys, "signal"]
    probabilities = {"lower": 0.1, "median": 0.5, "upper": 0.9}
    quantiles_df = sketches.estimate_quantiles(
        sketches.merge(sketches_df, keys), keys, probabilities
    )
    raw_spread = F.expr("2 * least(median - lower, upper - median)")
    signal = F.col("signal")
    is_flat = (raw_spread == 0) | (F.col("lower") == 0)
    min_spreads = (
        F.when(is_flat & (signal == name), s.flat_spread) for name, s in SIGNALS.items()
    )
    spread = F.greatest(raw_spread, *min_spreads)
    return quantiles_df.select(*keys, "count", "median", spread.alias("spread"))


def _signal_ratio(counts: Column, name: str) -> Column:
    return F.try_divide(counts[SIGNALS[name].count], counts[SIGNALS[name].per])


def _outlier_signals(counts: Column, thresholds: Column) -> Column:
    def is_outlier(name: str) -> Column:
        signal = SIGNALS[name]
        ratio = _signal_ratio(counts, name)
        bounds = thresholds[name]
        high = bounds["high"] + F.try_divide(
            F.lit(signal.allowance), counts[signal.per]
        )
        return (ratio > high) | (F.lit(signal.two_sided) & (ratio < bounds["low"]))

    return F.array_compact(
        F.array(*(F.when(is_outlier(name), name) for name in SIGNALS))
    )


def _counts() -> Column:
    return apply_text_kernel(
        lambda: _count_batch, ", ".join(f"{name} bigint" for name in COUNT_FIELDS)
    )


def _count_batch(batch: pa.Array) -> pa.Array:
    """Compute `COUNT_FIELDS` for each text.

    Only lines that contain a word are counted. All non-ASCII characters are treated as letters.
    """
    texts = TextBatch.of(batch)
    data, words = texts.data, texts.words()
    lines = texts.runs(data != ord("\n"))
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate = pd.Index(texts.hashes(lines) ^ mix64(lines.owners)).duplicated()
    in_word = ~is_whitespace(data)

    def count_per_text(text_idx: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, minlength=len(texts))

    return to_struct_array(
        n_words=count_per_text(words.owners),
        word_chars=texts.count(in_word & (data & 0xC0 != 0x80)),
        n_symbols=texts.count(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        n_dup_lines=count_per_text(lines.owners[has_words & is_duplicate]),
        n_repeat_words=count_per_text(words.owners[_in_repeated_window(texts, words)]),
        n_lines=count_per_text(lines.owners[has_words]),
        n_capitals=texts.count(data - ord("A") < 26),
        n_non_letters=texts.count(
            in_word & ((data | 0x20) - ord("a") >= 26) & (data < 0x80)
        ),
    )


def _in_repeated_window(texts: TextBatch, words: ByteSpans) -> np.ndarray:
    ngram_starts, ngram_hashes = compute_ngram_hashes(
        texts.hashes(words), words.owners, REPEAT_WINDOW
    )
    repeated_starts = ngram_starts[
        pd.Index(ngram_hashes ^ mix64(words.owners[ngram_starts])).duplicated(
            keep=False
        )
    ]
    mask = np.zeros(len(words.owners), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
