"""Test quality metrics against brute force, sketch accuracy and adaptive thresholds."""

import math
import random
import re
from collections import Counter

import pandas as pd
import pytest

from emberwind.llm import queries, sketches
from emberwind.llm.quality import SIGNALS, QualityRules
from emberwind.operators.joins import BROADCAST_LIMIT_CONF_KEY
from tests.llm.corpora import (
    conflicting_columns_preserved,
    edge_case_rows,
    generate_text,
    words_of,
)

BASE_METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_base_metrics(text):
    words = words_of(text, lower_case=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {n + k for n, t in enumerate(trigrams) if counts[t] > 1 for k in range(3)}
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 50 or 100 * n_repeated > 50 * len(words),
    )


def generate_text_with_symbols(seed, interval, symbols="#"):
    """Generate low-quality text by appending symbols to one in every `interval` words."""
    words = generate_text(seed, 120).split()
    return " ".join(
        word + symbols * (n % interval == 0) for n, word in enumerate(words)
    )


def test_base_metrics_match_brute_force_on_edge_cases(documents):
    rng = random.Random(1)
    tokens = [
        "a",
        "A",
        "b c",
        "é#",
        "<|>",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "longerthaneight",
    ]
    rows = [(n, "".join(rng.choices(tokens, k=rng.randrange(150)))) for n in range(300)]
    half_repeated = " ".join(["w"] * 25 + [f"u{n}" for n in range(25)])
    rows += [
        (400, half_repeated),
        (401, "w " + half_repeated),
        (402, generate_text(0, 49)),
        *edge_case_rows(),
    ]
    actual = QualityRules().assess(documents(rows)).collect()
    assert Counter(
        (r.doc_id, *(r[name] for name in BASE_METRIC_COLUMNS)) for r in actual
    ) == Counter((doc_id, *compute_base_metrics(text)) for doc_id, text in rows)
    assert not any(row.kept and row.base_failed for row in actual)
    assert conflicting_columns_preserved(actual)


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_thresholds_adapt_to_source_within_bounds(
    documents, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_CONF_KEY, broadcast_limit)
    rows = [(n, generate_text(n, 120), "en", "news") for n in range(400)]
    rows += [
        (1000 + n, generate_text_with_symbols(n, 5), "en", None) for n in range(60)
    ]
    rows += [
        (2000 + n, generate_text_with_symbols(n, 1, "$$"), "en", "junk")
        for n in range(60)
    ]
    rows += [
        (3000, generate_text_with_symbols("x", 5), "en", "news"),
        (3001, generate_text_with_symbols("x", 5), "fr", "tiny"),
    ]
    rows += [(500, generate_text("y", 120), None, "tiny")] * 2
    rows += [(3002, generate_text(1, 120).upper(), "en", "news")]
    docs_df = documents(rows)
    filtered_df = QualityRules().keep(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        r[0] for r in rows if r[0] < 2000
    )


def test_thresholds_depend_on_spread_for_sources_with_same_median(documents):
    def generate_capitalized_text(seed, count):
        words = [f"w{seed}x{n}".ljust(8, "q") for n in range(200)]
        return " ".join(
            word.title() if n < count else word for n, word in enumerate(words)
        )

    rows = [
        (n, generate_capitalized_text(1, 48 + n % 5), "en", "even") for n in range(100)
    ]
    rows += [
        (100 + n, generate_capitalized_text(1, 30 + n % 5 * 10), "en", "varied")
        for n in range(100)
    ]
    rows += [
        (n, generate_capitalized_text(1, 90), "en", s)
        for n, s in ((500, "even"), (501, "varied"))
    ]
    rejected = QualityRules().assess(documents(rows)).where("NOT kept").collect()
    assert [(row.doc_id, row.outliers) for row in rejected] == [(500, ["capitals"])]


def test_filter_decisions_match_exact_quantile_thresholds(spark, sample_dir):
    docs = QualityRules().assess(queries.read_table(spark, sample_dir))
    docs = docs.where("NOT base_failed").toPandas()

    def compute_baseline(values, flat_spread, prior=None):
        values = sorted(values)
        low, median, high = (
            values[math.ceil(q * len(values)) - 1] for q in (0.1, 0.5, 0.9)
        )
        spread = 2 * min(median - low, high - median)
        stats = pd.Series(
            [median, spread if low and spread else max(spread, flat_spread)]
        )
        weight = 1 if prior is None else min(len(values) / 50, 1)
        return weight * stats + (1 - weight) * (stats if prior is None else prior)

    # Each document's largest deviation across all signals, scaled so that the threshold is 1.
    outlier_scores = pd.Series(0.0, docs.index)
    for signal in SIGNALS.values():
        ratios = docs[signal.count] / docs[signal.per]
        corpus_stats = compute_baseline(ratios, signal.flat_spread)
        allowance = signal.allowance / docs[signal.per]
        for (lang, _), group_ratios in ratios.groupby([docs.lang, docs.source]):
            lang_stats = compute_baseline(
                ratios[docs.lang == lang], signal.flat_spread, corpus_stats
            )
            group_stats = compute_baseline(group_ratios, signal.flat_spread, lang_stats)
            for (median, spread), multiplier in (group_stats, 5), (lang_stats, 15):
                deviation = (group_ratios - allowance[group_ratios.index] - median) / (
                    multiplier * spread
                )
                outlier_scores = outlier_scores.combine(
                    deviation.abs() if signal.two_sided else deviation, max, 0
                )
    is_unambiguous = (outlier_scores - 1).abs() > 0.1
    assert is_unambiguous.mean() > 0.99 and not docs.kept.all()
    assert (docs.kept == (outlier_scores <= 1))[is_unambiguous].all()


def test_filter_decisions_agree_with_held_out_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    assessed_df = queries.quality_verdicts(spark, sample_dir).where("NOT base_failed")
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in assessed_df.join(labels_df, "doc_id").collect()
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_merged_sketches_approximate_global_quantiles(frame):
    rng = random.Random(2)
    values = [0.0] * 200 + [rng.lognormvariate(0, 2) + 0.001 for _ in range(2800)]
    df = frame(
        "day bigint, value double", [(n % 7, v) for n, v in enumerate([*values, None])]
    )
    merged_df = sketches.merge(sketches.sketch(df, ["day"], "value"), [])
    probabilities = {"low": 0.05, "median": 0.5, "high": 0.99}
    estimates = sketches.estimate_quantiles(merged_df, [], probabilities).first()
    assert estimates["count"] == len(values)
    for name, probability in probabilities.items():
        exact = sorted(values)[math.ceil(probability * len(values)) - 1]
        assert estimates[name] == pytest.approx(exact, rel=sketches.RELATIVE_ERROR)


def test_empty_input_returns_no_rows(documents):
    assert QualityRules().assess(documents([])).count() == 0
