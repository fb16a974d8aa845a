"""Test repeated passage removal against a brute-force sliding window count."""

import hashlib
import random
import re
from collections import Counter

import pytest

from emberwind.llm import queries
from emberwind.llm.repeats import RepeatRemoval
from emberwind.operators.joins import BROADCAST_LIMIT_CONF_KEY
from tests.llm.corpora import (
    conflicting_columns_preserved,
    replace_random_words,
    edge_case_rows,
    generate_text,
)


def brute_force(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[n : n + window_size])
        for text in texts
        for n in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for n in range(len(text) - window_size + 1):
            if counts[hash(text[n : n + window_size])] > 1:
                mask[n : n + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )


def assert_matches_brute_force(removal, rows, docs_df):
    actual = removal.apply(docs_df).drop("text").collect()
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept)) for row in actual
    ) == Counter(brute_force(rows, removal.min_bytes))
    assert conflicting_columns_preserved(actual)


def test_finds_exact_byte_spans_on_edge_cases(documents):
    base = generate_text("base", 900)
    passage = generate_text("passage", 60)
    ascii_texts = [
        generate_text(seed, 200).encode("ascii", "ignore").decode() for seed in range(3)
    ]
    texts = [replace_random_words(base, n, n) for n in range(12)]
    texts += [
        f"{generate_text(n, n)}|{passage[n % 7 :]}#{generate_text(-n, 40)}"
        for n in range(100, 160)
    ]
    texts += [
        f"<{ascii_texts[0][:200]}>",
        f"[{ascii_texts[0][:200]}]",
        f"<{ascii_texts[1][:199]}>",
        ascii_texts[1][:199],
    ]
    # A passage split across adjacent documents must not count as an occurrence.
    texts += [
        ascii_texts[2][:300],
        "!" + ascii_texts[2][:150],
        "",
        "",
        ascii_texts[2][150:300] + "?",
    ]
    texts += [
        "b" * 200,
        "c" * 201,
        "de" * 101,
        f"é{passage}é",
        f"ũ{passage}è",
        "short",
        "short",
    ]
    texts += [f"{generate_text('own', 50)} 1 {generate_text('own', 50)}"]
    rows = [*enumerate(texts), *edge_case_rows()]
    assert_matches_brute_force(RepeatRemoval(), rows, documents(rows))


@pytest.mark.parametrize(
    "removal",
    [
        RepeatRemoval(13, 2),
        RepeatRemoval(14, 9, runs_per_bucket=40),
        RepeatRemoval(12, 50),
    ],
)
def test_dense_random_repeats_match_brute_force(documents, configure, removal):
    configure(BROADCAST_LIMIT_CONF_KEY, "0")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = random.Random(removal.min_bytes)
    rows = [
        (n, "".join(rng.choices("aaabbc", k=rng.randrange(160)))) for n in range(150)
    ]
    assert_matches_brute_force(removal, rows, documents(rows))


def test_query_matches_brute_force(spark, sample_dir, sample_sql):
    expected = Counter()
    for doc_id, spans, retained in brute_force(
        sample_sql("SELECT doc_id, text FROM documents"), 200
    ):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(retained).hexdigest()
        expected[doc_id, len(retained) + n_removed, n_removed, len(spans), digest] += 1
    assert (
        Counter(map(tuple, queries.repeated_passages(spark, sample_dir).collect()))
        == expected
    )


def test_empty_input_returns_no_rows(documents):
    assert RepeatRemoval().apply(documents([])).count() == 0
