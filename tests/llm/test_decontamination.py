"""Tests for copy and paraphrase detection, false positives on clean text, and SVD accuracy."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Broadcast

from emberwind.llm import queries
from emberwind.llm.decontamination import (
    LeakRules,
    common_subsequence_length,
    find_leaks,
    drop_contaminated,
)
from emberwind.llm.latent import NUM_TERMS, Passages, fit_latent_space
from emberwind.operators.joins import BROADCAST_LIMIT_CONF_KEY
from tests.llm.corpora import (
    conflicting_columns_preserved,
    replace_random_words,
    edge_case_rows,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"
# Synthetic benchmark items of 14 to 92 words.
BENCHMARK_ITEMS = [(n, generate_text(f"item {n}", 14 + 2 * n)) for n in range(40)]


def embed_passage(seed, passage):
    return f"{generate_text(f'before {seed}', 40 + seed % 37)} {passage} {generate_text(f'after {seed}', 90)}"


def paraphrase(text, seed):
    """Return the text with a fifth of its words replaced and two adjacent words swapped."""
    words = replace_random_words(text, seed, len(text.split()) // 5).split()
    index = random.Random(seed).randrange(len(words) - 1)
    words[index : index + 2] = reversed(words[index : index + 2])
    return " ".join(words)


def get_leak_pairs(rows):
    return {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_bit_parallel_lcs_matches_dynamic_programming(first, second):
    row = [0] * (len(second) + 1)
    for left in first:
        prev_row, row = row, [0]
        for n, right in enumerate(second):
            row.append(
                prev_row[n] + 1 if left == right else max(prev_row[n + 1], row[n])
            )
    assert common_subsequence_length(first, second) == row[-1]


def test_singular_values_match_exact_svd(documents):
    texts = [generate_text(n, 90) for n in range(12)]
    space = fit_latent_space(documents(enumerate(texts)), rank=100)
    _, terms = Passages.of(pa.array([text.encode() for text in texts])).tiling()
    matrix = (
        np.stack([np.bincount(row, minlength=NUM_TERMS + 1) for row in terms])
        * space.idf
    )
    assert np.allclose(
        space.singular_values, np.linalg.svd(matrix, compute_uv=False), rtol=1e-3
    )


def test_detects_copies_among_edge_cases_and_duplicate_documents(documents, table):
    rows = [(n, embed_passage(n, text)) for n, text in BENCHMARK_ITEMS]
    uppercased = [(n, text.upper().replace(" ", ",\n")) for n, text in BENCHMARK_ITEMS]
    rows += [(100 + n, embed_passage(n, f"“{text}”")) for n, text in uppercased]
    rows += [
        (200, f"{generate_text('far', 200_000)} {BENCHMARK_ITEMS[0][1]}"),
        (201, BENCHMARK_ITEMS[1][1]),
        *edge_case_rows(),
    ]
    rows += [(1000 + n, generate_text(n, 300)) for n in range(300)]
    rows += [(2000 + n, generate_text("crowd", 8000)) for n in range(60)]
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[0],
        (50, None),
        (51, ""),
        (52, "ba ke li"),
        (None, generate_text("absent", 30)),
    ]
    actual = (
        find_leaks(documents(rows), table(BENCHMARK_SCHEMA, items))
        .drop("text")
        .collect()
    )
    assert get_leak_pairs(actual) == {
        (base + n, n) for n in range(40) for base in (0, 100)
    } | {
        (200, 0),
        (201, 1),
    }
    assert len(actual) == len(rows) and conflicting_columns_preserved(actual)


def test_search_has_high_recall_against_exhaustive_search(documents, table):
    rows = [
        (n, embed_passage(n, paraphrase(BENCHMARK_ITEMS[n % 40][1], n)))
        for n in range(200)
    ]
    docs = documents(rows + [(1000 + n, generate_text(n, 200)) for n in range(100)])
    benchmark = table(BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    exhaustive = get_leak_pairs(
        find_leaks(docs, benchmark, LeakRules(min_cosine=-2)).collect()
    )
    actual = get_leak_pairs(find_leaks(docs, benchmark).collect())
    assert actual <= exhaustive <= {(n, n % 40) for n in range(200)}
    assert len(exhaustive) >= 190 and len(actual) >= 0.95 * len(exhaustive)


def test_flags_excerpts_of_long_items_but_not_short_phrases_or_filler(documents, table):
    items = [(n, generate_text(f"long item {n}", 400)) for n in range(40)]

    def embed_excerpt(n, length):
        return embed_passage(n, " ".join(items[n][1].split()[7 * n : 7 * n + length]))

    rows = [(n, embed_excerpt(n, 40)) for n in range(40)] + [
        (100 + n, embed_excerpt(n, 15)) for n in range(40)
    ]
    rows += [(300 + n, embed_excerpt(n, 10)) for n in range(40)]
    rows += [
        (200, embed_passage(0, "0 1 " * 30)),
        *((1000 + n, generate_text(n, 300)) for n in range(200)),
    ]
    benchmark = table(
        BENCHMARK_SCHEMA, [*items, (50, f"{generate_text('table', 300)} {'0 1 ' * 30}")]
    )
    actual = get_leak_pairs(find_leaks(documents(rows), benchmark).collect())
    assert actual == {(base + n, n) for n in range(40) for base in (0, 100)}


def test_flags_short_quotes_and_items_but_not_chance_matches(documents, table):
    # Synthetic items: 50 words, three to seven rare words, and the two most frequent words.
    long_items = [(n, generate_text(f"quoted {n}", 50)) for n in range(24)]
    short_items = [
        (100 + n, " ".join(f"q{n}x{k}" for k in range(n))) for n in range(3, 8)
    ]
    rows = [
        (n, embed_passage(n, " ".join(text.split()[n : n + 13 + n % 12])))
        for n, text in long_items
    ]
    rows += [(n, embed_passage(n, text)) for n, text in short_items]
    rows += [(200, "Ba, ke!"), (201, embed_passage(1, "ba ke"))]
    rows += [(300, text) for text in ("q3x0 q3x1", "q3x2") for _ in range(3)]
    rows += [(1000 + n, generate_text(n, 300)) for n in range(100)]
    result_df = find_leaks(
        documents(rows),
        table(BENCHMARK_SCHEMA, [*long_items, *short_items, (200, "ba ke")]),
    )
    assert get_leak_pairs(result_df.collect()) == {
        (n, n) for n, _ in long_items + short_items
    } | {(200, 200)}


@pytest.mark.parametrize("others", [200, 2000])
def test_detects_short_items_regardless_of_corpus_size(documents, table, others):
    items = [(n, generate_text(f"short {n}", 4 + n % 4)) for n in range(400)]
    rows = [(n, embed_passage(n, text)) for n, text in items]
    rows += [(1000 + n, generate_text(n, 1500)) for n in range(others)]
    leak_pairs = get_leak_pairs(
        find_leaks(documents(rows), table(BENCHMARK_SCHEMA, items))
        .drop("text")
        .collect()
    )
    hits_by_length = Counter(
        item_id % 4 for doc_id, item_id in leak_pairs if doc_id == item_id
    )
    assert min(hits_by_length[extra_words] for extra_words in range(4)) >= 90
    assert len({doc_id for doc_id, _ in leak_pairs if doc_id >= 1000}) <= 0.005 * others


def test_partial_match_requires_answer_with_blockwise_broadcast(
    documents, table, configure
):
    configure(BROADCAST_LIMIT_CONF_KEY, "5000")
    question = " ".join(f"q{n}" for n in range(30))
    answer = "forty two zebras"
    partial_question = " ".join(
        word for n, word in enumerate(question.split()) if n % 3
    )
    rows = [
        (1, embed_passage(1, f"{partial_question} {answer}")),
        (2, embed_passage(2, partial_question)),
        (3, embed_passage(3, answer)),
    ]
    rows += [
        (4, embed_passage(4, BENCHMARK_ITEMS[5][1])),
        *((n, generate_text(n, 300)) for n in range(5, 60)),
    ]
    docs = documents(rows)
    clean_df = drop_contaminated(
        docs, table(BENCHMARK_SCHEMA, [(99, question, answer), *BENCHMARK_ITEMS[4:7]])
    )
    assert clean_df.columns == docs.columns
    assert {row.doc_id for row in clean_df.collect()} == set(range(2, 60)) - {4}


def test_broadcast_blocks_find_same_leaks_and_are_destroyed(
    documents, table, configure, monkeypatch
):
    def collect_leaks():
        leaks_df = find_leaks(docs, benchmark).selectExpr("doc_id", "inline(leaks)")
        return sorted(leaks_df.select("doc_id", "item_id", "overlap").collect())

    docs = documents(
        (n, embed_passage(n, BENCHMARK_ITEMS[n][1]) if n < 8 else generate_text(n, 200))
        for n in range(40)
    )
    benchmark = table(BENCHMARK_SCHEMA, BENCHMARK_ITEMS[:8])
    expected = collect_leaks()
    destroy_calls = []
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda block: destroy_calls.append(original_destroy(block)),
    )
    configure(BROADCAST_LIMIT_CONF_KEY, "10000")
    assert collect_leaks() == expected and len(expected) == 8 and len(destroy_calls) > 1


def test_detects_all_verbatim_items_in_sample_data(spark, sample_dir):
    items = [
        row.text for row in queries.read_table(spark, sample_dir, "benchmark").collect()
    ]
    docs = queries.read_table(spark, sample_dir).collect()
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flagged = (
        queries.benchmark_leaks(spark, sample_dir).filter("contaminated").collect()
    )
    assert verbatim_ids <= {row.doc_id for row in flagged} and len(
        flagged
    ) <= 1.1 * len(verbatim_ids)


def test_empty_input_returns_no_leaks(documents, table):
    assert (
        find_leaks(documents([]), table(BENCHMARK_SCHEMA, BENCHMARK_ITEMS)).count() == 0
    )
    for text in (None, generate_text(1, 99)):
        assert (
            not find_leaks(documents([(1, text)]), table(BENCHMARK_SCHEMA, []))
            .first()
            .contaminated
        )
