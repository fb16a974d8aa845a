"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import chain, combinations

import pyarrow as pa
import pytest

from emberwind.llm import jaccard, queries
from emberwind.llm.jaccard import JaccardJoin
from emberwind.operators.joins import BROADCAST_LIMIT_CONF_KEY
from tests.llm.corpora import (
    conflicting_columns_preserved,
    replace_random_words,
    edge_case_rows,
    generate_text,
    words_of,
)


def brute_force(rows, width=5, percent=75):
    shingle_sets = []
    for _, text in rows:
        words = words_of(text)
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[n : n + width]) for n in starts})
    labels = list(range(len(rows)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, labels):
        ids = [
            row[0]
            for row, label in zip(rows, labels)
            if label == component and row[0] is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None)


def classes(join, docs):
    rows = join.classify(docs).drop("text").collect()
    assert conflicting_columns_preserved(rows)
    return Counter((row.doc_id, row.n_shingles, row.component_id) for row in rows)


def test_clusters_match_brute_force_on_chains_large_groups_and_edge_cases(documents):
    chain_words = generate_text("chain", 400).split()
    base = generate_text("base", 150)
    passage = generate_text("passage", 90)
    unique_words = [f"w{n}" for n in range(50)]
    texts = [" ".join(chain_words[n : n + 100]) for n in range(0, 300, 10)]
    texts += [replace_random_words(base, n, n % 8) for n in range(120)]
    texts += [f"{passage} {generate_text(n, 5 + n)}" for n in range(40)]
    texts += [" ".join(unique_words[:size]) for size in (44, 34, 26)]
    texts += [
        "a b",
        "A\tB ",
        "b a",
        "a b c d",
        "É",
        "é",
        *(generate_text(n, 60) for n in range(50, 80)),
    ]
    random.Random(5).shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]
    assert classes(JaccardJoin(), documents(rows)) == Counter(brute_force(rows))


@pytest.mark.parametrize("width, percent, alphabet", [(1, 75, 30), (2, 50, 7)])
def test_finds_all_matches_among_near_threshold_pairs(
    documents, configure, monkeypatch, width, percent, alphabet
):
    monkeypatch.setattr(jaccard, "_SETS_PER_LANE", 7)
    configure(BROADCAST_LIMIT_CONF_KEY, "0")
    rng = random.Random(percent)
    texts = (rng.choices(range(alphabet), k=rng.randrange(6, 30)) for _ in range(350))
    rows = [(n, " ".join(map(str, words))) for n, words in enumerate(texts)]
    expected = Counter(brute_force(rows, width, percent))
    assert any(doc_id != component for doc_id, _, component in expected)
    assert classes(JaccardJoin(width, percent / 100), documents(rows)) == expected


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs generated in each pass."""
    counts = []
    original_candidates = jaccard._candidates

    def spy_candidates(*args):
        counts.append(original_candidates(*args).count())
        return original_candidates(*args)

    monkeypatch.setattr(jaccard, "_candidates", spy_candidates)
    return counts


def generate_template_pages(count, slots, wordings):
    """Generate synthetic pages by filling each template slot with a randomly chosen wording."""
    rng = random.Random(slots)
    choices = [
        [
            " ".join(f"s{slot}v{variant}w{n}" for n in range(15 + 2 * variant))
            for variant in range(wordings)
        ]
        for slot in range(slots)
    ]
    return [(n, " ".join(map(rng.choice, choices))) for n in range(count)]


def test_bitmap_filter_keeps_all_matches_with_few_false_positives(spark):
    # Synthetic sets that fill each of 16 slots with one of two runs of shingles.
    rng = random.Random(3)
    runs = [[rng.randrange(-(2**63), 2**63) for _ in range(20)] for _ in range(32)]
    sets = [
        {*chain(*(runs[2 * n + rng.randrange(2)] for n in range(16)))}
        for _ in range(400)
    ]
    pairs = list(combinations(range(len(sets)), 2))
    matches = {
        (a, b)
        for a, b in pairs
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    }

    nodes = pa.table({"node": range(len(sets)), "shingles": list(map(list, sets))})
    nodes = spark.createDataFrame(nodes)
    hot_shingle_exprs = (
        "0 AS shingle",
        "320L AS size",
        "320L AS reach",
        f"{len(sets)} AS n_sets",
    )
    postings = nodes.selectExpr("node", "node AS component", *hot_shingle_exprs)
    postings = jaccard._with_parity(postings, nodes, lambda df: df)
    candidates = jaccard._candidates(
        postings, postings, JaccardJoin()._parities_allow_link()
    )
    candidates = set(map(tuple, candidates.collect()))
    assert matches and matches <= candidates and len(candidates) < len(pairs) / 50


def test_bitmap_filter_keeps_all_matches_on_template_pages(documents, monkeypatch):
    calls = []
    original_with_parity = jaccard._with_parity
    monkeypatch.setattr(
        jaccard,
        "_with_parity",
        lambda *args: calls.append(1) or original_with_parity(*args),
    )
    rows = generate_template_pages(500, slots=16, wordings=2)
    expected = Counter(brute_force(rows))
    assert any(doc_id != component for doc_id, _, component in expected)
    assert classes(JaccardJoin(), documents(rows)) == expected
    assert calls


def test_large_near_duplicate_cluster_needs_few_comparisons(documents, compared):
    base = generate_text("crowd", 200)
    actual = classes(
        JaccardJoin(),
        documents((n, replace_random_words(base, n, 2)) for n in range(1500)),
    )
    assert {component for _, _, component in actual} == {0}
    assert sum(compared) < 10 * 1500


def test_query_matches_brute_force(spark, sample_dir, sample_sql):
    expected = Counter(brute_force(sample_sql("SELECT doc_id, text FROM documents")))
    actual = queries.near_duplicate_classes(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == expected


def test_deduplicate_keeps_one_row_per_cluster(documents):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in "abc")
    rows = [
        (5, text_a),
        (3, replace_random_words(text_a, 1, 1)),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (8, text_b),
    ]
    rows += [
        (None, text_c),
        (None, text_c),
        (9, generate_text("d", 100)),
        (10, None),
        (11, ""),
    ]
    docs = documents(rows)
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 7, None, 9, 10, 11]
    )


def test_empty_input_returns_no_rows(documents):
    assert JaccardJoin().classify(documents([])).count() == 0
