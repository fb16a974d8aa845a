"""Test importance resampling against brute-force n-gram enumeration."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from emberwind.llm import queries
from emberwind.llm.ngram_buckets import NgramHasher
from emberwind.llm.resampling import ImportanceResampler
from emberwind.operators.joins import BROADCAST_LIMIT_CONF_KEY
from tests.llm.corpora import edge_case_rows, generate_text


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def hash_ngram_buckets(text):
    words = tokenize_words(text)
    ngrams = (words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def brute_force(rows, targets, percent=5):
    features = [hash_ngram_buckets(text) for _, text in rows]
    source_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngram_buckets(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored, eligible = [], []
    for (doc_id, text), buckets in zip(rows, features):
        hash_key = f"42:{'' if doc_id is None else doc_id}"
        doc_hash = int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16)
        weight = sum(log_ratios[bucket] for bucket in buckets)
        score = weight + math.floor(
            -1000 * math.log(-math.log((doc_hash + 0.5) / 2**32))
        )
        scored.append([doc_id, len(buckets), weight, score, None])
        eligible += scored[-1:] * (len(tokenize_words(text)) >= 20)
    eligible.sort(key=lambda row: (-row[3], -math.inf if row[0] is None else row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, scored))


@settings(deadline=None)
@given(
    st.lists(st.text("aXx7 _é😀\0\n", max_size=30) | st.text(), min_size=1, max_size=6)
)
def test_batch_hashing_matches_per_text_hashing(texts):
    batch = pa.array([text.encode() for text in texts], pa.binary())
    actual = [
        pair
        for ngrams in NgramHasher(10_000, 3).by_length(batch)
        for pair in zip(*ngrams)
    ]
    expected = [
        (n, bucket)
        for n, text in enumerate(texts)
        for bucket in hash_ngram_buckets(text)
    ]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize(("percent", "broadcast_limit"), [(29, "0"), (100, "1000000")])
def test_weights_and_ranks_match_brute_force(
    documents, configure, percent, broadcast_limit
):
    configure(BROADCAST_LIMIT_CONF_KEY, broadcast_limit)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (n, generate_text(n, 15 + n % 30).title()) for n in range(200)
    ] + edge_case_rows()
    rows += [(500, generate_text("crowd", 25))] * 100
    targets = [generate_text(f"target {n}", 40) for n in range(20)] + [None, ""]
    docs_df = documents(rows)
    target_df = documents(enumerate(targets))
    actual = (
        ImportanceResampler(share=percent / 100).apply(docs_df, target_df).collect()
    )
    scores = Counter(
        (r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in actual
    )
    assert scores == brute_force(rows, targets, percent)
    assert Counter((r.doc_id, r.text) for r in actual) == Counter(rows)
    assert all(
        r.row == r.found == r.value == r.lane == r["part_of.it"] == "mine"
        for r in actual
    )


def test_sampling_prefers_documents_similar_to_target(documents):
    def generate_target_text(seed):
        return generate_text(seed, 60).replace("a", "y").replace("e", "w")

    docs_df = documents(
        (n, generate_target_text(n) if n < 20 else generate_text(n, 60))
        for n in range(400)
    )
    target_df = documents((n, generate_target_text(f"target {n}")) for n in range(200))
    sampled = ImportanceResampler().draw(docs_df, target_df).collect()
    assert sorted(row.doc_id for row in sampled) == list(range(20))


def test_query_matches_brute_force(spark, sample_dir, sample_sql):
    result_df = queries.resampled_documents(spark, sample_dir)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    targets = [text for (text,) in sample_sql("SELECT text FROM benchmark")]
    expected = brute_force(sample_sql("SELECT doc_id, text FROM documents"), targets)
    assert Counter(map(tuple, result_df.collect())) == expected


def test_tasks_do_not_require_package_on_executors(documents, monkeypatch):
    modules = set()
    original_reducer = cloudpickle.Pickler.reducer_override

    def reducer_spy(pickler, value):
        modules.add(str(getattr(value, "__module__", "")))
        return original_reducer(pickler, value)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", reducer_spy)
    ImportanceResampler().apply(documents([]), documents([]))
    subpackages = {
        name.split(".")[1] for name in modules if name.startswith("emberwind.")
    }
    assert subpackages == {"llm"}


def test_handles_empty_source_or_target(documents):
    rows = [(1, generate_text(1, 30))]
    assert ImportanceResampler().apply(documents([]), documents(rows)).count() == 0
    actual = ImportanceResampler().apply(documents(rows), documents([])).first()
    assert (1, actual.n_features, actual.weight, actual.score, None) in brute_force(
        rows, []
    )
