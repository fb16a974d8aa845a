"""Tests for the perfect hash, and for line deduplication against brute force and SQL."""

import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from emberwind.llm import queries
from emberwind.llm.line_dedup import LineDedup
from emberwind.llm.perfect_hash import PerfectHash
from emberwind.operators.joins import BROADCAST_LIMIT_CONF_KEY, ROWS_PER_SALT_CONF_KEY
from tests.llm.corpora import (
    conflicting_columns_preserved,
    edge_case_rows,
    generate_text,
)


def brute_force(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    def rank(doc_id):
        return float("-inf") if doc_id is None else doc_id

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(rank(doc_id))
    canonical_ids = {
        k: max(ids)
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), rank(doc_id)) == rank(doc_id)
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("size", [0, 1, 2, 63, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 2), np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert perfect_hash.bits.nbytes * 8 <= 4 * size + 512


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_dedup_matches_brute_force_with_and_without_broadcast(
    documents, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_CONF_KEY, broadcast_limit)
    configure(ROWS_PER_SALT_CONF_KEY, "100")
    rng = random.Random(3)
    pool = [generate_text(n, 12) for n in range(150)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        "short",
    ] * 4
    whitespace_formats = ["{}", "{}", " \t{}\r", "{}\x0b", " {}"]

    def sample_line():
        line = rng.choice(pool)
        return rng.choice(whitespace_formats).format(
            rng.choice([line, line.encode().upper().decode()])
        )

    hot_line = generate_text("everywhere", 12)
    rows = [
        (n, "\n".join([sample_line() for _ in range(5)] + [hot_line] * (n % 3)))
        for n in range(201)
    ]
    rows += [
        (None, hot_line),
        *[(300, "one document that was delivered six times over")] * 6,
    ]
    rows += edge_case_rows()
    actual = LineDedup(lines_per_shard=16).apply(documents(rows)).collect()
    assert Counter(
        (r.doc_id, r.text, r.n_lines, r.n_dropped) for r in actual
    ) == Counter(brute_force(rows))
    assert conflicting_columns_preserved(actual)


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.execute(queries.DEDUPLICATED_LINES_SQL).fetchall()
    actual = queries.deduplicated_lines(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_empty_index_drops_no_lines(documents):
    assert (
        LineDedup().apply(documents([(1, generate_text(1, 30))])).first().n_dropped == 0
    )
    assert LineDedup().apply(documents([])).count() == 0
