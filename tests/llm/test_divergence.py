"""Tests for the source divergence audit against dense Python integer and SQL references."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from emberwind.llm import queries
from emberwind.llm.divergence import DivergenceAudit
from emberwind.operators.joins import BROADCAST_LIMIT_CONF_KEY
from tests.llm.corpora import edge_case_rows, generate_text


def brute_force(rows, audit):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        lowered = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, sources in counts.items():
        vocab = [
            term for term, n in doc_freqs[lang].items() if n >= audit.min_documents
        ]

        def compute_shares(term_counts):
            total = sum(term_counts[term] + 5 for term in vocab)
            return {
                term: 1 + 10**9 * (term_counts[term] + 5) // total for term in vocab
            }

        p = {
            source: compute_shares(term_counts)
            for source, term_counts in sources.items()
        }
        q = compute_shares(sum(sources.values(), Counter()))
        for source, shares in p.items():
            pairs = {
                o: sum(abs(shares[t] - p[o][t]) for t in vocab)
                for o in p
                if o != source
            }
            terms = {
                t: shares[t] - q[t]
                for t in vocab
                if sources[source][t] and shares[t] > q[t]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, audit.top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )
                for rank, (item, value) in enumerate(ranked[:limit], 1):
                    yield lang, source, part, item, value, rank


@pytest.mark.parametrize(
    ("tile_terms", "tile_sources", "limit"), [(512, 128, 10**7), (40, 2, 0)]
)
def test_report_matches_brute_force_across_tile_sizes(
    documents, configure, tile_terms, tile_sources, limit
):
    configure(BROADCAST_LIMIT_CONF_KEY, str(limit))
    sources = ["hot", "hot", "hot", "é", "😀", "￿", None, ""]
    languages = ["en", "de", None]
    rows = [
        (n, generate_text(n, 60).title(), languages[n % 3], sources[n % 8])
        for n in range(240)
    ]
    rows += [(n, text, "en", "odd") for n, text in edge_case_rows()]
    rows += [
        (1, "12 34", "en", "wordless"),
        (2, "once", "rare", "a"),
        (3, None, "rare", "b"),
    ]
    rows += [(4, "alone", "single", "a")] * 3
    audit = DivergenceAudit(
        3, top_terms=12, tile_terms=tile_terms, tile_sources=tile_sources
    )
    actual = audit.report(documents(rows)).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force(rows, audit))
    assert ("rare", "a", "pair", "b", 0, 1) in actual


def test_top_terms_break_ties_across_cells_by_byte_order(documents):
    # With these totals, one extra occurrence in the source and two in the language cancel out.
    rows = [
        (1, "b b b 😀 😀 😀 a a a a ￿ ￿ ￿ ￿ z", "x", "one"),
        (2, "a ￿" + " z" * 38, "x", "two"),
    ]
    audit = DivergenceAudit(min_documents=1, top_terms=3)
    actual = audit.report(documents(rows)).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force(rows, audit))
    top_terms = sorted(
        (r.rank, r.item, r.value) for r in actual if r[1:3] == ("one", "term")
    )
    assert top_terms == [(1, "a", 10**8), (2, "b", 10**8), (3, "￿", 10**8)]


def test_shares_are_exact_for_counts_beyond_double_precision(spark):
    count = 10**17 + 1
    total = 3 * 10**17 + 19
    num_terms = 7
    df = spark.range(1).select(
        F.lit(total).alias("total"), F.lit(num_terms).alias("terms")
    )
    share = df.select(DivergenceAudit().share(F.lit(count), "total")).first()[0]
    assert share == 1 + 10**9 * (count + 5) // (total + 5 * num_terms)


def test_query_matches_reference_sql(spark, sample_dir, sample_sql):
    report = queries.source_divergence(spark, sample_dir)
    assert [dtype for _, dtype in report.dtypes] == ["string"] * 4 + ["bigint", "int"]
    expected = sample_sql(queries.SOURCE_DIVERGENCE_SQL)
    assert Counter(map(tuple, report.collect())) == Counter(expected)


def test_empty_input_returns_no_rows(documents):
    assert DivergenceAudit().report(documents([])).count() == 0
