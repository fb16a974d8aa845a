"""Tests for unigram scores against brute force, and for the context mixer on held-out text."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from emberwind.llm import context_mixing, queries
from emberwind.llm.arrays import columns_to_numpy
from emberwind.llm.context_mixing import ContextMixer, _BitCounts, _MixerNetwork
from emberwind.llm.unigram import compute_unigram_scores
from emberwind.operators.joins import BROADCAST_LIMIT_CONF_KEY
from tests.llm.corpora import (
    conflicting_columns_preserved,
    edge_case_rows,
    generate_text,
    words_of,
)

END_SENTINEL = object()


def encode_events(text):
    padded = b"\xff" * 5 + (text or "").encode().lower() + b"\xff"
    return np.array([int.from_bytes(padded[n : n + 6]) for n in range(len(padded) - 5)])


def build_reference_network(model):
    """Build an unsharded network with all context counts computed directly from the events."""
    events = columns_to_numpy(model.counts.events.toArrow(), "event", "times")
    return _MixerNetwork(_BitCounts(events, events, events), model.parameters)


class ReferenceCounts:
    """Dictionary-backed counts of the zero and one bits that follow each context."""

    def __init__(self, texts):
        events = (event for text in texts for event in encode_events(text))
        self.counts = Counter(step for event in events for step in self.steps(event))

    @staticmethod
    def steps(event):
        history = int(event >> 8).to_bytes(5)
        bits = f"{event & 0xFF:08b}"
        contexts = [*(history[-n:] for n in range(1, 6)), re.split(rb"\s", history)[-1]]
        return [
            (*context_key, bits[:n], bits[n])
            for context_key in enumerate(contexts)
            for n in range(8)
        ]

    def seen(self, events):
        steps = (step for event in events for step in self.steps(event))
        bit_counts = [self.counts[*step[:-1], bit] for step in steps for bit in "01"]
        return (
            np.array(bit_counts, np.float32).reshape(-1, 6, 8, 2).transpose(1, 2, 0, 3)
        )


def compute_bits_from_events(network, text):
    events = encode_events(text)
    return sum(
        network.bits(batch).sum()
        for batch in np.array_split(events, len(events) // 4096 + 1)
    )


@pytest.mark.parametrize("broadcast_words", [0, 60, 10**6])
def test_unigram_scores_match_brute_force_across_broadcast_sizes(
    documents, broadcast_words
):
    train_rows = [
        (n, generate_text(n, 5 * n).title()) for n in range(40)
    ] + edge_case_rows()[:6]
    rows = (
        train_rows
        + [(100 + n, generate_text(-n, 80)) for n in range(1, 20)]
        + edge_case_rows()
    )
    counts = Counter(
        token for _, text in train_rows for token in [*words_of(text), END_SENTINEL]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def compute_expected(doc_id, text):
        token_counts = [counts[token] for token in [*words_of(text), END_SENTINEL]]
        score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        return (
            doc_id or 0,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            score,
        )

    scored_rows = compute_unigram_scores(
        documents(rows), documents(train_rows), broadcast_words
    ).collect()
    scores = [
        (r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, r.base_score)
        for r in scored_rows
    ]
    for actual, expected in zip(
        sorted(scores), sorted(compute_expected(*row) for row in rows), strict=True
    ):
        assert actual[:4] == expected[:4] and actual[4] == pytest.approx(
            expected[4], rel=1e-10
        )
    assert conflicting_columns_preserved(scored_rows)


def test_scores_sum_byte_costs_and_probabilities_are_normalized(documents):
    rows = [(n, generate_text(n, 300)) for n in range(60)] + edge_case_rows()
    model = ContextMixer.fit(documents(rows))
    scored_rows = model.score(documents(rows)).collect()
    assert len(scored_rows) == len(rows) and conflicting_columns_preserved(scored_rows)
    network = build_reference_network(model)
    for row in scored_rows:
        assert row.bits == pytest.approx(
            compute_bits_from_events(network, row.text), rel=1e-5
        )
        assert 10**row.log10_probability == pytest.approx(2**-row.bits)

    for context in (b"ba ke", b"\xff" * 5, b"#?!@%"):
        next_byte_events = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.sum(2 ** -network.bits(next_byte_events)) == pytest.approx(
            1, abs=1e-4
        )


def test_unseen_contexts_do_not_collide_with_training_contexts(documents):
    # Synthetic noise with millions of distinct bit contexts.
    noise = [(n, random.Random(n).randbytes(5000).hex()) for n in range(30)]
    counts = ContextMixer.fit(documents(noise)).counts
    model = ContextMixer(counts, ContextMixer.fit(documents([])).parameters, True)
    short_row, long_row = sorted(
        model.score(documents([(0, "z"), (1, "zyxwvutsrqponmlkjihg")])).collect()
    )
    assert long_row.bits - short_row.bits == pytest.approx(8 * 19)


@pytest.mark.parametrize("limit", [0, 4000, 1 << 20])
def test_sharded_counts_are_exact_across_broadcast_limits(
    documents, configure, monkeypatch, limit
):
    configure(BROADCAST_LIMIT_CONF_KEY, str(limit))
    monkeypatch.setattr(context_mixing, "EVENTS_PER_SHARD", 200)
    train_texts = [generate_text(n, 40) for n in range(8)] + [
        "a bax\tbay\nbaz\r\0ba \0\0b é",
        None,
    ]
    texts = [
        *train_texts,
        train_texts[0],
        generate_text("unseen", 60),
        "x\vbax\0\0\0b",
        "",
    ]
    model = ContextMixer.fit(documents(enumerate(train_texts)))
    network = _MixerNetwork(ReferenceCounts(train_texts), model.parameters)
    scored_rows = model.score(documents((None, text) for text in texts)).collect()
    assert Counter(row.text for row in scored_rows) == Counter(
        texts
    ) and conflicting_columns_preserved(scored_rows)
    for row in scored_rows:
        assert row.bits == pytest.approx(
            compute_bits_from_events(network, row.text), rel=1e-6
        )


def compute_reference_bits(counts, parameters, text):
    """Score the text bit by bit with a reference gate, mixer and adaptive probability map."""
    weights = parameters[: 6 * 512].reshape(6, 8, 8, 8)
    curves = parameters[6 * 512 :]
    total = 0
    for event in encode_events(text):
        bit_counts, byte = counts.seen([event])[:, :, 0].tolist(), f"{event & 0xFF:08b}"
        for position, bit in enumerate(byte):
            zeros, ones = zip(*(predictor[position] for predictor in bit_counts))
            gate = [min(math.ceil(math.log(zeros[n] + ones[n] + 1)), 7) for n in (3, 4)]
            log_odds = [
                math.log((n1 + 0.2) / (n0 + 0.2)) for n0, n1 in zip(zeros, ones)
            ]
            logit = min(max(weights[:, *gate, position] @ log_odds, -11.999), 11.999)
            curve = curves.reshape(256, 25)[int("1" + byte[:position], 2)]
            probability = 1 / (
                1 + math.exp(-logit - np.interp(logit, range(-12, 13), curve))
            )
            total -= math.log2(probability if bit == "1" else 1 - probability)
    return total


def test_scores_match_reference_and_only_byte_pairs_are_broadcast(
    documents, monkeypatch
):
    monkeypatch.setattr(context_mixing, "EVENTS_PER_SHARD", 2000)
    # Synthetic noise containing nearly every trigram of its 17-character alphabet.
    train_texts = [random.Random(n).randbytes(1500).hex(" ", 3) for n in range(4)]
    model = ContextMixer.fit(documents(enumerate(train_texts)))
    assert (
        len(model.counts.pairs.value[0]) <= 2 * 18**2 < model.counts.endings.count() / 5
    )

    counts = ReferenceCounts(train_texts)
    texts = [train_texts[0][:200], "a b\tc0 ffee 12\nzz é", ""]
    scored_rows = model.score(documents(enumerate(texts))).collect()
    expected = {
        text: compute_reference_bits(counts, model.parameters, text) for text in texts
    }
    assert {row.text: row.bits for row in scored_rows} == pytest.approx(
        expected, rel=1e-5
    )


def test_trained_model_compresses_unseen_prose_but_not_noise(documents):
    model = ContextMixer.fit(documents((n, generate_text(n, 500)) for n in range(200)))
    untrained = ContextMixer.fit(documents([]))
    unseen = generate_text("unseen", 3000)
    # Simulate corruption by shuffling the characters.
    docs = documents(
        [(0, unseen), (1, "".join(random.Random(6).sample(unseen, len(unseen))))]
    )

    def get_bits_per_byte(mixer):
        return [row.bits_per_byte for row in sorted(mixer.score(docs).collect())]

    prose_bpb, noise_bpb = get_bits_per_byte(model)
    equal_weights_bpb, _ = get_bits_per_byte(
        ContextMixer(model.counts, untrained.parameters, True)
    )
    assert prose_bpb < equal_weights_bpb and prose_bpb < 8 * len(
        zlib.compress(unseen.encode())
    ) / len(unseen)
    assert noise_bpb > 3 * prose_bpb
    assert get_bits_per_byte(untrained) == pytest.approx([8, 8])


def test_query_trains_on_80_percent_and_compresses_held_out_split(spark, sample_dir):
    scored_rows = queries.language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 1) for row in scored_rows
    )
    assert scored_rows[0].train_tokens == sum(
        row.n_tokens for row in scored_rows if not row.held_out
    )
    held_out = [row for row in scored_rows if row.held_out]
    assert np.median([row.bits_per_byte for row in held_out]) < 2.5


def test_scoring_handles_empty_input(documents):
    assert compute_unigram_scores(documents([]), documents([])).count() == 0
    assert (
        compute_unigram_scores(documents([(1, "a b")]), documents([]))
        .first()
        .base_score
        == 0
    )
    assert ContextMixer.fit(documents([])).score(documents([])).count() == 0
