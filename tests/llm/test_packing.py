"""Tests for token ids against the base tokenizer, and packing plans against best-fit decreasing."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emberwind.llm import queries
from emberwind.llm.packing import assemble_sequences, pack_pieces, plan_slots
from emberwind.llm.tokens import (
    WordCachingEncoder,
    default_tokenizer_file,
    tokenize_and_chunk,
)
from emberwind.operators.joins import ROWS_PER_SALT_CONF_KEY
from tests.llm.corpora import (
    conflicting_columns_preserved,
    edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_caching_encoder_matches_tokenizer(tokenizer):
    rng = random.Random(4)
    fragments = [
        *" \n\t\r\x0b\x1c\x85  　'sé1.,—😀\x00",
        " ",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    encoder = WordCachingEncoder(tokenizer, capacity=300)
    for batch_size in (400, 400, 400, 1):
        texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(batch_size)]
        ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [encode_token_ids(tokenizer, text) for text in texts]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_best_fit_decreasing(histogram):
    expected = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        best_fit = max((used for used in expected if used + length <= 24), default=None)
        if best_fit is None:
            expected.append(length)
        else:
            expected[expected.index(best_fit)] += length

    sequence_lengths = Counter()
    for slots in plan_slots(histogram, 24):
        for index in range(slots.end_rank - slots.first_rank):
            sequence_id = slots.first_sequence + index // slots.per_sequence
            assert (
                sequence_lengths[sequence_id]
                == slots.offset + index % slots.per_sequence * slots.length
            )
            sequence_lengths[sequence_id] += slots.length
    assert sorted(sequence_lengths.values()) == sorted(expected)


def test_plan_stays_small_for_trillions_of_pieces():
    assert len(plan_slots({n: 10**9 + n * 7919 for n in range(1, 2049)}, 2048)) < 20_000


def test_packed_sequences_round_trip_all_documents(documents, tokenizer, configure):
    configure(ROWS_PER_SALT_CONF_KEY, "40")
    rows = (
        [(n, generate_text(n, 7 * n)) for n in range(150)]
        + [(200, "same")] * 150
        + edge_case_rows()
    )
    packed_df = pack_pieces(
        tokenize_and_chunk(documents(rows), default_tokenizer_file())
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.drop("ids").collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = [*encode_token_ids(tokenizer, text), 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            checksum = zlib.crc32(np.array(ids[start:end], "<u4"))
            expected[doc_id, piece, start, checksum, tuple(ids[start:end])] += 1
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.offset):
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        actual[row.doc_id, row.piece, row.start, row.ids_crc32, tuple(ids)] += 1
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert actual == expected
    assert (
        max(sequence_lengths.values()) <= 2048
        and len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / 2048 + 1
    )
    assert conflicting_columns_preserved(pieces)


def test_query_chunks_match_reference_tokenization(
    spark, sample_dir, sample_sql, tokenizer
):
    expected = set()
    for doc_id, text in sample_sql("SELECT doc_id, text FROM documents"):
        ids = np.array([*encode_token_ids(tokenizer, text), 0], "<u4")
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.add(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    actual = queries.packed_pieces(spark, sample_dir).collect()
    assert {
        (r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in actual
    } == expected
    assert (
        len(actual) == len(expected)
        and max(r.offset + r.length for r in actual) <= 2048
    )


def test_ranking_spreads_full_length_pieces_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    packed_df = pack_pieces(
        spark.range(5000).selectExpr("IF(id < 1000, 2048, 1) AS length")
    )
    tokens_per_partition = Counter()
    for partition_id, length in packed_df.selectExpr(
        "spark_partition_id()", "length"
    ).collect():
        tokens_per_partition[partition_id] += length
    assert max(tokens_per_partition.values()) < 0.4 * tokens_per_partition.total()


def test_texts_are_tokenized_once(documents, capsys):
    tokenize_and_chunk(documents([]), default_tokenizer_file()).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_other_tokenizers_fall_back_to_full_text_encoding(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    piece = tokenize_and_chunk(documents([(1, "Two  Words\n")]), path, end_id=7).first()
    assert piece.ids == [
        *encode_token_ids(Tokenizer.from_file(path), "Two  Words\n"),
        7,
    ]


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(table, length):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            table("doc_id bigint, piece bigint, length bigint", [(1, 0, length)])
        )


def test_empty_input_returns_no_pieces(documents):
    assert (
        pack_pieces(tokenize_and_chunk(documents([]), default_tokenizer_file())).count()
        == 0
    )
