"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emberwind.llm.arrays import (
    to_binary_array,
    expand_counts,
    to_list_array,
    counts_to_offsets,
    run_starts,
    to_struct_array,
)
from emberwind.llm.frames import with_derived_columns
from emberwind.llm.texts import (
    Kernel,
    TextBatch,
    is_whitespace,
    apply_text_kernel,
    to_valid_utf8_bytes,
)

CHUNK_COLUMNS = {
    "piece": "int",
    "start": "bigint",
    "length": "bigint",
    "ids_crc32": "bigint",
}
MAX_CACHED_WORDS = 200_000
_SLICE_BYTES = 2 << 20
# The tokenizer is fastest on strings of about this length.
_TOKENIZER_CALL_BYTES = 1 << 10
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary under the `TOKENIZER_DIR` env variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = 2048,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Return one row per document chunk, replacing `text` with `CHUNK_COLUMNS` and `ids`.

    Each document is encoded as its token ids followed by `end_id`, so null or empty text yields a
    single one-token chunk. Only documents longer than `max_length` are split: the first chunk
    holds the remainder and the rest are full length. `start` is the chunk's token offset, and
    `ids_crc32` is the checksum of its ids as little-endian 32-bit integers. Duplicate rows are
    chunked independently.

    `tokenizer_file` is a `tokenizers` library file; it is read on the driver and broadcast.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    encoder_class = (
        WordCachingEncoder
        if _is_plain_byte_level_bpe(json.loads(tokenizer_json))
        else Encoder
    )
    columns = {**CHUNK_COLUMNS, **({"ids": "array<int>"} if with_ids else {})}

    def create_kernel() -> Kernel:
        encoder = encoder_class(Tokenizer.from_str(tokenizer_broadcast.value))
        return lambda texts: _chunk_token_ids(
            *encoder.encode(texts), max_length, end_id, with_ids
        )

    fields = ", ".join(f"{name}: {data_type}" for name, data_type in columns.items())
    chunks = apply_text_kernel(
        create_kernel, f"array<struct<{fields}>>", to_valid_utf8_bytes(), _SLICE_BYTES
    )
    chunks_df = with_derived_columns(
        docs, F.explode(chunks), lambda chunk: {name: chunk[name] for name in columns}
    )
    return chunks_df.drop("text")


class Encoder:
    """Encodes each text with one tokenizer call, without padding or truncation."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        ids = [
            np.array(
                self._tokenizer.encode(text.decode(), add_special_tokens=False).ids,
                np.int32,
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), counts_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


class WordCachingEncoder(Encoder):
    """Matches `Encoder` for byte-level BPE, but tokenizes each distinct word only once.

    Texts are split into words at boundaries that no token can span. Once full, the cache retains
    the earliest words seen, which include the frequent ones.
    """

    def __init__(self, tokenizer: Tokenizer, capacity: int = MAX_CACHED_WORDS):
        super().__init__(tokenizer)
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        token_sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            token_sizes[token_id] = len(token.content.encode())
        self._token_bytes = np.zeros(max(token_sizes) + 1, np.int64)
        self._token_bytes[list(token_sizes)] = list(token_sizes.values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        batch = TextBatch.of(texts, separator=b"")
        is_boundary = _find_token_boundaries(batch)
        is_boundary[batch.offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, to_binary_array(batch.data, boundaries)]
        ).dictionary_encode()
        ids_by_word = pa.concat_arrays(
            [self._ids, self._encode_words(dict_encoded.dictionary[n_cached:])]
        )
        self._words, self._ids = (
            dict_encoded.dictionary[: self._capacity],
            ids_by_word[: self._capacity],
        )
        ids = ids_by_word.take(dict_encoded.indices[n_cached:])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, batch.offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, batching words per call where boundaries are preserved."""
        batch = TextBatch.of(words, separator=b"")
        text = batch.data.tobytes()
        starts = batch.offsets[:-1]
        ids = []
        call_start_indices = run_starts(
            starts // _TOKENIZER_CALL_BYTES,
            np.cumsum(~_find_token_boundaries(batch)[starts]),
        )
        for start, end in pairwise([*starts[call_start_indices].tolist(), len(text)]):
            joined = [text[start:end].decode()]
            ids += self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, np.int32)
        offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), batch.offsets
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _find_token_boundaries(batch: TextBatch) -> np.ndarray:
    """Return a mask over byte offsets (end inclusive) where byte-level BPE always starts a token.

    These are the last whitespace byte before a word, and a comma or full stop after a letter.
    """
    is_boundary = np.zeros(len(batch.data) + 1, bool)
    space_positions = np.flatnonzero(is_whitespace(batch.data))
    next_bytes = batch.padded[space_positions + 1]
    is_boundary[space_positions] = ~is_whitespace(next_bytes) & ~np.isin(
        next_bytes, _UNICODE_SPACE_LEAD_BYTES
    )
    is_boundary[batch.offsets[1:] - 1] = False
    punctuation_positions = np.flatnonzero(
        (batch.data == ord(",")) | (batch.data == ord("."))
    )
    is_boundary[punctuation_positions] = (
        batch.padded[punctuation_positions - 1] | 0x20
    ) - ord("a") < 26
    return is_boundary


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check whether a tokenizer is plain byte-level BPE, where no token spans multiple words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    has_cross_word_tokens = any(
        token["lstrip"] or token["rstrip"] or re.search(r"[\s,.]", token["content"])
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or has_cross_word_tokens
        )
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
    )


def _chunk_token_ids(
    ids: np.ndarray, offsets: np.ndarray, max_length: int, end_id: int, with_ids: bool
) -> pa.Array:
    ids = np.insert(ids, offsets[1:], end_id).astype("<i4", copy=False)
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    doc_indices, chunk_indices = expand_counts(-(-doc_lengths // max_length))
    end = (doc_lengths[doc_indices] - 1) % max_length + 1 + chunk_indices * max_length
    start = np.maximum(end - max_length, 0)
    chunk_offsets = counts_to_offsets(end - start)
    checksums = np.array(
        [zlib.crc32(chunk) for chunk in np.split(ids, chunk_offsets[1:-1])], np.int64
    )
    fields = {
        "piece": chunk_indices.astype(np.int32),
        "start": start,
        "length": end - start,
    }
    fields["ids_crc32"] = checksums
    if with_ids:
        fields["ids"] = pa.ListArray.from_arrays(chunk_offsets.astype(np.int32), ids)
    return to_list_array(to_struct_array(**fields), doc_indices, len(doc_lengths))
