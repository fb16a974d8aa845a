"""Vectorized feature hashing of word n-grams over a batch of texts.

A batch is concatenated into one byte string with a sentinel after each text and tokenized in one
regex pass. N-gram strings are never built: CRC-32 is linear, so an n-gram's checksum can be derived
from the checksums of its words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are lowercased before joining, so an uppercase letter can only be the sentinel.
_SENTINEL = b"X"
_WORD_OR_SENTINEL = re.compile(rb"([0-9a-z\x80-\xff]+)|" + _SENTINEL)
_BYTE_BITS_TABLE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.uint32)


class NgramHasher:
    """Hashes space-joined n-grams of 1 to `max_n` words into buckets using CRC-32.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    def __init__(self, n_buckets: int, max_n: int):
        self.buckets, self.longest = n_buckets, max_n
        self._shifts: dict[int, np.ndarray] = {}

    def by_length(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and buckets of all unigrams, then bigrams, and so on."""
        joined = _SENTINEL.join([*(text.lower() for text in texts.to_pylist()), b""])
        tokens = _WORD_OR_SENTINEL.findall(joined)
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        word_hashes = np.fromiter(map(zlib.crc32, tokens), np.uint32, len(tokens))[
            lengths > 0
        ]
        # A sentinel matches as an empty token, which gives the word offset where each text ends.
        text_ends = np.flatnonzero(lengths == 0) - np.arange(len(texts))
        text_indices = np.searchsorted(text_ends, np.arange(len(word_hashes)), "right")

        unique_lengths, table_indices = np.unique(
            np.append(lengths[lengths > 0], 1), return_inverse=True
        )
        tables = np.stack(
            [self._shift_table(length) for length in unique_lengths.tolist()]
        )
        ngram_hashes = word_hashes
        space_hash = np.uint32(zlib.crc32(b" "))
        yield text_indices, ngram_hashes % self.buckets
        for offset in range(1, self.longest):
            prefix_hashes = (
                _shift_checksums(ngram_hashes[:-1], tables, table_indices[-1])
                ^ space_hash
            )
            ngram_hashes = (
                _shift_checksums(prefix_hashes, tables, table_indices[offset:-1])
                ^ word_hashes[offset:]
            )
            in_same_text = text_indices[:-offset] == text_indices[offset:]
            yield text_indices[offset:][in_same_text], ngram_hashes[
                in_same_text
            ] % self.buckets

    def _shift_table(self, length: int) -> np.ndarray:
        """Return the cached per-byte lookup table that advances a CRC-32 by `length` bytes."""
        if length not in self._shifts:
            zeros = bytes(length)
            bits = np.array(
                [zlib.crc32(zeros, 1 << bit) for bit in range(32)], np.uint32
            )
            bits = bits.reshape(4, 1, 8) ^ np.uint32(zlib.crc32(zeros))
            self._shifts[length] = np.bitwise_xor.reduce(
                bits * _BYTE_BITS_TABLE, axis=2
            )
        return self._shifts[length]


def _shift_checksums(
    checksums: np.ndarray, tables: np.ndarray, table_indices: np.ndarray
) -> np.ndarray:
    entries = tables.ravel()
    table_offsets = table_indices << 10
    shifted = entries[table_offsets + (checksums & 255)]
    for byte in (1, 2, 3):
        shifted ^= entries[table_offsets + (byte << 8) + (checksums >> 8 * byte & 255)]
    return shifted
