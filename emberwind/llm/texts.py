"""Process text batches as flat byte arrays to avoid allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from emberwind.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_by_weight,
    expand_counts,
    mix64,
    counts_to_offsets,
)
from emberwind.llm.memory import set_default_arrow_batch_size, release_free_memory

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 16
_PADDING = 8
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

Kernel = Callable[[pa.Array], pa.Array]


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def to_valid_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, replacing invalid sequences and treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).cast(
        "binary"
    )


def slice_texts_by_size(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Return slices of whole texts, each about `target_bytes` and at most `SLICE_ROWS` rows."""
    return slice_by_weight(
        pc.binary_length(texts).to_numpy() + (target_bytes // SLICE_ROWS + 1),
        target_bytes,
    )


def apply_text_kernel(
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    texts: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to the bytes of `text` as an Arrow UDF, one slice of texts at a time.

    `kernel_factory` runs once per task, so it can load a model or set up a cache. An iterator UDF
    could do the same, but each iterator UDF needs its own Python process.
    """
    kernel_cache: list[Kernel] = []

    def process_batch(batch: pa.Array) -> pa.Array:
        if not kernel_cache:
            kernel_cache.append(kernel_factory())
            release_free_memory()
        slices = slice_texts_by_size(batch, slice_bytes)
        return pa.concat_arrays(
            [kernel_cache[0](batch[text_slice]) for text_slice in slices]
        )

    set_default_arrow_batch_size()
    return F.arrow_udf(process_batch, return_type)(
        to_utf8_bytes() if texts is None else texts
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == 32) | (data - np.uint8(9) < 5)


@dataclass(frozen=True)
class ByteSpans:
    """Ordered byte ranges in a batch. `owners` holds the index of the text containing each one."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class TextBatch:
    """Concatenated texts, where `data[offsets[i]:offsets[i + 1]]` is text `i` and its separator."""

    padded: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separator: bytes = b"\n", lower_case: bool = False
    ) -> TextBatch:
        """Build a batch from non-null binary values. `lower_case` affects ASCII letters only."""
        joined = separator.join([*texts.to_pylist(), bytes(_PADDING)])
        offsets = counts_to_offsets(pc.binary_length(texts).to_numpy() + len(separator))
        return cls(
            np.frombuffer(joined.lower() if lower_case else joined, np.uint8), offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        """The bytes of all texts and their separators, without padding."""
        return self.padded[:-_PADDING]

    def numbers(self, dtype: str) -> np.ndarray:
        """Return an overlapping view that reads one `dtype` value at every byte offset."""
        return np.ndarray(len(self.data), dtype, self.padded, strides=(1,))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int64)

    def runs(self, mask: np.ndarray) -> ByteSpans:
        """Return the maximal runs of bytes selected by `mask`, which must exclude separators."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts, ends = edges[0::2], edges[1::2]
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return ByteSpans(starts, ends, np.repeat(np.arange(len(self)), counts))

    def words(self) -> ByteSpans:
        """Return the spans of whitespace-delimited words."""
        return self.runs(~is_whitespace(self.data))

    def hashes(self, spans: ByteSpans) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents, reading 8-byte blocks."""
        blocks = self.numbers("<u8")
        lengths = spans.ends - spans.starts
        hashes = mix64(
            blocks[spans.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_spans = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_spans] - 1) >> 3
        group_indices, block_indices = expand_counts(tail_block_counts)
        span_indices = long_spans[group_indices]
        byte_offsets = (block_indices + 1) << 3
        tail_blocks = blocks[spans.starts[span_indices] + byte_offsets]
        tail_blocks &= _PREFIX_BYTE_MASKS[
            np.minimum(lengths[span_indices] - byte_offsets, 8)
        ]
        tail_blocks += byte_offsets.view(np.uint64) * GOLDEN_RATIO_64
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_blocks), counts_to_offsets(tail_block_counts)[:-1]
        )
        return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64


def compute_ngram_hashes(
    word_hashes: np.ndarray, text_indices: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and hash of every n-gram that lies within a single text."""
    n_windows = max(len(word_hashes) - ngram_size + 1, 0)
    window_hashes = word_hashes[:n_windows].copy()
    for offset in range(1, ngram_size):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += word_hashes[offset : offset + n_windows]
    starts = np.flatnonzero(
        text_indices[:n_windows]
        == text_indices[ngram_size - 1 : ngram_size - 1 + n_windows]
    )
    return starts, mix64(window_hashes[starts])
