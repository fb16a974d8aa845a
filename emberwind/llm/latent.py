"""Latent semantic analysis (LSA) of passages, using a randomised SVD of their TF-IDF matrix.

The matrix has one row per passage and one column per hashed term, and is never materialized.
Following Halko, Martinsson and Tropp (2011), one pass over the corpus multiplies it by a sparse
random matrix to get a basis for its leading right singular vectors, and a second pass computes its
Gram matrix in that basis. Both results have a fixed size and are summed across partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwind.llm.arrays import expand_counts, mix64, counts_to_offsets
from emberwind.llm.texts import TextBatch, slice_texts_by_size, to_valid_utf8_bytes
from emberwind.llm.totals import sum_arrays_across_partitions
from emberwind.session import get_parallelism

NUM_TERMS = 1 << 14
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
_PADDING_TERM = NUM_TERMS
_OVERSAMPLING = 16
_DRAWS_PER_PASSAGE = 3
_BLOCK_BATCH_SIZE = 512


@dataclass(frozen=True)
class Passages:
    """A batch of texts split into `STRIDE`-word blocks. A passage is two adjacent blocks of a text.

    Words are lowercased runs of letters and digits. `words` holds their hashes, with those of text
    `i` starting at `word_offsets[i]`. Each block has a row in `terms`, a text index in `owners` and
    a position within that text in `places`.
    """

    words: np.ndarray
    word_offsets: np.ndarray
    terms: np.ndarray
    owners: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, batch: pa.Array) -> Passages:
        """Tokenize a batch of `to_valid_utf8_bytes` values and split it into blocks."""
        texts = TextBatch.of(
            pc.utf8_lower(batch.cast(pa.binary()).view(pa.string())).view(pa.binary())
        )
        spans = texts.runs(_is_alphanumeric(texts.data))
        word_hashes = texts.hashes(spans)
        word_counts = np.bincount(spans.owners, minlength=len(texts))
        text_indices, positions = expand_counts(-(-word_counts // STRIDE))
        terms = np.full((len(text_indices), STRIDE), _PADDING_TERM, np.int32)
        terms[
            np.arange(STRIDE)
            < (word_counts[text_indices] - positions * STRIDE)[:, None]
        ] = word_hashes & (NUM_TERMS - 1)
        return cls(
            word_hashes, counts_to_offsets(word_counts), terms, text_indices, positions
        )

    def words_of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.words[
            self.word_offsets[text_index] : self.word_offsets[text_index + 1]
        ]

    def tiling(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start block and terms of every other passage, covering each word exactly once."""
        start_blocks = np.flatnonzero(self.places % 2 == 0)
        next_terms = np.roll(self.terms, -1, axis=0)[start_blocks]
        second_half = np.where(
            self._continues()[start_blocks, None], next_terms, _PADDING_TERM
        )
        return start_blocks, np.hstack([self.terms[start_blocks], second_half])

    def unit_vectors(self, term_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start block and L2-normalized latent vector of every passage."""
        vectors = _sum_rows(term_vectors, self.terms)
        has_next = self._continues()
        start_blocks = np.flatnonzero(has_next | (self.places == 0))
        # A single-block text is added to itself, which does not change its direction.
        vectors = vectors[start_blocks] + vectors[start_blocks + has_next[start_blocks]]
        return start_blocks, _l2_normalize(vectors)

    def passage_at(
        self,
        start_blocks: np.ndarray,
        text_indices: np.ndarray,
        word_positions: np.ndarray,
    ) -> np.ndarray:
        """Return the index in `start_blocks` of the last passage containing each given word."""
        blocks = np.searchsorted(self.owners, text_indices) + word_positions // STRIDE
        return np.searchsorted(start_blocks, blocks, "right") - 1

    def _continues(self) -> np.ndarray:
        return np.roll(self.places, -1) > 0


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: the `idf` and vector of each hashed term, and the `singular_values`."""

    idf: np.ndarray
    term_vectors: np.ndarray
    singular_values: np.ndarray


def fit_latent_space(docs: DataFrame, rank: int) -> LatentSpace:
    """Fit a latent space of at most `rank` dimensions to all passages of the documents.

    Standard LSA largely ignores rare terms, which are the strongest evidence of copied text. To
    compensate, the leading components, which mostly separate languages, are damped, and each term
    vector keeps its direction but is rescaled so that its norm equals its IDF.
    """
    sketch_dim = rank + _OVERSAMPLING

    def accumulate_sketch(
        acc: np.ndarray, passages: Passages, seeds: np.ndarray
    ) -> None:
        """Add signed term counts to random columns, and passage frequencies to an extra column."""
        start_blocks, terms = passages.tiling()
        draws = seeds[passages.owners[start_blocks]] + passages.places[start_blocks]
        for _ in range(_DRAWS_PER_PASSAGE):
            draws = mix64(draws)
            flat_indices = (
                terms * (sketch_dim + 1)
                + (draws % sketch_dim).astype(np.int64)[:, None]
            )
            signs = np.where(draws >> 63, 1, -1).astype(acc.dtype)
            np.add.at(
                acc.ravel(), flat_indices.ravel(), np.repeat(signs, PASSAGE_WORDS)
            )
        terms.sort(axis=1)
        distinct_terms = terms[
            (np.diff(terms, axis=1, prepend=-1) > 0) & (terms != _PADDING_TERM)
        ]
        acc[:, sketch_dim] += np.append(
            np.bincount(distinct_terms, minlength=NUM_TERMS), len(terms)
        )

    sketch = _sum_over_passages(docs, accumulate_sketch, NUM_TERMS + 1, sketch_dim + 1)
    idf = np.log((sketch[_PADDING_TERM, sketch_dim] + 2) / (sketch[:, sketch_dim] + 1))[
        :, None
    ]
    idf[_PADDING_TERM] = 0
    basis = np.linalg.qr(idf * sketch[:, :sketch_dim]).Q
    broadcast_basis = docs.sparkSession.sparkContext.broadcast(
        (idf * basis).astype(np.float32)
    )

    def accumulate_gram(acc: np.ndarray, passages: Passages, _: np.ndarray) -> None:
        projected = _sum_rows(broadcast_basis.value, passages.tiling()[1])
        acc += projected.T @ projected

    eigenvalues, eigenvectors = np.linalg.eigh(
        _sum_over_passages(docs, accumulate_gram, sketch_dim, sketch_dim)
    )
    broadcast_basis.unpersist()
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[::-1][:rank]
    singular_values = np.sqrt(eigenvalues[top_indices])
    damping = (
        np.maximum(singular_values, np.median(singular_values))
        if len(singular_values)
        else singular_values
    )
    in_corpus = sketch[:, sketch_dim:] > 0
    term_vectors = (
        _l2_normalize(basis @ eigenvectors[:, top_indices] / damping) * idf * in_corpus
    )
    return LatentSpace(idf.ravel(), term_vectors.astype(np.float32), singular_values)


def exact_idf(docs: DataFrame, word_hashes: np.ndarray) -> np.ndarray:
    """Compute the IDF of each word hash without pooling words that map to the same hashed term."""
    vocab, inverse = np.unique(word_hashes, return_inverse=True)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocab)
    vocab_size = len(vocab)

    def accumulate_counts(acc: np.ndarray, passages: Passages, _: np.ndarray) -> None:
        positions = expand_counts(np.diff(passages.word_offsets))[1]
        passage_ids = np.cumsum(positions % PASSAGE_WORDS == 0)
        vocab_indices = (
            np.searchsorted(broadcast_vocab.value, passages.words) % vocab_size
        )
        pair_keys = np.unique(
            (passage_ids * vocab_size + vocab_indices)[
                broadcast_vocab.value[vocab_indices] == passages.words
            ]
        )
        acc += np.append(
            np.bincount(pair_keys % vocab_size, minlength=vocab_size),
            passage_ids.max(initial=0),
        )

    counts = _sum_over_passages(docs, accumulate_counts, vocab_size + 1)
    broadcast_vocab.unpersist()
    return np.log((counts[-1] + 2) / (counts[inverse] + 1))


def _sum_over_passages(
    docs: DataFrame,
    accumulate: Callable[[np.ndarray, Passages, np.ndarray], None],
    *shape: int,
) -> np.ndarray:
    def accumulate_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for text_slice in slice_texts_by_size(batch["text"]):
            accumulate(
                acc,
                Passages.of(batch["text"][text_slice]),
                batch["seed"][text_slice].to_numpy(),
            )

    texts = docs.select(
        to_valid_utf8_bytes().alias("text"), F.xxhash64("doc_id", "text").alias("seed")
    )
    texts = texts.coalesce(get_parallelism(docs.sparkSession))
    return sum_arrays_across_partitions(
        texts, accumulate_batch, shape, np.float32
    ).astype(np.float64)


def _sum_rows(term_vectors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Sum the term vectors for each row of `terms`, in batches that fit in the CPU cache."""
    sums = np.zeros((len(terms), term_vectors.shape[1]), np.float32)
    for start in range(0, len(terms), _BLOCK_BATCH_SIZE):
        row_slice = slice(start, start + _BLOCK_BATCH_SIZE)
        for column in terms[row_slice].T:
            sums[row_slice] += term_vectors.take(column, axis=0)
    return sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    vectors /= np.maximum(norms, 1e-30)[:, None]
    return vectors


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Flag alphanumeric bytes. All non-ASCII counts except U+0080 to U+00BF and U+2000 to U+2FFF."""
    mask = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes)] = False
    return mask
