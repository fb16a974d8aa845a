"""Detect copied or paraphrased benchmark items in documents using latent semantic retrieval.

Each document's overlapping passages are embedded in the corpus's latent space and compared with the
benchmark passages by cosine similarity. For each candidate, the surrounding words are aligned with
the full item and searched for its answer. A short quote barely affects a passage's similarity, so
word n-grams are also looked up in an index of the benchmark. Documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.llm.arrays import GOLDEN_RATIO_64, expand_counts
from emberwind.llm.frames import (
    join_lookup,
    stored_steps,
    text_digest,
    with_derived_columns,
)
from emberwind.llm.latent import (
    PASSAGE_WORDS,
    STRIDE,
    NUM_TERMS,
    Passages,
    exact_idf,
    fit_latent_space,
)
from emberwind.llm.texts import Kernel, apply_text_kernel, to_valid_utf8_bytes
from emberwind.operators.joins import broadcast_limit, measure_size_bytes
from emberwind.operators.rows import union_all
from emberwind.storage.scratch import materialize

LEAKS_TYPE = "array<struct<item_id: bigint, cosine: double, overlap: double, has_answer: boolean>>"
_LEAK_ARROW_TYPE = pa.struct(
    dict(
        item_id=pa.int64(),
        cosine=pa.float64(),
        overlap=pa.float64(),
        has_answer=pa.bool_(),
    )
)
# Approximate task memory used by the items' vectors and word hashes, relative to their text size.
_ITEM_EXPANSION_FACTOR = 12
_QUERY_BATCH_SIZE = 512
_PASSAGE_BATCH_SIZE = 1024
_FILTER_BITS = 22


@dataclass(frozen=True)
class LeakRules:
    """Thresholds that define a benchmark leak.

    Passages with a cosine similarity of at least `min_cosine` in a `rank`-dimensional space are
    candidates. An item's `overlap` is the fraction of its words in its longest common subsequence
    with the text around a candidate. The item has leaked if the overlap reaches `copy_overlap`, or
    reaches `paraphrase_overlap` with at least `answer_share` of the answer's IDF-weighted words
    nearby. If an item has no answer, its last third is used instead. Either kind of match requires
    at least `min_words` common words.

    Verbatim matches are leaks regardless of similarity: `quote_words` consecutive words of an item,
    at least `min_words` of them distinct; or a whole item that has at least `min_words` words, is
    rare, or makes up the entire document. An item is rare if words sampled at their corpus
    frequencies would produce it in less than a `chance` fraction of passages. Because this is a
    fraction, it is independent of corpus size. Matching ignores case and punctuation.
    """

    rank: int = 192
    min_cosine: float = 0.38
    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.5
    answer_share: float = 0.6
    min_words: int = 8
    quote_words: int = 13
    chance: float = 1e-8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array with the best match per item, sorted by id.

    The benchmark has columns `item_id`, `text` and, optionally, `answer`. Null or empty texts and
    items never match, and long ones are not truncated. Duplicate documents each get a result, items
    sharing an id (including null) are reported once, and an empty benchmark flags no documents.
    Empty input returns no rows.
    """
    searched, leaks, temp_columns = _compute_leaks(docs, benchmark, rules)
    return with_derived_columns(
        searched,
        leaks,
        lambda matches: {"contaminated": F.size(matches) > 0, "leaks": matches},
    ).drop(*temp_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the documents that `find_leaks` does not flag, with their columns unchanged."""
    searched, leaks, temp_columns = _compute_leaks(docs, benchmark, rules)
    return searched.filter(F.size(leaks) == 0).drop(*temp_columns)


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> tuple[DataFrame, Column, list[str]]:
    """Return the documents, a column expression for their leaks, and any temporary column names.

    A benchmark that is too large to broadcast is split into blocks, with one pass over the
    documents per block. Only one block is broadcast at a time.
    """
    spark = docs.sparkSession
    latent_space = fit_latent_space(docs, rules.rank)
    broadcast_space = spark.sparkContext.broadcast(
        (latent_space.idf, latent_space.term_vectors)
    )

    def broadcast_items(items: DataFrame) -> Broadcast:
        table = items.toArrow()
        is_distinctive = _is_distinctive(
            Passages.of(table["text"].combine_chunks()), docs, rules
        )
        return spark.sparkContext.broadcast(
            table.append_column("is_telling", [is_distinctive])
        )

    def build_leaks_column(broadcast_block: Broadcast) -> Column:
        def create_kernel() -> Kernel:
            return _BenchmarkSearcher(
                rules, *broadcast_space.value, broadcast_block.value
            ).leaks

        return apply_text_kernel(create_kernel, LEAKS_TYPE, to_valid_utf8_bytes())

    answer = (
        to_valid_utf8_bytes("answer") if "answer" in benchmark.columns else F.lit(b"")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"),
        to_valid_utf8_bytes().alias("text"),
        answer.alias("answer"),
    ).distinct()
    n_blocks = math.ceil(
        _ITEM_EXPANSION_FACTOR
        * measure_size_bytes(items)
        / max(broadcast_limit(items), 1)
    )
    if n_blocks <= 1:
        return docs, build_leaks_column(broadcast_items(items)), []

    block = F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks))
    with stored_steps(spark) as store:
        items, block_results = store(items), []
        for block_id in range(n_blocks):
            broadcast_block = broadcast_items(items.filter(block == block_id))
            leak = F.explode(build_leaks_column(broadcast_block)).alias("leak")
            block_results.append(
                store(docs.select(text_digest().alias("digest"), leak))
            )
            broadcast_block.destroy()
        best_leak = F.max_by("leak", F.struct("leak.overlap", "leak.cosine")).alias(
            "leak"
        )
        by_digest = (
            union_all(block_results)
            .groupBy("digest", "leak.item_id")
            .agg(best_leak)
            .groupBy("digest")
        )
        by_digest = materialize(
            by_digest.agg(F.sort_array(F.collect_list("leak")).alias("leaks"))
        )
    joined, lookup_col = join_lookup(docs, by_digest, digest=text_digest())
    return joined, F.coalesce(F.col(lookup_col)["leaks"], F.array()), [lookup_col]


def _is_distinctive(items: Passages, docs: DataFrame, rules: LeakRules) -> np.ndarray:
    """Flag items that are long or rare enough. Short items require a word count over the corpus."""
    sizes = np.diff(items.word_offsets)
    item_indices = expand_counts(sizes)[0]
    is_long = sizes >= rules.min_words
    is_short = ~is_long[item_indices]
    if not is_short.any():
        return is_long
    # IDF is a word's surprisal anywhere in a passage, but words after the first have fixed positions.
    surprisal = np.bincount(
        item_indices[is_short], exact_idf(docs, items.words[is_short]), len(sizes)
    )
    return is_long | (
        surprisal + (sizes - 1) * math.log(PASSAGE_WORDS) > -math.log(rules.chance)
    )


def common_subsequence_length(first: list[int], second: list[int]) -> int:
    """Return the longest common subsequence length, using Hyyrö's (2004) bit-parallel algorithm."""
    position_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(first):
        position_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for word_mask in filter(None, map(position_masks.get, second)):
        matched = unmatched & word_mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(first) - unmatched.bit_count()


def _iter_ngram_hashes(
    words: np.ndarray, max_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram width up to `max_width` with the rolling hash at every start position."""
    hashes = words
    for width in range(1, max_width + 1):
        yield width, hashes
        hashes = hashes[:-1] * GOLDEN_RATIO_64
        hashes += words[width:]


class _NgramIndex:
    """An index of the shortest n-gram that counts as a leak at each word position of each item."""

    def __init__(self, rules: LeakRules, items: Passages, is_distinctive: np.ndarray):
        words = items.words
        sizes = np.diff(items.word_offsets)
        self._owners, self._places = expand_counts(sizes)
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._by_width: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

        order = np.argsort(words, kind="stable")
        prev_occurrence = np.full(len(words), -1)
        prev_occurrence[order[1:]] = np.where(
            np.diff(words[order]) == 0, order[:-1], -1
        )
        sizes = sizes[self._owners]
        starts = np.arange(len(words))
        n_distinct = np.zeros(len(words))
        for width, hashes in _iter_ngram_hashes(
            words, min(rules.quote_words, sizes.max(initial=0))
        ):
            starts = starts[self._places[starts] + width <= sizes[starts]]
            n_distinct[starts] += prev_occurrence[starts + width - 1] < starts
            is_full_item = sizes[starts] == width
            is_leak = (width == rules.quote_words) & (
                n_distinct[starts] >= rules.min_words
            )
            is_leak |= is_full_item & is_distinctive[self._owners[starts]]
            if len(selected := np.flatnonzero(is_leak | is_full_item)):
                selected = selected[np.argsort(hashes[starts[selected]])]
                self._by_width[width] = (
                    hashes[starts[selected]],
                    starts[selected],
                    is_leak[selected],
                )
                self._filter[hashes[starts[selected]] >> 64 - _FILTER_BITS] = True
            starts = starts[~is_leak]

    def find(self, texts: Passages) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield verbatim matches as arrays of text index, text offset, item index and item offset."""
        offsets = texts.word_offsets
        for width, hashes in _iter_ngram_hashes(
            texts.words, max(self._by_width, default=0)
        ):
            if width not in self._by_width:
                continue
            index_hashes, starts, is_leak = self._by_width[width]
            text_starts = np.flatnonzero(
                self._filter[(hashes >> 64 - _FILTER_BITS).view(np.int64)]
            )
            first = np.searchsorted(index_hashes, hashes[text_starts])
            hits, ordinals = expand_counts(
                np.searchsorted(index_hashes, hashes[text_starts], "right") - first
            )
            text_starts = text_starts[hits]
            entries = first[hits] + ordinals
            text_ids = np.searchsorted(offsets, text_starts, "right") - 1
            positions = text_starts - offsets[text_ids]
            sizes = offsets[text_ids + 1] - offsets[text_ids]
            valid = (positions + width <= sizes) & (is_leak[entries] | (sizes == width))
            item_starts = starts[entries[valid]]
            yield text_ids[valid], positions[valid], self._owners[
                item_starts
            ], self._places[item_starts]


class _BenchmarkSearcher:
    """Searches texts for one block of benchmark items within a task."""

    def __init__(
        self,
        rules: LeakRules,
        idf: np.ndarray,
        term_vectors: np.ndarray,
        items: pa.Table,
    ):
        self._rules = rules
        self._idf = idf
        self._term_vectors = term_vectors
        self._ids = items["item_id"].to_pylist()
        self._items = Passages.of(items["text"].combine_chunks())
        self._answers = Passages.of(items["answer"].combine_chunks())
        self._blocks, self._queries = self._items.unit_vectors(term_vectors)
        self._quotes = _NgramIndex(rules, self._items, items["is_telling"].to_numpy())

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks for each text."""
        passages, checked = Passages.of(texts), set()
        leaks_by_text: list[dict] = [{} for _ in range(len(texts))]
        embedded = passages, *passages.unit_vectors(self._term_vectors)
        quotes = list(self._quoted(*embedded))
        quote_keys = {quote[1:] for quote in quotes}
        candidates = sorted([*self._candidates(*embedded), *quotes], reverse=True)
        for cosine, text_id, item_index, start in candidates:
            if (text_id, item_index, start) in checked:
                continue
            checked.add((text_id, item_index, start))
            item_id = self._ids[item_index]
            best = leaks_by_text[text_id].get(item_id)
            text = passages.words_of(text_id)
            match = self._check(
                item_index, text, start, (text_id, item_index, start) in quote_keys
            )
            if match and (best is None or match["overlap"] > best["overlap"]):
                leaks_by_text[text_id][item_id] = {
                    "item_id": item_id,
                    "cosine": cosine,
                    **match,
                }
        sorted_leaks = [
            [
                leaks[key]
                for key in sorted(leaks, key=lambda key: (key is not None, key))
            ]
            for leaks in leaks_by_text
        ]
        return pa.array(sorted_leaks, pa.list_(_LEAK_ARROW_TYPE))

    def _candidates(
        self, passages: Passages, blocks: np.ndarray, vectors: np.ndarray
    ) -> Iterator[tuple[float, int, int, int]]:
        """Yield (cosine, text index, item index, estimated start word) for each similar passage."""
        for row_offset in range(0, len(vectors), _PASSAGE_BATCH_SIZE):
            for col_offset in range(0, len(self._queries), _QUERY_BATCH_SIZE):
                queries = self._queries[col_offset : col_offset + _QUERY_BATCH_SIZE]
                cosines = (
                    vectors[row_offset : row_offset + _PASSAGE_BATCH_SIZE] @ queries.T
                ).ravel()
                hits = np.flatnonzero(cosines >= self._rules.min_cosine)
                rows, columns = np.divmod(hits, len(queries))
                text_blocks = blocks[row_offset + rows]
                item_blocks = self._blocks[col_offset + columns]
                starts = (
                    passages.places[text_blocks] - self._items.places[item_blocks]
                ) * STRIDE
                matches = (
                    cosines[hits],
                    passages.owners[text_blocks],
                    self._items.owners[item_blocks],
                    starts,
                )
                yield from zip(*(column.tolist() for column in matches))

    def _quoted(
        self, passages: Passages, blocks: np.ndarray, vectors: np.ndarray
    ) -> Iterator[tuple[float, int, int, int]]:
        """Yield candidate tuples for passages where a verbatim match starts, regardless of cosine."""
        for text_ids, text_offsets, item_indices, item_offsets in self._quotes.find(
            passages
        ):
            rows = passages.passage_at(blocks, text_ids, text_offsets)
            columns = self._items.passage_at(self._blocks, item_indices, item_offsets)
            matches = np.column_stack(
                [rows, columns, text_ids, item_indices, text_offsets - item_offsets]
            )
            for row, column, *quote in np.unique(matches, axis=0).tolist():
                yield float(vectors[row] @ self._queries[column]), *quote

    def _check(
        self, item_index: int, text: np.ndarray, start: int, is_verbatim: bool
    ) -> dict | None:
        """Return the match details if the item is leaked near `start` in the text, otherwise None."""
        rules = self._rules
        words = self._items.words_of(item_index)
        answer = self._answers.words_of(item_index)
        margin = PASSAGE_WORDS + len(words) // 2 + len(answer)
        window = text[max(start - margin, 0) : start + len(words) + margin]
        lcs_length = common_subsequence_length(words.tolist(), window.tolist())
        overlap = lcs_length / len(words)
        is_aligned = (
            lcs_length >= rules.min_words and overlap >= rules.paraphrase_overlap
        )
        # Stop words alone can form a long common subsequence, so also require IDF-weighted overlap.
        is_aligned = (
            is_aligned and self._weight_share(words, window) >= rules.paraphrase_overlap
        )
        if not (is_verbatim or is_aligned):
            return None
        answer = answer if len(answer) else words[2 * len(words) // 3 :]
        has_answer = self._weight_share(answer, window) >= rules.answer_share
        is_leak = is_verbatim or has_answer or overlap >= rules.copy_overlap
        return {"overlap": overlap, "has_answer": has_answer} if is_leak else None

    def _weight_share(self, words: np.ndarray, window: np.ndarray) -> float:
        weights = self._idf[words & (NUM_TERMS - 1)]
        return float(weights[np.isin(words, window)].sum() / weights.sum())
