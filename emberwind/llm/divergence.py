"""Audit how term distributions differ between the sources of each language.

Shares (relative frequencies) are fixed-point integers, so results are exact and independent of
partitioning. A term's excess share in a source depends only on its count in that source and in the
language. Terms are therefore grouped into cells with equal counts for ranking, and only the cells
that appear in the report are expanded back into terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwind.llm.arrays import to_binary_array, columns_to_numpy, counts_to_offsets
from emberwind.llm.frames import Materializer, stored_steps
from emberwind.llm.memory import set_default_arrow_batch_size
from emberwind.llm.texts import TextBatch, slice_texts_by_size, to_valid_utf8_bytes
from emberwind.operators.joins import apply_join_hint
from emberwind.operators.picking import top_n_per_group
from emberwind.operators.rows import union_with_tag
from emberwind.storage.scratch import materialize

GROUP = ["lang", "source"]
# Shares are expressed in parts per billion.
FIXED_POINT_SCALE = 1_000_000_000

_CELL_COLUMNS = [*GROUP, "count", "lang_count"]
_COUNTS_SCHEMA = (
    "lang string, source string, term string, count bigint, documents bigint"
)
_DISTANCES_SCHEMA = "lang string, source string, item string, value bigint"
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class DivergenceAudit:
    """Compares sources on terms that occur in at least `min_documents` documents of their language.

    A term is a run of ASCII letters and non-ASCII characters, with ASCII letters lowercased. Its
    share in a source or language is
    `1 + floor(FIXED_POINT_SCALE * (count + smoothing) / (N + smoothing * V))`, where `V` is the
    vocabulary size and `N` is the total count of vocabulary terms in that source or language. The
    two tile sizes bound per-task memory during the pairwise comparison and do not affect the result.
    """

    min_documents: int = 30
    smoothing: int = 5
    top_terms: int = 50
    tile_terms: int = 512
    tile_sources: int = 128

    def report(self, docs: DataFrame) -> DataFrame:
        """Build a report with columns `lang`, `source`, `part`, `item`, `value` and `rank`.

        In part `pair`, the items are all other sources of the language, and the value is the L1
        distance between the two sources' shares over the vocabulary. In part `term`, the items are
        the source's `top_terms` terms whose share most exceeds the language's. Ranks start at 1 per
        source and part, ordered by descending value, with ties broken by the items' UTF-8 order.

        A null text, language or source is treated as empty. A source with no terms is still
        compared, and has distance 0 if its language's vocabulary is empty. Duplicate rows each
        count, ids and other columns are ignored, texts are never truncated, and empty input returns
        no rows.
        """
        group_cols = (
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in GROUP
        )
        texts = docs.select(*group_cols, to_valid_utf8_bytes().alias("text"))
        set_default_arrow_batch_size()
        with stored_steps(docs.sparkSession) as store:
            aggregations = (F.sum(name).alias(name) for name in ("count", "documents"))
            partial_counts = texts.mapInArrow(_count_terms, _COUNTS_SCHEMA)
            counts = store(partial_counts.groupBy(*GROUP, "term").agg(*aggregations))
            vocabulary = store(
                counts.groupBy("lang", "term")
                .agg(
                    F.sum("count").alias("lang_count"),
                    F.sum("documents").alias("documents"),
                )
                .filter(F.col("documents") >= self.min_documents)
                .drop("documents")
            )
            term_counts = store(
                counts.drop("documents").join(
                    apply_join_hint(vocabulary), ["lang", "term"]
                )
            )
            groups = store(_group_totals(texts, vocabulary, term_counts))
            parts = {
                "pair": self._pairs(term_counts, groups),
                "term": self._terms(term_counts, groups, store),
            }
            report = union_with_tag(parts, "part")
            return materialize(report.select(*GROUP, "part", "item", "value", "rank"))

    def share(self, count: Column, total_col: str) -> Column:
        """Compute the smoothed share of `count` in `total_col`, using decimals to avoid overflow."""
        numerator = (count + self.smoothing).cast("decimal(20, 0)") * FIXED_POINT_SCALE
        denominator = F.greatest(
            F.col(total_col) + self.smoothing * F.col("terms"), F.lit(1)
        )
        return 1 + F.call_function("div", numerator, denominator.cast("decimal(20, 0)"))

    def _terms(
        self, term_counts: DataFrame, groups: DataFrame, store: Materializer
    ) -> DataFrame:
        excess = self.share(F.col("count"), "total") - self.share(
            F.col("lang_count"), "lang_total"
        )
        cells = store(
            term_counts.groupBy(*_CELL_COLUMNS)
            .agg(F.count("*").alias("size"))
            .join(apply_join_hint(groups), GROUP)
            .select(*_CELL_COLUMNS, "size", excess.alias("value"))
            .filter("value > 0")
        )
        # Merge cells with the same value, since their terms are tied and must be ranked together.
        merged = cells.groupBy(*GROUP, "value").agg(F.sum("size").alias("size"))
        top_values = top_n_per_group(
            merged, GROUP, [F.desc("value")], self.top_terms, "place"
        )
        running_total = F.sum("size").over(
            Window.partitionBy(*GROUP).orderBy(F.desc("value"))
        )
        rank_offsets = top_values.select(
            *GROUP, "value", (running_total - F.col("size")).alias("ahead")
        )
        rank_offsets = store(rank_offsets.filter(F.col("ahead") < self.top_terms))
        top_cells = store(cells.join(apply_join_hint(rank_offsets), [*GROUP, "value"]))

        terms = term_counts.join(apply_join_hint(top_cells), _CELL_COLUMNS)
        ranked = top_n_per_group(
            terms, [*GROUP, "value"], ["term"], self.top_terms, "place"
        )
        rank = (F.col("ahead") + F.col("place")).cast("int")
        return ranked.filter(rank <= self.top_terms).select(
            *GROUP, F.col("term").alias("item"), "value", rank.alias("rank")
        )

    def _pairs(self, term_counts: DataFrame, groups: DataFrame) -> DataFrame:
        """Compute pairwise distances over tiles, each covering one term shard and two source blocks.

        A tile emits one partial sum per source pair, which avoids creating a row per pair and term.
        """
        n_shards = F.greatest(F.ceil(F.col("terms") / self.tile_terms), F.lit(1))
        observed = term_counts.join(apply_join_hint(groups), GROUP)
        observed = observed.withColumn("shard", F.pmod(F.xxhash64("term"), n_shards))
        # Add each source to every shard with a null-term row holding its share for unseen terms.
        defaults = groups.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), n_shards - 1))
        )
        entries = observed.unionByName(
            defaults.withColumn("count", F.lit(0)), allowMissingColumns=True
        )

        n_blocks = F.ceil(F.col("sources") / self.tile_sources)
        tiled = entries.select(
            *GROUP,
            "term",
            "terms",
            "shard",
            self.share(F.col("count"), "total").alias("share"),
            F.pmod(F.xxhash64("source"), n_blocks).alias("block"),
            F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("facing"),
        ).withColumns(
            {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
        )
        rank_window = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
        return (
            tiled.groupBy("lang", "shard", "low", "high")
            .applyInArrow(_tile_distances, _DISTANCES_SCHEMA)
            .groupBy(*GROUP, "item")
            .agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(rank_window))
        )


def _group_totals(
    texts: DataFrame, vocabulary: DataFrame, term_counts: DataFrame
) -> DataFrame:
    """Return each group with its `total` and its language's `lang_total`, `terms` and `sources`."""
    per_group = term_counts.groupBy(*GROUP).agg(F.sum("count").alias("total"))
    per_language = vocabulary.groupBy("lang").agg(
        F.sum("lang_count").alias("lang_total"), F.count("*").alias("terms")
    )
    groups = texts.select(*GROUP).distinct()
    source_counts = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    languages = source_counts.join(per_language, "lang", "left")
    return groups.join(per_group, GROUP, "left").join(languages, "lang").fillna(0)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_texts_by_size(batch["text"], _SLICE_BYTES):
            yield _count_terms_in_slice(batch[row_slice])


def _count_terms_in_slice(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the term and document frequency of each term per group in these documents."""
    texts = TextBatch.of(docs["text"], lower_case=True)
    in_term = (texts.data - np.uint8(ord("a")) < 26) | (texts.data >= 128)
    spans = texts.runs(in_term)
    terms = to_binary_array(
        texts.data[in_term], counts_to_offsets(spans.ends - spans.starts)
    )
    terms = terms.dictionary_encode()
    n_terms = max(len(terms.dictionary), 1)
    doc_terms, counts = np.unique(
        spans.owners * n_terms + terms.indices.to_numpy(), return_counts=True
    )

    # Identify each group by the index of its first document.
    lang, source = (docs[name].dictionary_encode().indices.to_numpy() for name in GROUP)
    group_keys = lang.astype(np.int64) * len(docs) + source
    _, first_doc, group_ids = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    keys, inverse = np.unique(
        first_doc[group_ids[doc_terms // n_terms]] * n_terms + doc_terms % n_terms,
        return_inverse=True,
    )
    return pa.record_batch(
        {
            **{name: docs[name].take(keys // n_terms) for name in GROUP},
            "term": terms.dictionary.cast(pa.string()).take(keys % n_terms),
            "count": np.bincount(inverse, counts).astype(np.int64),
            "documents": np.bincount(inverse),
        }
    )


def _tile_distances(tile: pa.Table) -> pa.Table:
    """Compute partial L1 distances from each source in the tile to those in its paired block."""
    sources = tile.filter(pc.field("term").is_null())
    observed = tile.filter(pc.field("term").is_valid())
    defaults, blocks, paired_blocks = columns_to_numpy(
        sources, "share", "block", "facing"
    )
    terms = observed["term"].combine_chunks().dictionary_encode()
    rows = pc.index_in(
        observed["source"], sources["source"].combine_chunks()
    ).to_numpy()
    shares = np.repeat(defaults[:, None], len(terms.dictionary), axis=1)
    shares[rows, terms.indices.to_numpy()] = observed["share"].to_numpy()

    # Shard 0 counts the whole vocabulary as unseen, and each shard subtracts the terms it observes.
    vocab_size = tile["terms"][0].as_py() if tile["shard"][0].as_py() == 0 else 0
    n_unseen = vocab_size - shares.shape[1]
    peers_by_source = [np.flatnonzero(blocks == block) for block in paired_blocks]
    peers_by_source = [peers[peers != i] for i, peers in enumerate(peers_by_source)]
    distances = [
        np.abs(shares[peers] - shares[i]).sum(axis=1)
        + n_unseen * np.abs(defaults[peers] - default)
        for i, (peers, default) in enumerate(zip(peers_by_source, defaults))
    ]
    groups = sources.select(GROUP).take(
        np.repeat(np.arange(len(sources)), list(map(len, peers_by_source)))
    )
    items = sources["source"].take(np.concatenate(peers_by_source))
    return groups.append_column("item", items).append_column(
        "value", [np.concatenate(distances)]
    )
