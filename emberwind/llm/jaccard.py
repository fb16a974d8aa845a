"""Cluster near-duplicate documents by the exact Jaccard similarity of their word shingles.

Two sets that meet the threshold share one of their first few shingles under any global shingle
ordering (Chaudhuri, Ganti and Kaushik, 2006). As in Rong et al. (2013), a pair must pass this
prefix filter under several orderings before its sets are compared. The first ordering, by
ascending frequency, generates the candidates; independent hash orderings prune them.

The filters have no false negatives. A pair is skipped only if other edges already put it in one
component, so a cluster of near duplicates costs about one comparison per member. Pages built from
the same template share prefixes without matching; a bitmap filter (Sandes et al., 2020) rejects
them during candidate generation. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwind.llm.arrays import (
    to_list_array,
    mix64,
    counts_to_offsets,
    run_starts,
    to_struct_array,
)
from emberwind.llm.frames import (
    Materializer,
    unique_column_name,
    join_lookup,
    stored_steps,
    text_digest,
)
from emberwind.llm.texts import TextBatch, apply_text_kernel, compute_ngram_hashes
from emberwind.operators.components import connected_components
from emberwind.operators.joins import apply_join_hint
from emberwind.storage.scratch import materialize

# The first pass samples this multiple of the fraction of shingles a matching set can leave unshared.
_PROBE_MARGIN = 1.4
# Skewed shingles are salted into join buckets (`lane`) of about this many sets.
_SETS_PER_LANE = 256
# Number of 64-bit words in a set's bitmap, enough to distinguish sets of up to 1,500 shingles.
_PARITY_WORDS = 16


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is `words` consecutive words, split on whitespace and compared ignoring ASCII case.
    A text with fewer words forms a single shingle. A null or blank text has no shingles and never
    matches. `orders` is the number of global orderings under which a candidate pair's prefixes
    must overlap.

    Each row is matched on its own text, even if its `doc_id` is null or duplicated. The threshold
    is inclusive. Long texts are not truncated, and empty input produces empty output.
    """

    words: int = 5
    threshold: float = 0.75
    orders: int = 3

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.words < 1 or self.orders < 2:
            raise ValueError(
                "needs a threshold in (0, 1], a word and two orders at least"
            )

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add `n_shingles` and `component_id`, the smallest `doc_id` in the connected component."""
        joined, match_col = join_lookup(docs, self._classes(docs), digest=text_digest())
        match = F.col(match_col)
        component = F.when(match["size"] > 0, match["component_id"]).otherwise(
            F.col("doc_id")
        )
        output_cols = {"n_shingles": match["size"], "component_id": component}
        return joined.withColumns(output_cols).drop(match_col)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the row with the smallest `doc_id` (nulls last) in each cluster, unchanged."""
        clusters = self._classes(docs).filter("size > 0 AND (NOT leads OR n_rows > 1)")
        joined, match_col = join_lookup(docs, clusters, digest=text_digest())
        match = F.col(match_col)
        digest_col = unique_column_name(docs, "digest")
        is_canonical = match["leads"] & F.col("doc_id").eqNullSafe(
            match["component_id"]
        )
        deduplicated = joined.filter(
            match.isNull() | (is_canonical & ~match["tied"])
        ).drop(match_col)
        if clusters.filter("leads AND tied").isEmpty():
            return deduplicated
        tied = (
            joined.filter(is_canonical & match["tied"])
            .drop(match_col)
            .withColumn(digest_col, text_digest())
        )
        return deduplicated.union(tied.dropDuplicates([digest_col]).drop(digest_col))

    def _classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per distinct text with `digest`, `size`, `n_rows`, `component_id`, `leads`
        (it is its cluster's canonical text) and `tied` (several of its rows share its smallest id).
        """
        with stored_steps(docs.sparkSession) as store:
            texts = self._distinct_texts(docs, store)
            candidate_texts = apply_join_hint(
                texts.filter("hopeful").select("digest", "node")
            )
            sets = store(
                docs.select(text_digest().alias("digest"), "text")
                .join(candidate_texts, "digest")
                .dropDuplicates(["node"])
                .select("node", self._shingles().alias("set"))
                .select("node", "set.*")
            )
            labels = self._link(self._prefix_postings(sets, store), sets, store)
            members = store(_with_component_labels(texts, labels))
            sort_key = F.struct(F.isnull("first_id"), "first_id", "digest")
            canonical_texts = store(
                members.groupBy("component").agg(F.min(sort_key).alias("leader"))
            )
            clusters = members.join(canonical_texts, "component").selectExpr(
                "digest",
                "size",
                "n_rows",
                "tied",
                "leader.first_id AS component_id",
                "leader.digest = digest AS leads",
            )
            return materialize(clusters)

    def _distinct_texts(self, docs: DataFrame, keep: Materializer) -> DataFrame:
        """Assign each distinct text a `node` id and flag those that could match as `hopeful`.

        Most texts have too many unshared shingles to match any other. Counting only the shingles
        in a fixed hash range proves this with a fraction of the shuffle. Texts that are not ruled
        out continue with their full shingle sets.
        """
        sample_fraction = min(_PROBE_MARGIN * (1 - self.threshold), 1.0)
        text_key = F.xxhash64("digest").alias("owner")
        with stored_steps(docs.sparkSession) as store:
            columns = text_digest().alias("digest"), self._shingles(
                sample_fraction
            ).alias("set")
            sampled = store(
                docs.select("doc_id", *columns).select("doc_id", "digest", "set.*")
            )
            unshared_counts = (
                sampled.select(text_key, "shingles")
                .select("owner", F.explode("shingles").alias("shingle"))
                .groupBy("shingle")
                .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
                .filter("owner = last_owner")
                .groupBy("owner")
                .agg(F.count("*").alias("n_unshared"))
            )
            row_counts = sampled.groupBy("digest", "size", "doc_id").count()
            texts = row_counts.groupBy("digest", "size").agg(
                F.min("doc_id").alias("first_id"),
                F.sum("count").alias("n_rows"),
                (F.coalesce(F.min_by("count", "doc_id"), F.max("count")) > 1).alias(
                    "tied"
                ),
            )
            size = F.col("size")
            is_candidate = (size > 0) & (
                size - F.zeroifnull("n_unshared") >= self._least_overlap(size)
            )
            return keep(
                texts.select("*", text_key)
                .join(unshared_counts, "owner", "left")
                .withColumns(
                    {"hopeful": is_candidate, "node": F.monotonically_increasing_id()}
                )
                .drop("owner", "n_unshared")
            )

    def _prefix_postings(self, sets: DataFrame, keep: Materializer) -> DataFrame:
        """Return the shared shingles in each set's prefix under ascending frequency order.

        `reach` is the size of the largest set this one can match if the shingle is the first they
        share, since their overlap is then bounded by the remaining shingles of this set.
        """
        numerator, denominator = self._fraction
        postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
        with stored_steps(sets.sparkSession) as store:
            frequencies = store(postings.groupBy("shingle").count().filter("count > 1"))
            descending_window = Window.partitionBy("node").orderBy(
                F.desc("count"), F.desc("shingle")
            )
            return keep(
                postings.join(frequencies, "shingle")
                .withColumn("rest", F.row_number().over(descending_window).cast("long"))
                .filter(F.col("rest") >= self._least_overlap(F.col("size")))
                .selectExpr(
                    "shingle",
                    "node",
                    "size",
                    f"rest * {numerator + denominator} div {numerator} - size AS reach",
                )
            )

    def _link(
        self, postings: DataFrame, sets: DataFrame, store: Materializer
    ) -> DataFrame:
        """Return the connected `component` of every `node` that has a match.

        Each pass picks the set with the largest `reach - size` from each shingle's posting list,
        pairs it with the other sets in the list, and then removes it. Passes continue while they
        halve the number of unresolved pairs. The final pass checks all remaining pairs, so the
        components are exact.
        """
        postings = store(
            _get_unresolved_postings(
                postings.withColumn("component", F.col("node")), store
            )
        )
        sets = sets.join(
            apply_join_hint(store(postings.select("node").distinct())), "node"
        )
        sets = store(sets.withColumn("prefixes", self._other_prefixes()))
        edges = sets.sparkSession.range(0).selectExpr("id AS source", "id AS target")
        prev_n_pairs = math.inf
        is_last_pass = False
        pair_filter = F.lit(True)
        while True:
            probes = postings.filter("outsider")
            if not is_last_pass:
                probe_cols = "node", "component", "size", "reach", "n_sets"
                priority = F.struct(F.expr("reach - size"), *probe_cols)
                probes = postings if prev_n_pairs == math.inf else probes
                probes = probes.groupBy("shingle").agg(F.max(priority).alias("best"))
                probes = store(probes.select("shingle", "best.*"))
            edges = edges.union(
                store(self._verified(_candidates(probes, postings, pair_filter), sets))
            )
            labels = connected_components(edges)
            if is_last_pass:
                return labels
            remaining = postings.join(probes, ["shingle", "node"], "left_anti")
            remaining = _with_component_labels(
                remaining.select("shingle", "node", "size", "reach"), labels
            )
            postings = store(_get_unresolved_postings(store(remaining), store))
            pair_count_expr = F.sum(
                F.when(F.col("outsider"), F.col("n_sets").cast("double"))
            )
            n_pairs, n_postings = postings.agg(pair_count_expr, F.count("*")).first()
            if not n_pairs:
                return labels
            has_few_pairs = n_pairs <= 2 * n_postings
            prev_n_pairs, is_last_pass = (
                n_pairs,
                has_few_pairs or 2 * n_pairs > prev_n_pairs,
            )
            if is_last_pass and not has_few_pairs:
                postings = _with_parity(postings, sets, store)
                pair_filter = self._parities_allow_link()

    def _parities_allow_link(self) -> Column:
        """Return a predicate that is false if the bitmaps of postings `a` and `b` rule out a match.

        Each differing bit implies at least one shingle in the symmetric difference of the sets.
        """
        numerator, denominator = self._fraction
        bit_counts = (
            f"bit_count(a.parity.word{n} ^ b.parity.word{n})"
            for n in range(_PARITY_WORDS)
        )
        hamming_distance = F.expr(" + ".join(bit_counts)).cast("long")
        within_bound = hamming_distance * (numerator + denominator) <= F.expr(
            "a.size + b.size"
        ) * (denominator - numerator)
        return F.coalesce(within_bound, F.lit(True))

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the pairs that pass every additional prefix filter and meet the threshold."""
        numerator, denominator = self._fraction
        prefixes_overlap = F.zip_with(
            "of_source", "of_target", lambda left, right: F.arrays_overlap(left, right)
        )
        pairs = _join_pair_column(pairs, sets, "prefixes").filter(
            F.array_min(prefixes_overlap)
        )
        overlap = F.size(F.array_intersect("of_source", "of_target")).cast("long")
        total_size = F.size("of_source").cast("long") + F.size("of_target")
        with_shingles = _join_pair_column(pairs, sets, "shingles")
        return with_shingles.filter(
            overlap * (numerator + denominator) >= total_size * numerator
        ).select("source", "target")

    def _other_prefixes(self) -> Column:
        prefix_length = (F.col("size") - self._least_overlap(F.col("size")) + 1).cast(
            "int"
        )

        def build_prefix(seed: Column) -> Column:
            hashes = F.transform("shingles", lambda shingle: F.xxhash64(seed, shingle))
            return F.slice(F.sort_array(hashes), 1, prefix_length)

        return F.transform(F.sequence(F.lit(2), F.lit(self.orders)), build_prefix)

    @property
    def _fraction(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _least_overlap(self, size: Column) -> Column:
        numerator, denominator = self._fraction
        return F.call_function(
            "div", size * numerator + (denominator - 1), F.lit(denominator)
        )

    def _shingles(self, share: float = 1.0) -> Column:
        """Return a text's shingle set `size` and its `shingles` in the lowest `share` of hash space."""
        ngram_size = self.words
        max_hash = min(int(share * 2**64), 2**64 - 1)

        def list_shingles(batch: pa.Array) -> pa.Array:
            text_indices, shingles = _shingle_sets(
                TextBatch.of(batch, lower_case=True), ngram_size
            )
            in_sample = shingles <= max_hash
            shingle_lists = to_list_array(
                shingles[in_sample].view(np.int64), text_indices[in_sample], len(batch)
            )
            return to_struct_array(
                size=np.bincount(text_indices, minlength=len(batch)),
                shingles=shingle_lists,
            )

        return apply_text_kernel(
            lambda: list_shingles, "size bigint, shingles array<bigint>"
        )


def _shingle_sets(texts: TextBatch, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each text's distinct shingles, sorted by text."""
    words = texts.words()
    hashes = texts.hashes(words)
    ngram_starts, shingles = compute_ngram_hashes(hashes, words.owners, ngram_size)
    word_counts = np.bincount(words.owners, minlength=len(texts))
    short_text_words = np.flatnonzero(word_counts[words.owners] < ngram_size)
    positions = (
        short_text_words
        - counts_to_offsets(word_counts)[words.owners[short_text_words]]
    )
    short_text_starts = run_starts(words.owners[short_text_words])
    short_text_hashes = np.add.reduceat(
        mix64(hashes[short_text_words] ^ mix64(positions)), short_text_starts
    )

    text_indices = words.owners[
        np.concatenate([ngram_starts, short_text_words[short_text_starts]])
    ]
    shingles = np.concatenate([shingles, short_text_hashes])
    order = np.argsort(shingles)
    order = order[np.argsort(text_indices[order].astype(np.uint16), kind="stable")]
    distinct = order[run_starts(text_indices[order], shingles[order])]
    return text_indices[distinct], shingles[distinct]


def _with_component_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    joined = rows.join(apply_join_hint(labels), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _get_unresolved_postings(postings: DataFrame, store: Materializer) -> DataFrame:
    """Return the postings that could still merge two components, with their shingle's `n_sets`.

    A set is an `outsider` unless it belongs to the most common component among the shingle's sets.
    """
    component_stats = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("n_sets"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.count("*").alias("n_classes"),
        F.sum("n_sets").alias("n_sets"),
        F.max_by("component", "n_sets").alias("main"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    unresolved_shingles = store(
        shingle_stats.filter("n_classes > 1 AND least_size <= most_reach")
    )
    return (
        postings.join(unresolved_shingles, "shingle")
        .filter("reach >= least_size AND size <= most_reach")
        .select(*postings.columns, "n_sets", F.expr("component != main AS outsider"))
    )


def _with_parity(
    postings: DataFrame, sets: DataFrame, store: Materializer
) -> DataFrame:
    """Add each set's `parity` bitmap, in which every shingle flips one bit, to its postings.

    The bitmap is null where a shingle's pairs take less space than their bitmaps would.
    """
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    word_index = F.pmod(F.shiftright("shingle", 6), F.lit(_PARITY_WORDS))
    parity_words = (
        F.bit_xor(F.when(word_index == n, bit_mask).otherwise(0))
        for n in range(_PARITY_WORDS)
    )
    bitmaps = store(
        sets.join(postings.select("node").distinct(), "node")
        .select("node", F.explode("shingles").alias("shingle"))
        .groupBy("node")
        .agg(
            F.struct(
                *(bits.alias(f"word{n}") for n, bits in enumerate(parity_words))
            ).alias("parity")
        )
    )
    parity = F.when(F.col("n_sets") > _PARITY_WORDS, F.col("parity"))
    return postings.join(bitmaps, "node").withColumn("parity", parity)


def _candidates(askers: DataFrame, postings: DataFrame, alike: Column) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle and pass the size and `alike` filters."""
    join_condition = F.expr(
        "a.shingle = b.shingle AND a.lane = b.lane AND a.component != b.component"
        " AND a.size <= b.reach AND b.size <= a.reach"
    )
    n_salt_buckets = F.ceil(F.col("n_sets") / _SETS_PER_LANE)
    askers = askers.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_salt_buckets - 1))
    )
    postings = postings.withColumn("lane", F.pmod(F.xxhash64("node"), n_salt_buckets))
    pairs = askers.alias("a").join(postings.alias("b"), join_condition & alike)
    endpoints = "least(a.node, b.node) AS source", "greatest(a.node, b.node) AS target"
    return pairs.selectExpr(*endpoints).distinct()


def _join_pair_column(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Join `column` from both sets of each pair, as `of_source` and `of_target`."""
    pairs = pairs.select("source", "target")
    for endpoint in ("source", "target"):
        endpoint_sets = sets.selectExpr(
            f"node AS {endpoint}", f"{column} AS of_{endpoint}"
        )
        pairs = pairs.join(endpoint_sets.hint("merge"), endpoint)
    return pairs
