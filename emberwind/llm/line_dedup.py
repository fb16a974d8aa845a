"""Remove boilerplate lines shared by many documents, using a perfect-hash index.

Line hashes are counted once. The frequent ones are split into shards, and each shard is a minimal
perfect hash over three flat arrays: fingerprint, document count and the ID of the document that
retains the line. This takes 21 bytes per line, and line text is never shuffled or joined.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.llm.arrays import columns_to_numpy, to_list_array, to_struct_array
from emberwind.llm.frames import (
    Materializer,
    bind_once,
    join_lookup,
    stored_steps,
    text_digest,
    with_derived_columns,
)
from emberwind.llm.perfect_hash import PerfectHash
from emberwind.llm.texts import Kernel, apply_text_kernel
from emberwind.operators.joins import (
    broadcast_limit,
    measure_size_bytes,
    apply_join_hint,
    rows_per_salt,
)
from emberwind.storage.scratch import materialize

INDEX_SCHEMA = (
    "shard bigint, bits binary, level_sizes array<bigint>, "
    "fingerprints binary, counts binary, keepers binary"
)
_NULL_DOC_ID = -(1 << 63)
_MAX_COUNT = (1 << 32) - 1


@dataclass(frozen=True)
class LineDedup:
    """Deduplicates lines of at least `min_chars` characters found in `min_documents` or more docs.

    Lines are split on line feeds and compared ignoring surrounding whitespace and ASCII case. Of
    the documents containing a line, the one with the largest `doc_id` retains all its copies.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same `doc_id`
    count as one document, and a null ID sorts lowest. Long texts and lines are never truncated.
    Empty input produces empty output.
    """

    min_chars: int = 40
    min_documents: int = 5
    lines_per_shard: int = 250_000

    def apply(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `text` and add `n_lines` (the original line count) and `n_dropped`."""
        probed_df, dropped_lines, temp_cols = self._dropped_lines(docs)
        n_lines = F.regexp_count(F.coalesce("text", F.lit("")), F.lit("\n")) + 1

        def build_output_columns(line_numbers: Column) -> dict[str, Column]:
            counts = {
                "n_lines": n_lines.cast("long"),
                "n_dropped": F.size(line_numbers).cast("long"),
            }
            return {"text": _remove_lines(line_numbers), **counts}

        return with_derived_columns(
            probed_df, dropped_lines, build_output_columns
        ).drop(*temp_cols)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `text` without adding any columns."""
        probed_df, dropped_lines, temp_cols = self._dropped_lines(docs)
        cleaned_df = with_derived_columns(
            probed_df,
            dropped_lines,
            lambda line_numbers: {"text": _remove_lines(line_numbers)},
        )
        return cleaned_df.drop(*temp_cols)

    def _dropped_lines(self, docs: DataFrame) -> tuple[DataFrame, Column, list[str]]:
        """Return the documents, the line numbers to drop from each, and any temporary columns."""
        with stored_steps(docs.sparkSession) as materializer:
            index_df, n_shards = self._build_index(docs, materializer)
            if measure_size_bytes(index_df) <= broadcast_limit(index_df):
                hits, temp_cols = self._probe_in_place(index_df, n_shards), []
            else:
                hits_by_digest = self._probe_at_shards(
                    docs, index_df, n_shards, materializer
                )
                docs, lookup_col = join_lookup(
                    docs, hits_by_digest, digest=text_digest()
                )
                hits, temp_cols = F.coalesce(F.col(lookup_col)["hits"], F.array()), [
                    lookup_col
                ]
        return (
            docs,
            F.filter(hits, lambda hit: hit["keeper"] != _doc_id_or_sentinel())["line"],
            temp_cols,
        )

    def _build_index(
        self, docs: DataFrame, materializer: Materializer
    ) -> tuple[DataFrame, int]:
        frequent_df = materializer(
            docs.select(
                _doc_id_or_sentinel().alias("holder"),
                F.inline(_line_keys(self.min_chars)),
            )
            .groupBy("route", "fingerprint")
            .agg(
                F.count_distinct("holder").alias("count"),
                F.max("holder").alias("keeper"),
            )
            .filter(F.col("count") >= self.min_documents)
        )
        n_shards = max(math.ceil(frequent_df.count() / self.lines_per_shard), 1)
        by_shard = frequent_df.withColumn(
            "shard", F.pmod("route", F.lit(n_shards))
        ).groupBy("shard")
        return materializer(by_shard.applyInArrow(_build_shard, INDEX_SCHEMA)), n_shards

    def _probe_in_place(self, index_df: DataFrame, n_shards: int) -> Column:
        """Find each text's frequent lines by broadcasting an index that fits on every executor."""
        broadcast_index = index_df.sparkSession.sparkContext.broadcast(
            index_df.toArrow().to_pylist()
        )
        min_chars = self.min_chars
        min_documents = self.min_documents

        def make_probe_kernel() -> Kernel:
            shards = {row["shard"]: _IndexShard(row) for row in broadcast_index.value}

            def probe(texts: pa.Array) -> pa.Array:
                text_indices, line_numbers, keys = _hash_lines(texts, min_chars)
                counts, keeper_ids = np.zeros((2, len(keys)), np.int64)
                shard_ids = keys[:, 0] % n_shards
                for shard_id, shard in shards.items():
                    in_shard = shard_ids == shard_id
                    counts[in_shard], keeper_ids[in_shard] = shard.probe(keys[in_shard])
                is_hit = counts >= min_documents
                hits = to_struct_array(
                    line=line_numbers[is_hit], keeper=keeper_ids[is_hit]
                )
                return to_list_array(hits, text_indices[is_hit], len(texts))

            return probe

        return apply_text_kernel(
            make_probe_kernel, "array<struct<line: int, keeper: bigint>>"
        )

    def _probe_at_shards(
        self,
        docs: DataFrame,
        index_df: DataFrame,
        n_shards: int,
        materializer: Materializer,
    ) -> DataFrame:
        """Return `hits` per text `digest` by shuffling hashes to the shards, for any index size.

        Probes are salted and each shard is replicated in proportion to its probe count, so a line
        that appears in every document does not become a hot key.
        """
        texts_df = docs.select(text_digest().alias("digest"), "text")
        probes_df = texts_df.select(
            "digest", F.inline(_line_keys(self.min_chars))
        ).distinct()
        probes_df = materializer(
            probes_df.withColumn("shard", F.pmod("route", F.lit(n_shards)))
        )
        n_replicas = F.ceil(F.count("*") / rows_per_salt(docs)).alias("copies")
        replica_counts_df = apply_join_hint(
            materializer(probes_df.groupBy("shard").agg(n_replicas))
        )
        salted_df = probes_df.join(replica_counts_df, "shard").selectExpr(
            *probes_df.columns, "pmod(xxhash64(digest, line), copies) AS copy"
        )
        replicated_df = index_df.join(replica_counts_df, "shard").selectExpr(
            *index_df.columns, "explode(sequence(0, copies - 1)) AS copy"
        )

        def probe(probes: pa.Table, shard: pa.Table) -> pa.Table:
            counts = keeper_ids = np.zeros(len(probes), np.int64)
            if len(shard):
                keys = np.stack(
                    columns_to_numpy(probes, "route", "fingerprint"), axis=1
                )
                counts, keeper_ids = _IndexShard(shard.to_pylist()[0]).probe(keys)
            columns = [
                probes["digest"],
                probes["line"],
                counts.astype(np.int64),
                keeper_ids,
            ]
            return pa.table(columns, ["digest", "line", "count", "keeper"]).filter(
                counts > 0
            )

        cogrouped = salted_df.groupBy("shard", "copy").cogroup(
            replicated_df.groupBy("shard", "copy")
        )
        hits_df = cogrouped.applyInArrow(
            probe, "digest binary, line int, count bigint, keeper bigint"
        )
        hits_df = hits_df.filter(F.col("count") >= self.min_documents)
        hit_list = F.collect_list(F.struct("line", "keeper")).alias("hits")
        return materialize(hits_df.groupBy("digest").agg(hit_list))


def _line_keys(min_chars: int) -> Column:
    def compute_keys(texts: pa.Array) -> pa.Array:
        text_indices, line_numbers, keys = _hash_lines(texts, min_chars)
        key_structs = to_struct_array(
            line=line_numbers, route=keys[:, 0], fingerprint=keys[:, 1]
        )
        return to_list_array(key_structs, text_indices, len(texts))

    return_type = "array<struct<line: int, route: bigint, fingerprint: bigint>>"
    return apply_text_kernel(lambda: compute_keys, return_type)


def _hash_lines(
    texts: pa.Array, min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, line number and 128-bit hash of each line of at least `min_chars`."""
    text_indices, line_numbers, hashes = [], [], []
    for text_index, text in enumerate(texts.to_pylist()):
        for line_number, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if len(key.decode(errors="replace")) >= min_chars:
                text_indices.append(text_index)
                line_numbers.append(line_number)
                hashes.append(xxhash.xxh3_128_digest(key))
    keys = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
    return np.array(text_indices, np.int64), np.array(line_numbers, np.int32), keys


class _IndexShard:
    """One row of the index, deserialized for lookups."""

    def __init__(self, row: Mapping):
        self._function = PerfectHash(
            np.frombuffer(row["bits"], "<u8"), row["level_sizes"]
        )
        self._fingerprints = np.frombuffer(row["fingerprints"], "<i8")
        self._counts = np.frombuffer(row["counts"], "<u4")
        self._keepers = np.frombuffer(row["keepers"], "<i8")

    def probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's document count (0 if not indexed) and the `doc_id` that retains it."""
        slots = self._function.slots(keys.view(np.uint64))
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == keys[:, 1])
        return np.where(is_indexed, self._counts[slots], 0), self._keepers[slots]


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = np.stack(columns_to_numpy(lines, "route", "fingerprint"), axis=1).view(
        np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    sorted_by_slot = lines.take(np.argsort(perfect_hash.slots(keys)))
    fingerprints, counts, keeper_ids = columns_to_numpy(
        sorted_by_slot, "fingerprint", "count", "keeper"
    )
    row = {
        "shard": lines["shard"][0].as_py(),
        "bits": perfect_hash.bits.tobytes(),
        "level_sizes": perfect_hash.level_sizes,
        "fingerprints": fingerprints.astype("<i8").tobytes(),
        "counts": np.minimum(counts, _MAX_COUNT).astype("<u4").tobytes(),
        "keepers": keeper_ids.astype("<i8").tobytes(),
    }
    return pa.Table.from_pylist([row])


def _doc_id_or_sentinel() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_DOC_ID))


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    cleaned_text = bind_once(F.split("text", "\n"), join_remaining)
    return F.when(F.size(line_numbers) > 0, cleaned_text).otherwise(F.col("text"))
