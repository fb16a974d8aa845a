"""Remove every long substring that occurs more than once in a corpus (Lee et al., 2022).

Prefix doubling finds exact byte-level repeats. Two steps prune most of its input without changing
the result: identical texts are deduplicated before ranking, and regions whose minimizers occur
nowhere else are skipped, since no window in them can repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwind.llm.arrays import to_list_array, to_struct_array
from emberwind.llm.frames import (
    Materializer,
    bind_once,
    join_lookup,
    stored_steps,
    text_digest,
)
from emberwind.llm.minimizers import minimizer_runs
from emberwind.llm.prefix_doubling import RUNS_PER_BUCKET, find_repeated_positions
from emberwind.llm.texts import (
    TextBatch,
    apply_text_kernel,
    to_utf8_bytes,
    slice_texts_by_size,
)
from emberwind.operators.joins import apply_join_hint
from emberwind.storage.scratch import materialize

# A global position stores the byte offset within a partition's regions in this many low bits.
_POSITION_BITS = 40
_REGION_SCHEMA = "digest binary, start bigint, origin bigint, bytes binary"


@dataclass(frozen=True)
class RepeatRemoval:
    """Removes every byte covered by a window of `min_bytes` bytes that also occurs elsewhere.

    Texts are compared as UTF-8 bytes. The other occurrence may be in the same text and may overlap,
    but matches never cross text boundaries. All occurrences are removed, including the first. Prefix
    doubling starts at length `first_bytes`; that and `runs_per_bucket` affect only performance.

    A null text is treated as empty. Ids are not used, so they may be null or duplicated, and a
    duplicate row counts as another occurrence. Long texts are not truncated, and empty input
    produces empty output.
    """

    min_bytes: int = 200
    first_bytes: int = 50
    runs_per_bucket: int = RUNS_PER_BUCKET

    def apply(self, docs_df: DataFrame) -> DataFrame:
        """Add `removed`, the maximal repeated byte spans (`start`, `end`), and `kept`.

        `kept` holds the remaining bytes. It is binary because a span can end inside a character.
        """
        joined_df, lookup_col = join_lookup(
            docs_df, self._removed_spans(docs_df), digest=text_digest()
        )
        removed = F.coalesce(F.col(lookup_col)["spans"], F.array())
        return joined_df.withColumns(
            {"removed": removed, "kept": _remove_spans(removed)}
        ).drop(lookup_col)

    def _removed_spans(self, docs_df: DataFrame) -> DataFrame:
        texts_df = docs_df.filter(F.octet_length("text") >= self.min_bytes)
        texts_df = texts_df.select(
            text_digest().alias("digest"), to_utf8_bytes().alias("text")
        )
        with stored_steps(docs_df.sparkSession) as store:
            candidates_df = apply_join_hint(self._suspect_spans(texts_df, store))
            distinct_df = texts_df.join(candidates_df, "digest").dropDuplicates(
                ["digest"]
            )
            regions_df = store(distinct_df.mapInArrow(_extract_regions, _REGION_SCHEMA))
            runs_df = find_repeated_positions(
                regions_df,
                self.min_bytes,
                self.first_bytes,
                store,
                self.runs_per_bucket,
            )
            repeated_spans_df = runs_df.join(
                regions_df.drop("bytes"), "origin"
            ).selectExpr(
                "digest",
                "start + position - origin AS start",
                f"start + position - origin + length + {self.min_bytes - 1} AS end",
            )
            text_counts_df = texts_df.groupBy(
                "digest", F.octet_length("text").alias("end")
            ).count()
            duplicate_texts_df = text_counts_df.filter("count > 1").selectExpr(
                "digest", "0L AS start", "end"
            )
            return materialize(
                _merge_spans(repeated_spans_df.unionByName(duplicate_texts_df))
            )

    def _suspect_spans(
        self, texts_df: DataFrame, store_result: Materializer
    ) -> DataFrame:
        """Return candidate `spans` per `digest`, covering windows whose minimizer is not unique."""
        window_size = self.min_bytes

        def extract_minimizers(batch: pa.Array) -> pa.Array:
            texts = TextBatch.of(batch, separator=b"")
            runs, minimizers = minimizer_runs(
                texts, window_size, max(window_size // 3, 1)
            )
            run_structs = to_struct_array(
                anchor=minimizers.view(np.int64),
                start=runs.starts - texts.offsets[runs.owners],
                size=runs.ends - runs.starts + window_size - 1,
            )
            return to_list_array(run_structs, runs.owners, len(batch))

        return_type = "array<struct<anchor: bigint, start: bigint, size: bigint>>"
        location_hash = F.xxhash64("digest", "start")
        with stored_steps(texts_df.sparkSession) as store:
            runs_df = store(
                texts_df.select(
                    "digest",
                    F.inline(
                        apply_text_kernel(lambda: extract_minimizers, return_type)
                    ),
                )
            )
            minimizers_df = runs_df.groupBy("anchor").agg(
                (F.min(location_hash) != F.max(location_hash)).alias("shared")
            )
            candidates_df = runs_df.join(
                store(minimizers_df.filter("shared").select("anchor")), "anchor"
            )
            return store_result(
                _merge_spans(
                    candidates_df.selectExpr("digest", "start", "start + size AS end")
                )
            )


def _extract_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each span from its text and assign its bytes globally unique positions."""
    origin = TaskContext.get().partitionId() << _POSITION_BITS
    for batch in batches:
        for row_slice in slice_texts_by_size(batch["text"]):
            regions = []
            for row in batch[row_slice].to_pylist():
                for span in row["spans"]:
                    content = row["text"][span["start"] : span["end"]]
                    location = {
                        "digest": row["digest"],
                        "start": span["start"],
                        "origin": origin,
                    }
                    regions.append({**location, "bytes": content})
                    origin += len(content)
            yield pa.RecordBatch.from_pylist(regions)


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping intervals into a sorted `spans` array per `digest`.

    Starts and ends are sorted independently; there is a gap wherever a start exceeds the previous end.
    """
    starts_expr = (
        "filter(starts, (at, i) -> coalesce(at > get(ends, i - 1), true)) AS start"
    )
    ends_expr = (
        "filter(ends, (at, i) -> coalesce(at < get(starts, i + 1), true)) AS end"
    )
    return (
        spans_df.groupBy("digest")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        .selectExpr(
            "digest",
            "sort_array(spans.start) AS starts",
            "sort_array(spans.end) AS ends",
        )
        .selectExpr("digest", starts_expr, ends_expr)
        .select("digest", F.arrays_zip("start", "end").alias("spans"))
    )


def _remove_spans(spans: Column) -> Column:
    """Return the bytes of `text` with the spans removed."""

    def concat_gaps(text: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            position = (start + 1).cast("int")
            length = (end - start).cast("int")
            return F.substring(text, position, length).cast("string")

        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(spans["start"], F.octet_length(text).cast("long"))
        return F.array_join(F.zip_with(starts, ends, extract_gap), "").cast("binary")

    return bind_once(to_utf8_bytes(), concat_gaps)
