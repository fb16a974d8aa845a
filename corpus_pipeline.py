"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the input directory containing `documents.parquet` and `benchmark.parquet`. Every stage except
the last preserves the input schema.

The first stage drops null and empty texts, and the third removes duplicate rows. When run on its
own, a stage handles such rows as documented by its operator. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwind.llm.decontamination import drop_contaminated
from emberwind.llm.jaccard import JaccardJoin
from emberwind.llm.line_dedup import LineDedup
from emberwind.llm.packing import assemble_sequences, pack_pieces
from emberwind.llm.quality import QualityRules
from emberwind.llm.queries import read_table
from emberwind.llm.tokens import (
    CHUNK_COLUMNS,
    default_tokenizer_file,
    tokenize_and_chunk,
)
from emberwind.session import build_session, build_local_session
from emberwind.storage.scratch import scratch_scope, staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules for their language and source."""
    return QualityRules().keep(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document and recompute `n_chars` if present."""
    length_col = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return LineDedup().clean(docs).withColumns(length_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence ID, offset and token `ids`."""
    chunks = tokenize_and_chunk(docs.select("doc_id", "text"), default_tokenizer_file())
    return pack_pieces(chunks).select(
        "doc_id", *CHUNK_COLUMNS, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Intermediate results are staged as Parquet in the shared checkpoint directory. Packing
    materializes its own chunks, so the staged files are deleted before this function returns.
    """
    *filter_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        docs = read_table(spark, sf_dir)
        for _, stage in filter_stages:
            docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--local", action="store_true", help="use the settings for one machine"
    )
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args(argv)
    spark = build_local_session() if args.local else build_session()
    with scratch_scope():
        assemble_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
