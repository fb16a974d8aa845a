"""Tests for each corpus pipeline stage, and for end-to-end runs on edge-case and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    conflicting_columns_preserved,
    replace_random_words,
    edge_case_rows,
    generate_text,
)

# Synthetic benchmark item and boilerplate line.
BENCHMARK_ITEM = generate_text("item", 30)
FOOTER = "all rights are reserved by the makers of this page"


@pytest.fixture
def input_folder(documents, table, tmp_path):
    def write_inputs(rows):
        documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
        benchmark = table("item_id bigint, text string", [(0, BENCHMARK_ITEM)])
        benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_inputs


def test_each_stage_removes_only_expected_content(spark, input_folder):
    rows = [(n, f"{generate_text(n, 200, 25)}\n{FOOTER}") for n in range(60)]
    rows += [(100, generate_text("junk", 200).replace(" ", "$$$ ")), (101, "too short")]
    rows += [
        (102, replace_random_words(generate_text(3, 200), 0, 2)),
        (103, f"{generate_text('a', 99)} {BENCHMARK_ITEM} {generate_text('b', 99)}"),
    ]
    folder = input_folder(rows + edge_case_rows())
    docs, removed_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    ids = [row.doc_id for row in docs.select("doc_id").collect()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        output_rows = docs.collect()
        assert docs.columns == columns and conflicting_columns_preserved(output_rows)
        for row in output_rows:
            ids.remove(row.doc_id)
        removed_by_stage[name], ids = set(ids), [row.doc_id for row in output_rows]

    assert removed_by_stage == {
        "quality_rules": {100, 101, None, *range(9001, 9007)},
        "line_dedup": set(),
        "near_duplicates": {102, 9008},
        "decontamination": {103},
    }
    assert [row.doc_id for row in output_rows if FOOTER in row.text] == [59]
    assert all(row.n_chars == len(row.text) for row in output_rows)
    pieces = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    assert {row.doc_id for row in pieces} == set(ids)
    assert all(len(row.ids) == row.length for row in pieces)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stage_handles_edge_cases_in_isolation(
    spark, input_folder, name, stage
):
    folder = input_folder(edge_case_rows())
    ids = Counter(doc_id for doc_id, _ in edge_case_rows())
    docs = spark.read.parquet(f"{folder}/documents.parquet").drop("n_chars")
    result_df = stage(spark, docs, folder)
    assert name == "packing" or result_df.columns == docs.columns
    per_document_df = result_df.filter("piece = 0") if name == "packing" else result_df
    duplicate_ids = Counter([9008] if name == "near_duplicates" else [])
    assert (
        Counter(row.doc_id for row in per_document_df.select("doc_id").collect())
        == ids - duplicate_ids
    )


@pytest.mark.parametrize(
    "rows, sequences", [([], []), ([(1, generate_text(1, 80)), (2, None)], [[1]])]
)
def test_cli_handles_empty_and_minimal_input(spark, input_folder, rows, sequences):
    folder = input_folder(rows)
    corpus_pipeline.main(["--data", folder, "--output", f"{folder}/sequences"])
    assert [
        row.doc_ids for row in spark.read.parquet(f"{folder}/sequences").collect()
    ] == sequences
