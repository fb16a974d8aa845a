"""Fixtures for the training-data operators."""

from __future__ import annotations

from itertools import count

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, with_conflicting_columns

_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string()}


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that loads tuples via three Parquet files and adds conflicting columns."""
    table_dirs = (tmp_path / f"table{index}" for index in count())

    def build_table(schema_ddl, rows):
        fields = [column.split() for column in schema_ddl.split(",")]
        schema = pa.schema(
            [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
        )
        (table_dir := next(table_dirs)).mkdir()
        for part in range(3):
            records = [dict(zip(schema.names, row)) for row in rows[part::3]]
            pq.write_table(
                pa.Table.from_pylist(records, schema), table_dir / f"{part}.parquet"
            )
        return with_conflicting_columns(
            spark.read.schema(schema_ddl).parquet(str(table_dir))
        )

    return build_table


@pytest.fixture
def documents(table):
    """Return a factory for document DataFrames from (id, text[, language, source]) tuples."""
    return lambda rows: table(DOCUMENT_SCHEMA, list(rows))


@pytest.fixture
def sample_sql(sample_dir):
    """Return a function that runs DuckDB SQL on the sample corpus tables and returns row tuples."""

    def run_sql(sql):
        with duckdb.connect() as connection:
            for name in ("documents", "pages", "benchmark", "conversations"):
                connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(
                    name
                )
            return connection.execute(sql).fetchall()

    return run_sql
