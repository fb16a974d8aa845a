"""Helpers for comparing Spark results with expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from emberwind.queries.catalog import load_sql
from emberwind.schemas import INPUT_SCHEMAS

TOLERANCE = 1e-8


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Convert a DataFrame or Arrow table to a list of row tuples."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that rows match in any order, including duplicates, with floats within `TOLERANCE`."""
    actual, expected = (
        sorted(
            to_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        )
        assert rows_match, f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a query's result has the columns, types and rows of its SQL statement."""
    actual = result_df.toArrow()
    expected = run_sql(load_sql(query_name), data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(to_tuples(actual), to_tuples(expected))


def _same(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-numeric values first, so floating-point error cannot reorder distinct rows."""
    labels = ["" if isinstance(value, (int, float)) else repr(value) for value in row]
    numbers = [value for value in row if isinstance(value, (int, float))]
    return labels, [float(f"{number:.7g}") for number in numbers], numbers
