"""Tests for atomic table writes and scratch space cleanup."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from emberwind.session import run_concurrently
from emberwind.storage import catalog
from emberwind.storage.layout import TableLayout
from emberwind.storage.scratch import (
    materialize,
    scratch_scope,
    get_scratch_root,
    staged,
)
from emberwind.storage.table import Table
from emberwind.storage.warehouse import Warehouse
from tests.comparison import assert_rows_equal

SCHEMA = "city string, date date, v int"
JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 1)
ROWS = [("a", JANUARY, 1), ("a", FEBRUARY, 2), ("b", FEBRUARY, 3), ("a", None, 4)]


@pytest.fixture
def table(spark, frame, warehouse):
    layout = TableLayout("date", sort_by=["city", "date"])
    seeded_table = Table(
        spark, f"{warehouse.database}.days", f"{warehouse.root}/it's days", layout
    )
    seeded_table.overwrite(frame(SCHEMA, ROWS))
    return seeded_table


def files(table, *periods):
    return set(table.read(periods or None).inputFiles())


def test_upsert_replaces_whole_rows_and_rewrites_only_affected_month(table, frame):
    untouched_files = files(table, 20250100, 0)
    updates = [("a", FEBRUARY, None), ("c", FEBRUARY, 5)]
    for _ in range(2):
        table.upsert(frame(SCHEMA, updates), ["city", "date"])
        assert_rows_equal(table.read(), [ROWS[0], *ROWS[2:], *updates])
    assert files(table, 20250100, 0) == untouched_files


def test_appends_and_empty_upserts_do_not_rewrite_files(table, frame):
    files_before = files(table)
    table.upsert(frame(SCHEMA, []), ["city", "date"])
    assert files(table) == files_before
    table.append(frame(SCHEMA, ROWS[:1]).select("v", "date", "city"))
    assert files(table) > files_before
    assert_rows_equal(table.read(), ROWS + ROWS[:1])


@pytest.mark.parametrize("write", ["overwrite", "append", "upsert"])
def test_failed_write_leaves_rows_and_progress_unchanged(table, frame, write):
    failing_expr = F.when(F.col("v") < 3, 0).otherwise(F.raise_error("lost"))
    failing_df = table.read().withColumn("v", failing_expr)
    args = (failing_df, ["city", "date"]) if write == "upsert" else (failing_df,)
    with pytest.raises(Exception, match="lost"):
        getattr(table.noting({"step": 1}), write)(*args)
    assert_rows_equal(table.read(), ROWS)
    assert not table.has_noted({"step": 1})


def test_empty_overwrite_truncates_table_unless_keep_if_empty(table, frame):
    table.noting({"step": 1}).overwrite(frame(SCHEMA, []), keep_if_empty=True)
    assert_rows_equal(table.read(), ROWS)
    assert table.has_noted({"step": 1})
    table.overwrite(frame("city string, date date", []))
    assert table.read().columns == ["city", "date"] and table.read().isEmpty()


def test_upsert_rejects_duplicate_keys(table, frame):
    with pytest.raises(ValueError, match="repeat a key"):
        table.upsert(
            frame(SCHEMA, [("a", JANUARY, 7), ("a", JANUARY, 8)]), ["city", "date"]
        )


def test_incremental_write_rejects_schema_mismatch(table, frame):
    with pytest.raises(ValueError, match="has the columns"):
        table.append(frame("date date, other int", []))


def test_upsert_after_short_range_upsert_rewrites_only_its_daily_partition(
    table, frame
):
    for day_of_month in (2, 3):
        files_before = files(table)
        table.upsert(
            frame(SCHEMA, [("a", FEBRUARY.replace(day=day_of_month), 9)]),
            ["city", "date"],
        )
    assert len(files(table) - files_before) == 1 and files_before < files(table)
    assert table.periods(since=FEBRUARY.replace(day=2)) == {20250202, 20250203}
    assert table.periods(JANUARY, FEBRUARY) == {20250100, 20250201}


def test_long_range_upsert_matches_rows_in_daily_and_monthly_partitions(table, frame):
    table.upsert(frame(SCHEMA, [("a", FEBRUARY, 7)]), ["city", "date"])
    updates = [
        ("a", JANUARY, 8),
        *(("a", date(2025, month, 1), 8) for month in range(2, 7)),
    ]
    table.upsert(frame(SCHEMA, updates), ["city", "date"])
    assert_rows_equal(table.read(), [*ROWS[2:], *updates])


def test_another_session_reads_by_name_and_sees_later_writes(spark, table, frame):
    reader = spark.newSession()
    query = f"SELECT city, date, v FROM {table.name}"
    assert_rows_equal(reader.sql(query), ROWS)
    table.replace_periods({20250200, 0}, frame(SCHEMA, [("c", FEBRUARY, 5)]))
    assert_rows_equal(reader.sql(query), [ROWS[0], ("c", FEBRUARY, 5)])


def test_stale_or_empty_catalog_is_synced_on_read(spark, table, frame, warehouse):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(catalog.TableVersion, "publish", lambda version: None)
        table.append(frame(SCHEMA, ROWS[:1]))
    assert_rows_equal(table.read(), ROWS + ROWS[:1])
    for database in (warehouse.database, warehouse.database + catalog.FILES_SUFFIX):
        spark.sql(f"DROP DATABASE {database} CASCADE")
    assert_rows_equal(table.read(), ROWS + ROWS[:1])


def test_unrelated_table_with_same_name_is_not_overwritten(
    spark, table, frame, warehouse
):
    spark.sql(f"CREATE TABLE {warehouse.database}.locations (mine int) USING parquet")
    with pytest.raises(ValueError, match="another table"):
        warehouse.store("locations", frame(SCHEMA, ROWS))
    assert spark.table(f"{warehouse.database}.locations").columns == ["mine"]


def test_reading_missing_table_raises_file_not_found(warehouse):
    with pytest.raises(FileNotFoundError, match="fire_daily"):
        warehouse.read("fire_daily")


def test_scratch_files_use_shared_directory_and_are_deleted_on_scope_exit(spark, frame):
    def get_input_paths(df):
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    outer_paths = get_input_paths(materialize(frame(SCHEMA, ROWS)))
    with scratch_scope(), staged(frame(SCHEMA, ROWS)) as staged_df:
        inner_paths = get_input_paths(staged_df) + get_input_paths(
            materialize(staged_df)
        )
        assert all(
            path.is_relative_to(urlparse(get_scratch_root(spark)).path)
            for path in inner_paths
        )
    assert inner_paths and not any(path.exists() for path in inner_paths)
    assert outer_paths and all(path.exists() for path in outer_paths)


def test_scratch_scope_cleans_up_warehouses_created_in_worker_threads(spark, frame):
    with scratch_scope():
        (scratch_warehouse,) = run_concurrently(
            spark, lambda: Warehouse.at(spark, None)
        )
        scratch_warehouse.store("locations", frame(SCHEMA, ROWS))
    assert not Path(urlparse(scratch_warehouse.root).path).exists()
    assert not spark.catalog.listDatabases(f"{scratch_warehouse.database}*")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
