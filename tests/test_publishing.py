"""Tests for reading published tables by name: atomic versions, exposed schema, partition pruning."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, timedelta
from itertools import count
from pathlib import Path
from threading import Event
from urllib.parse import urlparse

import pytest
from pyspark.sql import SparkSession

from emberwind.jobs import marts
from emberwind.periods import DateRange, dashboard_ranges
from emberwind.plans.observed_marts import HISTORY_COLUMNS
from emberwind.schemas import AQI_DAILY, FIRE_DAILY, INPUT_SCHEMAS
from emberwind.storage import table as tables
from emberwind.storage.catalog import FILES_SUFFIX, MAX_RETAINED_VERSIONS
from emberwind.storage.files import Folder
from tests import builders as make
from tests.builders import TODAY, day
from tests.comparison import assert_rows_equal, to_tuples


@contextmanager
def only_readable(table, *periods):
    """Temporarily corrupt the files outside the given partitions so that reading one fails."""
    files = Path(urlparse(table.path).path).rglob("*.parquet")
    backups = {
        f: f.read_bytes()
        for f in files
        if int(f.parent.name.split("=")[1]) not in periods
    }
    assert backups
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in backups.items():
        file.write_bytes(content)


@contextmanager
def recorded_steps(fail_at=None):
    """Record changes to the catalog or a table's visible files, raising at step `fail_at` (1-based)."""
    steps = []
    sql = SparkSession.sql
    move = Folder.move
    write_text = Folder.write_text

    def record_step(name):
        steps.append(name)
        if len(steps) == fail_at:
            raise RuntimeError("cluster lost")

    def patched_sql(session, statement):
        if statement.startswith(("CREATE", "ALTER", "DROP")):
            record_step(" ".join(statement.split()[:2]))
        return sql(session, statement)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SparkSession, "sql", patched_sql)
        patch.setattr(Folder, "move", lambda *args: record_step("move") or move(*args))
        patch.setattr(
            Folder,
            "write_text",
            lambda *args: record_step("record") or write_text(*args),
        )
        yield steps


def partitions(spark, warehouse, table_name):
    """Return the catalog partition count for each version of a table, oldest first."""
    database = warehouse.database + FILES_SUFFIX
    versions = sorted(
        table.name for table in spark.catalog.listTables(database, f"{table_name}_*")
    )
    return [
        spark.sql(f"SHOW PARTITIONS {database}.{version}").count()
        for version in versions
    ]


def test_date_filter_prunes_partitions(spark, warehouse, frame):
    dates = [*(day(-offset) for offset in range(0, 500, 3)), None]
    table = warehouse.table("aqi_daily").by_day(date(2025, 9, 1))
    table.overwrite(frame(AQI_DAILY, [make.aqi_day("Alder", dt, 1) for dt in dates]))
    week = DateRange(date(2025, 8, 29), date(2025, 9, 4))
    filters = [
        (week.covers(), {20250800, 20250903}, lambda dt: week.first <= dt <= week.last),
        ("date = '2025-09-15'", {20250915}, lambda dt: dt == TODAY),
        ("date < '2024-06-01'", {20240500}, lambda dt: dt < date(2024, 6, 1)),
        ("month(date) = 7", {20240700, 20250700}, lambda dt: dt.month == 7),
        ("date > '2030-01-01'", set(), lambda dt: False),
    ]
    for condition, periods, predicate in filters:
        with only_readable(table, *periods):
            for df in (
                warehouse.read("aqi_daily"),
                spark.newSession().table(table.name),
            ):
                expected = [(dt,) for dt in dates if dt and predicate(dt)]
                assert_rows_equal(df.filter(condition).select("date"), expected)
    pruned_df = warehouse.read("aqi_daily", week)
    assert len(pruned_df.inputFiles()) == pruned_df.count() == 2
    assert_rows_equal(table.read().filter("date IS NULL").select("date"), [(None,)])
    with only_readable(table, 20250915), pytest.raises(
        Exception, match="FAILED_READ_FILE"
    ):
        table.read().collect()


def test_date_range_prunes_file_listing_of_timestamp_partitioned_table(
    spark, warehouse
):
    window_starts = [make.at(hours) for hours in range(-72, 72, 6)]
    windows = [("Alder", start) for start in window_starts]
    windows = spark.createDataFrame(windows, "city string, window_start timestamp_ntz")
    warehouse.table("live_aqi_windows").overwrite(windows)
    pruned_df = warehouse.read("live_aqi_windows", DateRange(day(-1), TODAY))
    assert len(pruned_df.inputFiles()) == 2
    assert_rows_equal(pruned_df, [("Alder", start) for start in window_starts[8:16]])


def test_history_mart_exposes_only_declared_columns_and_prunes_by_date_range(
    spark, inputs_of, warehouse
):
    dates = [day(-offset) for offset in range(1, 400, 5)]
    inputs = inputs_of(
        weather_daily=[make.weather_day("Alder", dt) for dt in dates],
        fire_daily=[make.fire_day("Alder", dt, 1) for dt in dates],
    )
    marts.build_history_mart(inputs, warehouse)
    mart = warehouse.table("historical_analytics")
    with only_readable(mart, 20250900):
        query = f"SELECT * FROM {mart.name} WHERE date BETWEEN '2025-09-08' AND '2025-09-14'"
        week_df = spark.newSession().sql(query)
        assert week_df.columns == HISTORY_COLUMNS
        assert_rows_equal(
            week_df.select("date", "cumulative_incidents"),
            [(day(-6), 79), (day(-1), 80)],
        )


def test_dashboard_ranges_are_relative_to_run_date():
    assert dashboard_ranges(TODAY) == {
        "day": DateRange(date(2025, 9, 14), date(2025, 9, 14)),
        "week": DateRange(date(2025, 9, 8), date(2025, 9, 14)),
        "winter": DateRange(date(2024, 12, 1), date(2025, 2, 28)),
        "year": DateRange(date(2024, 9, 15), date(2025, 9, 14)),
    }
    assert dashboard_ranges(date(2025, 2, 28))["winter"].last == date(2024, 2, 29)


@pytest.mark.parametrize(
    ("name", "row", "measure"),
    [
        (
            "fire_daily",
            lambda dt, value: make.fire_day("Alder", dt, value),
            "incident_count",
        ),
        (
            "weather_daily",
            lambda dt, value: make.weather_day("Alder", dt, temp_max=value),
            "temp_max",
        ),
        ("aqi_daily", lambda dt, value: make.aqi_day("Alder", dt, value), "aqi"),
    ],
    ids=["fire merge", "weather merge", "append"],
)
def test_write_is_atomic_on_failure_at_any_step(
    spark, warehouse, frame, name, row, measure
):
    table = warehouse.table(name)
    reader = spark.newSession()
    committed_rows = [(day(-offset), 0) for offset in (0, 1, 31, 32, 200)]
    table.overwrite(
        frame(INPUT_SCHEMAS[name], [row(*values) for values in committed_rows])
    )
    for fail_at in count(1):
        changes = [(day(-1), fail_at), (day(-31), fail_at)]
        updates_df = frame(INPUT_SCHEMAS[name], [row(*values) for values in changes])
        key = table.layout.key
        new_rows = (
            list((dict(committed_rows) | dict(changes)).items())
            if key
            else committed_rows + changes
        )
        try:
            with recorded_steps(fail_at) as steps:
                (
                    table.upsert(updates_df, key, unique=True)
                    if key
                    else table.append(updates_df)
                )
            break
        except RuntimeError:
            assert_rows_equal(
                reader.table(table.name).select("date", measure), committed_rows
            )
        # Once the commit record is written, the next table access completes the interrupted write.
        if "record" in steps[:-1]:
            assert_rows_equal(
                table.read().select("date", measure), committed_rows := new_rows
            )
    assert_rows_equal(reader.table(table.name).select("date", measure), new_rows)
    assert [step for step in steps if "ALTER" in step] == ["ALTER TABLE", "ALTER VIEW"]
    assert steps[-1] == "ALTER VIEW" and fail_at == len(steps) + 1


def test_concurrent_reader_never_sees_mixed_versions(spark, warehouse, frame):
    table = warehouse.table("fire_daily")
    reader = spark.newSession()
    writes_done = Event()

    def make_build_df(build_id):
        return frame(
            FIRE_DAILY,
            [make.fire_day("Alder", day(-20 * n), build_id) for n in range(3)],
        )

    def poll_table():
        results = []
        while not writes_done.is_set():
            results.append(to_tuples(reader.table(table.name).select("incident_count")))
        return results

    table.overwrite(make_build_df(0))
    with ThreadPoolExecutor(1) as pool:
        poll_future = pool.submit(poll_table)
        try:
            for build_id, write in enumerate(
                [table.revise, table.revise, table.overwrite] * 2, 1
            ):
                write(make_build_df(build_id))
        finally:
            writes_done.set()
    assert all(rows == rows[:1] * 3 != [] for rows in poll_future.result())


def test_same_day_appends_share_one_partition(spark, warehouse):
    table = warehouse.table("live_new_fires")
    reader = spark.newSession()
    num_appends = MAX_RETAINED_VERSIONS + 4
    for number in range(num_appends):
        table.append(spark.sql(f"SELECT DATE '{TODAY}' AS date, {number} AS number"))
        if number == 0:
            assert reader.table(table.name).count() == 1
        if number == num_appends - 2:
            previous_version_df = table.read()
    assert partitions(spark, warehouse, "live_new_fires") == [1] * MAX_RETAINED_VERSIONS
    assert_rows_equal(
        reader.table(table.name).select("number"), [(n,) for n in range(num_appends)]
    )
    assert previous_version_df.count() == num_appends - 1


def test_revisions_are_written_incrementally_until_partition_size_doubles(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "REVISION_SLACK", 0)
    table = warehouse.table("live_aqi_daily_max")
    expected = {}
    written_counts = []

    def write_revision(num_cities, value):
        files_before = set(table.read().inputFiles()) if table.exists() else set()
        columns = "nullif(md5(string(id)), md5('0')) AS city", "id", f"{value} AS value"
        table.revise(
            spark.range(num_cities).selectExpr(f"DATE '{TODAY}' AS date", *columns)
        )
        written_counts.append(
            spark.read.parquet(*set(table.read().inputFiles()) - files_before).count()
        )
        expected.update(dict.fromkeys(range(num_cities), value))

    for value, num_cities in enumerate([1000, 3, 600, 500, 2, 1]):
        write_revision(num_cities, value)
        assert_rows_equal(
            spark.newSession().table(table.name).select("id", "value"), expected.items()
        )
    assert written_counts == [1000, 3, 600, 500, 1000, 1]


def test_revised_partitions_support_pruning_and_are_compacted_by_next_upsert(
    warehouse, frame
):
    table = warehouse.table("fire_daily")
    for value in (1, 2):
        table.revise(
            frame(FIRE_DAILY, [make.fire_day("A", day(-n), value) for n in (0, 1)])
        )
    with only_readable(table, 20250915):
        recent_df = table.read().filter(f"date > '{day(-1)}'")
        assert_rows_equal(recent_df.select("incident_count"), [(2,)])
    table.upsert(
        frame(FIRE_DAILY, [make.fire_day("A", TODAY + timedelta(1), 3)]),
        table.layout.key,
    )
    assert len(table.read().inputFiles()) == 3
    assert_rows_equal(table.read().select("incident_count"), [(2,), (2,), (3,)])
