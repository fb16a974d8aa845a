"""Tests for atomic multi-table releases and small-file compaction."""

from itertools import count

import pytest

from emberwind.jobs import marts
from emberwind.jobs.snapshots import SNAPSHOTS
from emberwind.schemas import AQI_DAILY, FIRE_DAILY
from emberwind.storage import table as tables
from tests import builders as make
from tests.builders import TODAY, day
from tests.comparison import assert_rows_equal
from tests.test_publishing import recorded_steps

RELEASE_TABLES = "realtime_analytics", "forecast_analytics"


def publish_build(warehouse, build_id):
    with warehouse.release() as release:
        for name in RELEASE_TABLES:
            release.table(name).overwrite(
                warehouse.spark.range(build_id, build_id + 1, 1, 1)
            )


def read_build_ids(read_table):
    return [read_table(name).first().id for name in RELEASE_TABLES]


def test_writes_are_not_visible_until_release_commits(spark, warehouse):
    def read_from_catalog(name):
        return spark.newSession().table(f"{warehouse.database}.{name}")

    publish_build(warehouse, 1)
    with warehouse.release() as release:
        for name in RELEASE_TABLES:
            release.table(name).overwrite(spark.range(2, 3))
            assert (
                read_build_ids(read_from_catalog)
                == read_build_ids(release.read)
                == [1, 1]
            )
    assert read_build_ids(read_from_catalog) == [2, 2]


def test_release_is_atomic_on_failure_at_any_step(warehouse):
    publish_build(warehouse, 0)
    visible_build_id, outcomes = 0, set()
    for step in count(1):
        try:
            with recorded_steps(fail_at=step):
                publish_build(warehouse, step)
            break
        except RuntimeError:
            build_ids = read_build_ids(warehouse.read)
            assert build_ids in ([visible_build_id] * 2, [step] * 2)
            visible_build_id = build_ids[0]
            outcomes.add(visible_build_id == step)
    assert outcomes == {False, True}


def test_release_rejects_second_write_to_table_and_concurrent_writer(spark, warehouse):
    publish_build(warehouse, 1)
    with pytest.raises(
        ValueError, match="one write per table"
    ), warehouse.release() as release:
        release.table(RELEASE_TABLES[0]).overwrite(spark.range(2, 3))
        release.table(RELEASE_TABLES[0]).append(spark.range(3, 4))
    with pytest.raises(
        RuntimeError, match="another writer"
    ), warehouse.release() as release:
        for name in RELEASE_TABLES:
            release.table(name).overwrite(spark.range(4, 5))
        warehouse.table(RELEASE_TABLES[1]).overwrite(spark.range(5, 6))
    assert read_build_ids(warehouse.read) == [1, 5]


def test_no_mart_is_published_if_one_fails(inputs_of, warehouse, monkeypatch):
    inputs = inputs_of(weather_daily=[make.weather_day("Alder", day(-1))])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(marts, "forecast_features", lambda _: 1 / 0)
        marts.build_marts(inputs, warehouse, TODAY)
    assert not any(warehouse.table(mart).exists() for mart in SNAPSHOTS)
    marts.build_marts(inputs, warehouse, TODAY)
    assert [warehouse.table(mart).version() for mart in SNAPSHOTS] == [1, 1, 1]


def test_appends_compact_only_the_affected_partition(warehouse, frame, monkeypatch):
    monkeypatch.setattr(tables, "MANY_FILES", 3)
    table = warehouse.table("aqi_daily").by_day()
    table.append(frame(AQI_DAILY, [make.aqi_day("Alder", day(-1), 0)]))
    previous_day_files = set(table.read().inputFiles())
    for aqi in range(1, 11):
        table.append(frame(AQI_DAILY, [make.aqi_day("Alder", TODAY, aqi)]))
        files = set(table.read().inputFiles())
        assert previous_day_files < files and len(files - previous_day_files) <= 4
    assert_rows_equal(table.read().select("aqi"), [(aqi,) for aqi in range(11)])
    assert table.version() == 11


def test_compaction_skips_files_above_size_threshold(warehouse, frame, monkeypatch):
    monkeypatch.setattr(tables, "MANY_FILES", 1)
    monkeypatch.setattr(tables, "SMALL_FILE_BYTES", 100)
    table = warehouse.table("aqi_daily")
    for aqi in range(4):
        table.append(frame(AQI_DAILY, [make.aqi_day("Alder", TODAY, aqi)]))
    assert len(table.read().inputFiles()) == 4


def test_compaction_keeps_latest_revision_per_key(warehouse, frame, monkeypatch):
    monkeypatch.setattr(tables, "MANY_FILES", 2)
    table = warehouse.table("fire_daily")
    for incident_count, city in enumerate("ABAAB", 1):
        table.revise(frame(FIRE_DAILY, [make.fire_day(city, TODAY, incident_count)]))
        assert len(table.read().inputFiles()) <= 3
    assert_rows_equal(
        table.read().select("city", "incident_count"), [("A", 4), ("B", 5)]
    )
