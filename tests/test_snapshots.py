"""Tests for each state transition in SCD Type 2 snapshots."""

import pytest

from emberwind.jobs.snapshots import (
    REVISIONS_SNAPSHOT,
    SNAPSHOTS,
    SnapshotConfig,
    take_snapshot,
)
from emberwind.operators.history import TimestampVersioning
from emberwind.schemas import CITY_DAY_KEY
from tests.builders import TODAY, at
from tests.comparison import assert_rows_equal

SNAPSHOT_BY_DATE = SNAPSHOTS["historical_analytics"]
SNAPSHOT_BY_LOAD_TIME = SnapshotConfig(
    SNAPSHOT_BY_DATE.table, TimestampVersioning(CITY_DAY_KEY, "loaded_at")
)


@pytest.fixture
def run(warehouse, frame):
    """Provide a function that snapshots (city, value) pairs at a given hour and returns all versions."""

    def run_snapshot(config, hour, *city_values):
        rows = [(city, TODAY, value, at(hour - 1)) for city, value in city_values]
        source_df = frame(
            "city string, date date, v double, loaded_at timestamp_ntz", rows
        )
        take_snapshot(warehouse, config, source_df, at(hour))
        return warehouse.read(config.table).select(
            "city", "v", "valid_from", "valid_to"
        )

    return run_snapshot


def test_snapshot_tracks_new_retained_deleted_and_reinserted_keys(run, warehouse):
    run(SNAPSHOT_BY_DATE, 10, ("stays", 1), ("leaves", 1))
    run(SNAPSHOT_BY_DATE, 20, ("stays", 2))
    expected = [
        ("stays", 1, at(0), None),
        ("leaves", 1, at(0), at(20)),
        ("leaves", 3, at(30), None),
    ]
    assert_rows_equal(run(SNAPSHOT_BY_DATE, 30, ("stays", 3), ("leaves", 3)), expected)
    assert (
        warehouse.read(SNAPSHOT_BY_DATE.table).select("scd_id").distinct().count() == 3
    )
    assert_rows_equal(run(SNAPSHOT_BY_DATE, 20, ("stays", 2)), expected)


def test_later_load_time_creates_new_version(run):
    run(SNAPSHOT_BY_LOAD_TIME, 10, ("a", 1))
    assert_rows_equal(
        run(SNAPSHOT_BY_LOAD_TIME, 20, ("a", 2)),
        [("a", 1, at(9), at(19)), ("a", 2, at(19), None)],
    )


def test_only_changed_values_create_new_versions(run):
    run(
        REVISIONS_SNAPSHOT,
        10,
        ("near", 1),
        ("far", 1),
        ("null", None),
        ("filled", None),
        ("gone", 1),
    )
    assert_rows_equal(
        run(
            REVISIONS_SNAPSHOT,
            20,
            ("near", 1 + 1e-7),
            ("far", 1.00001),
            ("null", None),
            ("filled", 0),
        ),
        [
            ("near", 1, at(9), None),
            ("far", 1, at(9), at(19)),
            ("far", 1.00001, at(19), None),
            ("null", None, at(9), None),
            ("filled", None, at(9), at(19)),
            ("filled", 0, at(19), None),
            ("gone", 1, at(9), at(20)),
        ],
    )


def test_duplicate_keys_are_quarantined(run, warehouse):
    versions_df = run(SNAPSHOT_BY_DATE, 10, ("once", 1), ("twice", 1), ("twice", 2))
    assert_rows_equal(versions_df, [("once", 1, at(0), None)])
    assert_rows_equal(
        warehouse.read("snapshot_historical_set_aside"), [("twice", TODAY, 2)]
    )


def test_unchanged_source_does_not_rewrite_files(run):
    assert (
        run(SNAPSHOT_BY_DATE, 10, ("a", 1)).inputFiles()
        == run(SNAPSHOT_BY_DATE, 20, ("a", 1)).inputFiles()
    )
