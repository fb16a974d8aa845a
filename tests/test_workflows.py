"""Tests for the scheduled CLI workflows, including failure and restart scenarios."""

from itertools import groupby

import pytest
from emberwind.jobs import marts
from emberwind.jobs.snapshots import SNAPSHOTS
from emberwind.schemas import CITY_DAY_KEY
from emberwind.sources.inputs import Inputs
from tests import builders as make
from tests.builders import TODAY, at, day
from tests.comparison import assert_rows_equal, to_tuples


def raise_cluster_failure(*args):
    raise RuntimeError("cluster lost")


def build_cli_args(command, inputs, warehouse):
    return [
        command,
        "--data",
        inputs.folder,
        "--warehouse",
        warehouse.root,
        "--run-date",
        str(TODAY),
    ]


def test_history_mart_is_sorted_by_city_and_date_within_each_month(
    spark, sample_dir, warehouse, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    marts.build_history_mart(Inputs(spark, sample_dir), warehouse)
    stored_df = spark.read.parquet(
        *warehouse.read("historical_analytics").inputFiles()
    ).selectExpr(
        "_metadata.file_path",
        "_metadata.row_index",
        "year * 100 + month",
        *CITY_DAY_KEY
    )
    sort_keys = [row[2:] for row in sorted(to_tuples(stored_df))]
    assert sort_keys == sorted(sort_keys)
    assert (
        len(stored_df.inputFiles())
        <= len(list(groupby(key[0] for key in sort_keys))) + 3
    )


def test_failed_quality_check_keeps_marts_and_skips_snapshots(inputs_of, warehouse):
    multi_site_rows = [
        make.aqi_day("Alder", TODAY, 5, site_name=site) for site in ("North", None)
    ]
    inputs = inputs_of(
        weather_daily=[make.weather_day("Alder", TODAY)], aqi_daily=multi_site_rows
    )
    checks_df = marts.build_check_and_snapshot_marts(inputs, warehouse, TODAY)
    assert_rows_equal(
        checks_df.filter("NOT passed").select("model", "snapshots_taken"),
        [
            ("daily_features", False),
            ("historical_analytics", False),
            ("realtime_analytics", False),
        ],
    )
    assert warehouse.read("historical_analytics").count() == 2
    assert not any(
        warehouse.table(snapshot.table).exists() for snapshot in SNAPSHOTS.values()
    )
