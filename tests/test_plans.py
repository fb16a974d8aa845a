"""Tests that physical plans keep the optimizations needed for large inputs."""

import re

import pytest

from emberwind.jobs import ingest, marts
from emberwind.operators.joins import (
    BROADCAST_LIMIT_CONF_KEY,
    ROWS_PER_SALT_CONF_KEY,
    salted_join,
)
from emberwind.periods import backfill_window
from emberwind.plans import (
    aqi_daily,
    fire_forecast,
    observed_marts,
    trends,
)
from emberwind.sources.inputs import Inputs
from tests.builders import TODAY
from tests.comparison import assert_rows_equal, to_tuples


def aqi_backfill(inputs):
    return ingest.read_daily_aqi(inputs, [backfill_window(TODAY)])


def latest_day_mart(inputs):
    return observed_marts.realtime_analytics(marts.daily_features(inputs), TODAY)


@pytest.fixture
def plan_of(spark, sample_dir, capsys, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(build_query):
        build_query(Inputs(spark, sample_dir)).explain()
        return capsys.readouterr().out

    return explain


def test_filters_are_pushed_down_to_scans(plan_of):
    assert "GreaterThanOrEqual(file_path,daily/2020/20200916/" in plan_of(aqi_backfill)
    assert plan_of(latest_day_mart).count("EqualTo(date,2025-09-15)") == 3


def test_cities_are_broadcast_only_under_the_limit(plan_of, configure):
    assert "BroadcastHashJoin" in plan_of(aqi_backfill)
    configure(BROADCAST_LIMIT_CONF_KEY, "100")
    assert "Broadcast" not in plan_of(aqi_backfill)


def test_salted_join_distributes_hot_key_and_preserves_all_rows(spark, configure):
    configure(ROWS_PER_SALT_CONF_KEY, "50")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(3000).selectExpr("id", "IF(id < 1000, 0, id) AS k")
    joined_df = salted_join(skewed_df, skewed_df.groupBy("k").count(), ["k"], "count")
    assert_rows_equal(
        joined_df, [(0, n, 1000) if n < 1000 else (n, n, 1) for n in range(3000)]
    )
    key_partitions = to_tuples(joined_df.selectExpr("k", "spark_partition_id()"))
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 1


def test_top_fires_are_limited_before_the_shuffle(plan_of):
    plan = plan_of(
        lambda inputs: trends.get_largest_fires(inputs.read("fire_history_pages"))
    )
    assert re.search("WindowGroupLimit.*Partial", plan)
