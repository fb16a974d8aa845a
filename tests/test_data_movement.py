"""Test that jobs avoid shuffling wide rows when keys suffice, and that task size stays bounded."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter

from emberwind.jobs import ingest, marts, repairs, snapshots
from emberwind.plans import aqi_daily, dashboards, observed_marts
from emberwind.queries.marts import snapshot_historical
from emberwind.schemas import DAILY_TABLES
from emberwind.session import SMALL_SPLIT_CONF, short_scans
from emberwind.sources.inputs import Inputs
from tests.builders import TODAY, aqi_day, at, day, fire_day, reading, weather_day
from tests.comparison import assert_rows_equal, to_tuples

DAYS = [day(-10 * n) for n in range(3, 27)]


@pytest.fixture
def shuffles_of(capsys, configure):
    """Disable auto-broadcast and return a function listing each shuffle's columns in a plan."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def get_shuffle_columns(df):
        df.explain("formatted")
        exchanges = re.findall(
            r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
        )
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchanges]

    return get_shuffle_columns


@pytest.fixture
def shuffled(shuffles_of, monkeypatch):
    """Record the columns of each shuffle in every Parquet write."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        shuffles.extend(shuffles_of(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return shuffles


def test_initial_snapshot_shuffles_only_keys(warehouse, frame, shuffled):
    valid_rows = [("A", date, 1.0) for date in DAYS]
    invalid_rows = [
        ("B", DAYS[0], 2.0),
        ("B", DAYS[0], 3.0),
        (None, DAYS[0], 4.0),
        ("C", None, 5.0),
    ]
    source_df = frame(
        "city string, date date, payload double", valid_rows + invalid_rows
    )
    source_df = warehouse.store("historical_analytics", source_df)
    shuffled.clear()
    snapshots.take_snapshot(
        warehouse, snapshots.SNAPSHOTS["historical_analytics"], source_df, at(4)
    )
    assert shuffled and not any("payload" in columns for columns in shuffled)
    assert_rows_equal(
        warehouse.read("snapshot_historical").select(*source_df.columns), valid_rows
    )


def test_repair_compares_only_days_with_duplicate_or_invalid_rows(
    warehouse, inputs_of, monkeypatch
):
    rows = [aqi_day(city, DAYS[0], aqi) for city, aqi in zip("ABBC", (1, 2, 3, None))]
    warehouse.store("aqi_daily", inputs_of(aqi_daily=rows).read("aqi_daily"))
    compared_cities = set()
    original_deduplicate = repairs.aqi_daily.one_row_per_day

    def deduplicate_spy(df):
        compared_cities.update(row.city for row in df.collect())
        return original_deduplicate(df)

    monkeypatch.setattr(repairs.aqi_daily, "one_row_per_day", deduplicate_spy)
    repairs.repair_aqi(warehouse, TODAY)
    assert compared_cities == {"B", "C"}
    assert_rows_equal(
        warehouse.read("aqi_daily").select("city", "aqi"), [("A", 1), ("B", 3)]
    )
    assert_rows_equal(
        warehouse.read("rejected_aqi_rows").select("city", "aqi"),
        [("B", 2), ("C", None)],
    )


def test_overlapping_short_scans_restore_session_config(spark, configure):
    conf_key = "spark.sql.files.maxPartitionBytes"
    configure(conf_key, "77m")
    with ExitStack() as stack:
        with short_scans(spark):
            stack.enter_context(short_scans(spark))
        assert spark.conf.get(conf_key) == SMALL_SPLIT_CONF[conf_key]
    assert spark.conf.get(conf_key) == "77m"


def test_deduplication_does_not_shuffle_unique_city_days(
    warehouse, inputs_of, shuffles_of
):
    aqi_rows = [
        aqi_day("A", DAYS[0], 10, site_name="Park"),
        aqi_day("A", DAYS[0], 30, site_name="Mill"),
    ]
    inputs = inputs_of(
        weather_daily=[weather_day("A", date) for date in DAYS[:2]], aqi_daily=aqi_rows
    )
    marts.build_history_mart(inputs, warehouse)
    deduplicated_df = observed_marts.deduplicate_city_days(
        warehouse.read("historical_analytics")
    )
    assert not shuffles_of(deduplicated_df)
    assert_rows_equal(
        deduplicated_df.select("date", "avg_aqi"), [(DAYS[0], 30), (DAYS[1], None)]
    )


def test_historical_snapshot_does_not_shuffle_wide_rows(spark, inputs_of, shuffled):
    inputs = inputs_of(weather_daily=[weather_day("A", date) for date in DAYS])
    snapshot_df = snapshot_historical(spark, inputs.folder, [TODAY])
    assert not any("daily_impact_tier" in columns for columns in shuffled)
    assert_rows_equal(snapshot_df.select("date"), [(date,) for date in DAYS])


@pytest.fixture
def after_new_fires(warehouse, inputs_of):
    """Return a two-city warehouse with a new fire in city B that is not yet in the history mart."""
    city_days = [(city, date) for city in "AB" for date in DAYS[:2]]
    inputs = inputs_of(
        weather_daily=[weather_day(*key) for key in city_days],
        aqi_daily=[aqi_day(*key, 10) for key in city_days],
        fire_daily=[fire_day("A", DAYS[0], 1), fire_day("B", DAYS[1], 2)],
    )
    ingest.import_legacy_tables(inputs, warehouse, *DAILY_TABLES)
    marts.build_history_mart(warehouse, warehouse)
    new_fires_df = inputs_of(fire_daily=[fire_day("B", DAYS[0], 3)]).read("fire_daily")
    warehouse.store(
        "changed_fire_daily", ingest.get_earliest_date_per_city(new_fires_df)
    )
    warehouse.table("fire_daily").append(new_fires_df)
    return warehouse


def test_incremental_update_joins_only_changed_cities(after_new_fires, monkeypatch):
    joined_cities = set()
    original_features = observed_marts.daily_features

    def features_spy(daily):
        joined_cities.update(
            row.city for df in daily.by_name().values() for row in df.collect()
        )
        return original_features(daily)

    monkeypatch.setattr(observed_marts, "daily_features", features_spy)
    marts.update_history_mart(after_new_fires, fire_daily=1)
    assert joined_cities == {"B"}


@pytest.mark.parametrize("dealt_by, is_shuffled", [("date", False), ("city", True)])
def test_legacy_import_shuffles_only_when_not_clustered_by_month(
    spark, warehouse, inputs_of, tmp_path, shuffled, configure, dealt_by, is_shuffled
):
    configure("spark.sql.files.minPartitionNum", "8")
    source = inputs_of(
        aqi_daily=[aqi_day(city, date, 1) for city in "ABCDEFGH" for date in DAYS]
    )
    source = source.read("aqi_daily")
    inputs = Inputs(spark, str(tmp_path / "dealt"))
    source.repartitionByRange(8, dealt_by).write.parquet(inputs.path("aqi_daily"))
    shuffled.clear()
    ingest.import_legacy_tables(inputs, warehouse, "aqi_daily")
    assert bool(shuffled) == is_shuffled
    assert_rows_equal(warehouse.read("aqi_daily"), to_tuples(source))


def test_daily_features_shuffle_each_table_once(inputs_of, shuffles_of):
    assert len(shuffles_of(marts.daily_features(inputs_of()))) == len(DAILY_TABLES)


@pytest.mark.parametrize("days, shuffles", [(40, 2), (1, 3)])
def test_city_join_parallelism_scales_with_monitor_line_count(
    spark, inputs_of, frame, configure, capsys, shuffles_of, days, shuffles
):
    configure("spark.emberwind.rowsPerTask", "1")
    inputs = inputs_of(
        monitor_lines=[reading(n, day(-(n % days)), 99 - n) for n in range(40)]
    )
    cities_df = frame(
        "city string, latitude double, longitude double", [("A", 34.0, -118.0)]
    )
    peak_aqi_df = aqi_daily.build_from_monitor_lines(
        inputs.read("monitor_lines"), cities_df
    )
    peak_aqi_df.explain()
    n_partitions = max(40, spark.sparkContext.defaultParallelism)
    assert f", {n_partitions}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert len(shuffles_of(peak_aqi_df)) == shuffles
    assert_rows_equal(
        peak_aqi_df.select("date", "aqi"), [(day(-n), 99 - n) for n in range(days)]
    )


def test_history_mart_build_does_not_shuffle_derived_columns(
    warehouse, inputs_of, shuffled
):
    weather_rows = [weather_day("A", date) for date in DAYS[:3]]
    aqi_rows = [aqi_day("A", DAYS[0], 10), aqi_day("A", DAYS[1], None)]
    inputs = inputs_of(weather_daily=weather_rows, aqi_daily=aqi_rows)
    marts.build_history_mart(inputs, warehouse)
    derived_cols = ["season", "weather_type", "comfort_score", "aqi_label"]
    assert shuffled and all(columns.isdisjoint(derived_cols) for columns in shuffled)
    expected = to_tuples(marts.daily_features(inputs).select("date", *derived_cols))
    assert_rows_equal(
        warehouse.read("historical_analytics").select("date", *derived_cols), expected
    )


def test_dashboard_does_not_shuffle_measures_per_category(
    warehouse, inputs_of, shuffles_of
):
    inputs = inputs_of(weather_daily=[weather_day(city, DAYS[0]) for city in "AB"])
    marts.build_history_mart(inputs, warehouse)
    metrics_df = dashboards.historical(warehouse.read("historical_analytics"))
    column_counts = {
        len(columns) for columns in shuffles_of(metrics_df) if "category" in columns
    }
    assert column_counts == {len(["city", "period", "panel", "category", "days"])}
    overall_df = metrics_df.filter(
        "city IS NULL AND period = 'all' AND panel = 'aqi_label'"
    )
    assert_rows_equal(
        overall_df.select("category", "metric", "value"), [(None, "days", 2)]
    )


def test_incremental_update_aggregates_unchanged_rows_without_shuffling_them(
    after_new_fires, shuffled
):
    shuffled.clear()
    marts.update_history_mart(after_new_fires, fire_daily=1)
    assert shuffled and not any("redo_from" in columns for columns in shuffled)
    mart_df = after_new_fires.read("historical_analytics").filter("city = 'B'")
    assert_rows_equal(
        mart_df.select("date", "cumulative_incidents"), [(DAYS[1], 2), (DAYS[0], 5)]
    )
