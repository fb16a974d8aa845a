"""Tests for ingesting raw source data into the daily tables."""

from datetime import date

import pytest

from emberwind.jobs import ingest, repairs
from emberwind.periods import DateRange
from emberwind.schemas import FIRE_MEASURES
from emberwind.sources import monitors
from emberwind.sources.inputs import Inputs
from tests import builders as make
from tests.builders import TODAY, at, day
from tests.comparison import assert_rows_equal

CITY = [("Alder", "34", "-118")]


def test_monitor_reading_date_comes_from_folder_name(spark, tmp_path):
    folder = tmp_path / "daily" / "2025" / "20250914"
    folder.mkdir(parents=True)
    valid_line = make.reading(1, day(-99), 40, aqsid="007", site="N/A")["line"]
    # Synthetic malformed records: a blank line, HTML and a line with an extra field.
    (folder / "daily_data_v2.dat").write_text(
        "\n".join([valid_line, "", "<html>", valid_line + "|x"])
    )
    (tmp_path / "daily" / "notes.txt").write_text(valid_line)
    (folder / "other.bak").write_text(valid_line)
    readings_df = monitors.valid_readings(
        monitors.read_monitor_files(spark, str(tmp_path))
    )
    assert_rows_equal(
        readings_df.select("date", "aqsid", "site_name", "aqi"),
        [(day(-1), "007", None, 40)],
    )


def test_falls_back_to_raw_monitor_files_and_reads_only_requested_dates(
    inputs_of, warehouse, tmp_path
):
    raw_inputs = Inputs(warehouse.spark, str(tmp_path / "raw"))
    inputs_of(locations=CITY).read("locations").write.parquet(
        raw_inputs.path("locations")
    )
    for reading in (make.reading(1, day(-n), n) for n in (1, 40, 1826)):
        file = tmp_path / "raw" / reading["file_path"]
        file.parent.mkdir(parents=True)
        file.write_text(reading["line"])
        file.with_name("other.bak").write_text(make.reading(2, TODAY, 400)["line"])
    ingest.backfill_aqi(raw_inputs, warehouse, TODAY)
    assert_rows_equal(
        warehouse.read("aqi_daily").select("date", "aqi"),
        [(day(-1), 1), (day(-40), 40)],
    )
    assert len(raw_inputs.monitor_lines([DateRange.month_of(TODAY)]).inputFiles()) == 1
    assert raw_inputs.monitor_lines([DateRange.month_of(date(1999, 1, 1))]).isEmpty()


def test_missing_names_are_filled_from_lower_aqi_readings_at_same_location(
    inputs_of, warehouse
):
    lines = [
        make.reading(1, day(-1), 90, aqsid="", site="", pollutant=""),
        make.reading(2, day(-1), 80, aqsid="", site="", pollutant="CO"),
        make.reading(3, day(-1), 70, aqsid="", site="Elsewhere", lat=34.1),
        make.reading(4, day(-1), 60, aqsid="004", site="Here"),
    ]
    ingest.backfill_aqi(
        inputs_of(locations=CITY, monitor_lines=lines), warehouse, TODAY
    )
    expected = (day(-1), "Alder", "Elsewhere", "CO", 90, 34, -118, 0, "004")
    assert_rows_equal(warehouse.read("aqi_daily"), [expected])


def test_monitor_matches_every_city_in_range_and_missing_site_name_is_filled(
    inputs_of, warehouse
):
    inputs = inputs_of(
        locations=[
            ("West", "34", "-118.4"),
            ("East", "34", "-117.6"),
            ("Far", "36", "-118"),
        ],
        monitor_lines=[
            make.reading(1, day(-1), 90, site=""),
            make.reading(2, day(-1), 70, site="North", aqsid="002"),
            make.reading(3, day(0), 500),
        ],
    )
    for _ in range(2):
        ingest.backfill_aqi(inputs, warehouse, TODAY)
    assert_rows_equal(
        warehouse.read("aqi_daily").select("city", "site_name", "aqsid", "aqi"),
        [("West", "North", "001", 90), ("East", "North", "001", 90)],
    )


def test_fire_backfill_fills_days_without_fires_and_ignores_empty_download(
    inputs_of, warehouse
):
    fires = [
        make.history_fire(None, "4", day(-2)),
        make.history_fire(None, None, day(-1)),
    ]
    pages = [make.fire_page(1, "Alder", at(0), fires)]
    ingest.backfill_fires(inputs_of(fire_history_pages=pages * 2), warehouse, TODAY)
    ingest.backfill_fires(inputs_of(), warehouse, TODAY)
    fire_df = warehouse.read("fire_daily")
    assert fire_df.count() == 1825
    assert_rows_equal(
        fire_df.filter(fire_df.date >= day(-3)).select(*FIRE_MEASURES),
        [(0, 0, None, None), (0, 4, 4, 4), (0, 0, None, None)],
    )


def test_empty_weather_download_truncates_table(inputs_of, warehouse):
    inputs = inputs_of(weather_daily=[make.weather_day("Alder", day(-1))])
    ingest.import_legacy_tables(inputs, warehouse, "weather_daily")
    ingest.backfill_weather(inputs, warehouse, TODAY)
    assert warehouse.read("weather_daily").isEmpty()


def test_only_complete_fire_requests_replace_existing_rows(inputs_of, warehouse):
    fire = make.current_fire("Ridge", 2.0, at(1))
    inputs = inputs_of(
        fire_daily=[
            make.fire_day(city, TODAY, 9)
            for city in ("Failed", "Cut", "Quiet", "Twice")
        ],
        fire_current_pages=[
            make.fire_page(1, "Failed", at(2), [])
            | {"body": '{"error": {"code": 500}}'},
            make.fire_page(2, "Cut", at(2), [fire], more=True),
            make.fire_page(3, "Quiet", at(2), []),
            make.fire_page(5, "Twice", at(2), [fire, fire, fire]),
            make.fire_page(4, "Twice", at(3), [fire]),
        ],
    )
    ingest.import_legacy_tables(inputs, warehouse, "fire_daily")
    ingest.refresh_fires(inputs, warehouse)
    assert_rows_equal(
        warehouse.read("fire_daily").select("city", "incident_count"),
        [("Failed", 9), ("Cut", 9), ("Quiet", 0), ("Twice", 1)],
    )


def test_restarted_backfill_loads_only_unfinished_chunks(inputs_of, warehouse):
    def make_inputs(aqi):
        lines = [make.reading(1, day(-1825), aqi), make.reading(2, day(-1), aqi)]
        return inputs_of(locations=CITY, monitor_lines=lines)

    def read_daily_aqi():
        return warehouse.read("aqi_daily").select("date", "aqi")

    ingest.import_legacy_tables(
        inputs_of(aqi_daily=[make.aqi_day("Old", day(-9), 1)]), warehouse, "aqi_daily"
    )
    ingest.backfill_aqi_in_chunks(
        make_inputs(10), warehouse, TODAY, chunks_per_job=1, max_jobs=1
    )
    assert_rows_equal(read_daily_aqi(), [(day(-1825), 10)])
    for aqi in (20, 30):
        ingest.backfill_aqi_in_chunks(
            make_inputs(aqi), warehouse, TODAY, chunks_per_job=60
        )
        assert_rows_equal(read_daily_aqi(), [(day(-1825), 10), (day(-1), 20)])


def test_reload_replaces_only_requested_month_partitions(inputs_of, warehouse):
    dates = [date(2025, 5, 31), date(2025, 6, 1), date(2025, 7, 1), None]
    inputs = inputs_of(
        locations=CITY,
        aqi_daily=[make.aqi_day("Alder", dt, 1) for dt in dates],
        monitor_lines=[make.reading(n, dt, 50) for n, dt in enumerate(dates[:2])],
    )
    ingest.import_legacy_tables(inputs, warehouse, "aqi_daily")
    may_files = warehouse.table("aqi_daily").read({20250500}).inputFiles()
    ingest.reload_aqi_months(inputs, warehouse, [date(2025, 6, 9), date(2025, 7, 9)])
    aqi_df = warehouse.read("aqi_daily")
    assert_rows_equal(
        aqi_df.select("date", "aqi"), [(dates[0], 1), (dates[1], 50), (None, 1)]
    )
    assert set(may_files) <= set(aqi_df.inputFiles())


def test_deduplication_rerun_preserves_valid_and_quarantined_rows(inputs_of, warehouse):
    rows = [make.aqi_day("Alder", TODAY, 5), make.aqi_day("Alder", TODAY, 5, aqsid="1")]
    ingest.import_legacy_tables(
        inputs_of(aqi_daily=[*rows, make.aqi_day(None, TODAY, 7)]),
        warehouse,
        "aqi_daily",
    )
    for merged_count in (2, 1):
        assert_rows_equal(
            repairs.deduplicate_aqi(warehouse).select("merged_rows"), [(merged_count,)]
        )
        assert_rows_equal(warehouse.read("aqi_daily").select("aqsid"), [("1",)])
        assert_rows_equal(warehouse.read("rejected_aqi_rows").select("aqi"), [(7,)])
