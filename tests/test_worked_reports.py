"""Tests for trend and health reports using synthetic rows and hand-calculated expected results."""

from datetime import date

from emberwind.queries import health, loads, trends
from tests import builders as make
from tests.builders import TODAY, aqi_day, at, day, fire_day, weather_day
from tests.comparison import assert_rows_equal


def test_season_summary_uses_one_complete_station_record_per_day(ask):
    january = date(2024, 1, 5)
    december = date(2024, 12, 5)
    summary_df = ask(
        trends.city_season_summary,
        weather_daily=[
            weather_day("Alder", january, temp_mean=99),
            weather_day("Alder", january, latitude=35, temp_mean=10, temp_max=35),
            weather_day("Alder", january, latitude=36, temp_mean=None),
            weather_day(
                "Alder", december, precipitation_sum=0.1, wind_speed_10m_max=40
            ),
            weather_day("Alder", date(2024, 3, 1)),
        ],
        aqi_daily=[
            aqi_day("Alder", january, 100),
            aqi_day("Alder", date(2024, 3, 1), -1),
        ]
        + [aqi_day("Alder", december, aqi) for aqi in (102, 5)],
        fire_daily=[
            fire_day("Alder", january, 2, None),
            fire_day("Alder", date(2024, 1, 6), 50),
        ],
    )
    assert_rows_equal(
        summary_df.drop("city", "year"),
        [
            ("Winter", 2, 1, 1, 1, 1, 15, 101, 102, 2, 0),
            ("Spring", 1, 0, 0, 0, 0, 20, None, None, 0, 0),
        ],
    )


def test_aqi_category_upper_bounds_are_inclusive(ask):
    aqi_values = [0, 50, 50.5, 100, 150, 200, 300, 301, 301, -1, None]
    rows = [aqi_day("Alder", day(-n), aqi) for n, aqi in enumerate(aqi_values)]
    assert_rows_equal(
        ask(
            trends.aqi_category_days, aqi_daily=[*rows, *rows, aqi_day(None, TODAY, 9)]
        ),
        [("Alder", 2025, 9, 2, 2, 1, 1, 1, 2, 301, day(-8))],
    )


def test_rolling_windows_use_calendar_days(ask):
    aqi_by_days_ago = {30: 90, 7: 30, 6: 10, 3: -1}
    rolling_df = ask(
        trends.city_rolling_trends,
        aqi_daily=[
            aqi_day("Alder", day(-n), aqi) for n, aqi in aqi_by_days_ago.items()
        ],
        fire_daily=[
            fire_day("Alder", day(-29), 4, 8),
            fire_day("Alder", TODAY, None, 1),
        ],
    )
    assert_rows_equal(
        rolling_df.drop("city"),
        [
            (day(-30), 90, 90, 90, 0, 0, 0, 0),
            (day(-29), None, 90, 90, 4, 4, 8, 8),
            (day(-7), 30, 30, 60, 0, 4, 0, 8),
            (day(-6), 10, 20, 130 / 3, 0, 4, 0, 8),
            (TODAY, None, 10, 20, 0, 4, 1, 9),
        ],
    )


def test_correlation_is_null_for_constant_series(ask):
    fire_rows = [fire_day("Alder", day(-20 * n), n, 5) for n in (1, 2, 3)]
    aqi_rows = [aqi_day("Alder", day(7 - 20 * n), 90 - 10 * n) for n in (1, 2, 3)]
    aqi_rows += [aqi_day("Alder", day(-20), 1), aqi_day("Alder", day(-12), 1)]
    assert_rows_equal(
        ask(trends.fire_aqi_lag_correlation, fire_daily=fire_rows, aqi_daily=aqi_rows),
        [("Alder", 7, 3, -1, None), ("Alder", 0, 1, None, None)],
    )


def test_hot_day_is_flagged_by_any_station_and_counted_once(ask):
    rates_df = ask(
        trends.fire_rate_by_weather,
        weather_daily=[weather_day("Alder", TODAY, latitude=35, temp_max=35)]
        + [weather_day("Alder", day(-n)) for n in range(3)],
        fire_daily=[
            fire_day("Alder", day(-n), count, acres)
            for n, (count, acres) in enumerate([(4, 10), (0, None), (None, 7), (9, 9)])
        ],
    )
    expected = {
        "yes": (1, 1, 1, 4, 10),
        "no": (1, 0, 0, 0, 0),
        "all": (2, 1, 0.5, 2, 5),
    }
    wind_rain_keys = [(wind, rain) for wind in ("no", "all") for rain in ("no", "all")]
    assert_rows_equal(
        rates_df,
        [(heat, *key, *expected[heat]) for heat in expected for key in wind_rain_keys],
    )


def test_backfill_chunk_is_complete_only_when_all_days_are_present(ask):
    def make_archive_response(response_id, end_offset, n_days):
        dates = [day(end_offset - n) for n in range(n_days)]
        return make.weather_poll(
            response_id, "Alder", at(24 * end_offset), dates, "archive"
        )

    responses = [
        make_archive_response(1, -1, 365) | {"status": 500},
        make_archive_response(2, -1, 365),
        make_archive_response(3, -366, 364),
    ]
    plan_df = ask(
        health.weather_backfill_plan,
        locations=[("Alder", " +34 ", "-118"), ("Typo", "91", "0")],
        weather_responses=responses * 2,
    )
    expected_outcomes = [(2, True), (1, False), (0, False), (0, False), (0, False)]
    assert_rows_equal(
        plan_df,
        [
            ("Alder", n, day(-365 * n - 365), day(-365 * n - 1), 34, -118, *outcome)
            for n, outcome in enumerate(expected_outcomes)
        ],
    )


def test_gap_repair_inserts_one_row_per_missing_day_and_preserves_existing_rows(ask):
    dates = [day(-2), day(-1), TODAY]
    responses = [
        make.weather_poll(
            n, "Alder", at(hour), dates, "archive", 30 + n, temp_max=[n + 0.123] * 3
        )
        for n, hour in ((1, 5), (2, 5), (3, 4))
    ]
    existing_rows = [weather_day("Alder", day(-2))]
    repaired_df = ask(
        loads.weather_gap_repair,
        weather_daily=existing_rows,
        weather_responses=responses,
    )
    assert_rows_equal(
        repaired_df.select("date", "latitude", "temp_max"),
        [(day(-2), 34, None), (day(-1), 32, 2.123)],
    )
