"""Tests for forecast reports using small synthetic datasets and hand-calculated expected results."""

from datetime import date

from emberwind.queries import forecasts, models
from tests.builders import (
    TODAY,
    aqi_day,
    aqi_outlook_row,
    day,
    fire_day,
    fire_outlook_row,
    weather_day,
)
from tests.comparison import assert_rows_equal

# Past Octobers had 2 and then 6 fires, so with blend weight w, a day with no history
# is forecast as 6w + 4(1 - w).
OCTOBER_FIRE_DAYS = [
    fire_day("Alder", date(2022, 10, 1), 2),
    fire_day("Alder", date(2023, 10, 1), 6),
]


def test_backtest_scores_only_days_with_actuals(ask):
    actuals = [
        fire_day("Alder", date(2024, 10, n), count)
        for n, count in ((20, 9), (21, None))
    ]
    rows = [*OCTOBER_FIRE_DAYS, *actuals, fire_day("New", date(2024, 10, 20), 1)]
    scores_df = ask(forecasts.fire_forecast_backtest, fire_daily=rows)
    rmse = ((3.9**2 + 5.1**2) / 2) ** 0.5
    assert_rows_equal(
        scores_df.filter("measure = 'incident_count'"),
        [("Alder", "incident_count", 2, 5.1, 4.5, 4.5, rmse, 4.5)],
    )


def test_blend_tuning_selects_smallest_weight_with_minimum_error(ask):
    actual_row = fire_day("Alder", date(2024, 10, 20), 5)
    assert_rows_equal(
        ask(
            forecasts.tune_fire_blend_weight,
            fire_daily=[*OCTOBER_FIRE_DAYS, actual_row],
        ),
        [(w, 1, abs(w - 50) / 50, abs(w - 50) / 50, w == 50) for w in range(0, 101, 5)],
    )
    tied_df = ask(
        forecasts.tune_fire_blend_weight, fire_daily=[OCTOBER_FIRE_DAYS[1], actual_row]
    )
    assert_rows_equal(tied_df.filter("is_best"), [(0, 1, 1, 1, True)])


def test_impact_weights_require_thirty_days_and_two_independent_features(ask):
    features_by_city = {
        "Exact": [(n % 2, 10 * (n % 3)) for n in range(30)],
        "Short": [(n % 2, 10 * (n % 3)) for n in range(29)],
        "Constant": [(1, n) for n in range(30)],
        "Collinear": [(n, 5 * n) for n in range(30)],
    }
    fire_rows, aqi_rows = [], []
    for city, features in features_by_city.items():
        for n, (count, acres) in enumerate(features):
            # Each (count, acres) combination appears five times, with residuals from -2 to 2.
            aqi = 40 + 3 * count + 0.5 * acres + n // 6 - 2
            fire_rows.append(fire_day(city, day(-n), count or None, acres or None))
            aqi_rows += [aqi_day(city, day(-n), aqi), aqi_day(city, day(-n), 1)]
    assert_rows_equal(
        ask(models.fit_fire_impact_weights, fire_daily=fire_rows, aqi_daily=aqi_rows),
        [("Exact", 30, 40, 3, 0.5, 2**0.5)]
        + [
            (city, len(features_by_city[city]), None, None, None, None)
            for city in list(features_by_city)[1:]
        ],
    )


def test_outlook_accuracy_is_grouped_by_lead_week(ask):
    issue_date = day(-20)
    aqi_pairs = {
        0: (10, 10),
        1: (50, 0),
        6: (100, 101),
        7: (101, 100),
        8: (300, 101),
        9: (10, -1),
    }
    accuracy_df = ask(
        forecasts.aqi_outlook_accuracy,
        aqi_outlook=[
            aqi_outlook_row("Alder", day(n - 20), issue_date, pair[0])
            for n, pair in aqi_pairs.items()
        ],
        aqi_daily=[
            aqi_day("Alder", day(n - 20), pair[1]) for n, pair in aqi_pairs.items()
        ]
        * 2,
    )
    assert_rows_equal(
        accuracy_df.drop("city", "forecast_generated_at"),
        [(1, 3, 251 / 3, 67, 52 / 3, 1, 1, 1), (2, 1, 300, 101, 199, 1, 0, 0)],
    )


def test_revisions_compare_consecutive_forecast_versions(ask):
    outlook_rows = [
        fire_outlook_row("Alder", day(5), day(-9), None, None),
        fire_outlook_row("Alder", day(5), day(-5), 99, is_forecast=False),
        fire_outlook_row("Alder", day(5), day(-2), 45, 51),
        fire_outlook_row("Alder", day(5), day(-1), 45, 50),
        fire_outlook_row("Alder", day(5), None, 7),
    ]
    assert_rows_equal(
        ask(forecasts.fire_outlook_revisions, fire_outlook=outlook_rows).drop(
            "city", "date"
        ),
        [(day(-2), day(-9), 45, 51, 100, 0), (day(-1), day(-2), 0, -1, 90, 100)],
    )


def test_early_warnings_use_latest_forecast_for_future_dates(ask):
    warnings_df = ask(
        forecasts.city_early_warnings,
        fire_outlook=[
            fire_outlook_row("Both", TODAY, day(-1), 9),
            fire_outlook_row("Both", day(2), day(-1), 5),
            fire_outlook_row("Both", day(3), day(-1), None, 100),
            fire_outlook_row("Withdrawn", day(1), day(-1), 9),
            fire_outlook_row("Withdrawn", day(1), None, 4.99, 99.9),
        ],
        aqi_outlook=[
            aqi_outlook_row("Both", day(1), day(-1), 100),
            aqi_outlook_row("Both", day(3), day(-1), 120),
            aqi_outlook_row("Both", day(3), day(-2), 130, parameter="CO"),
            aqi_outlook_row("Air", day(9), day(-1), 100.5),
            aqi_outlook_row("Air", day(8), day(-1), 400, is_forecast=None),
        ],
    )
    assert_rows_equal(
        warnings_df,
        [("Both", day(2), day(3), 2, 1, 1, 130), ("Air", None, day(9), 0, 1, 0, 100.5)],
    )


def test_recent_wind_raises_pollutant_forecasts_with_one_week_half_life(ask):
    # Only wind varies, so the factor is 0.2 plus half the scaled wind speed: baseline 0.45, recent 0.7.
    wind_speeds = {-14: 0, -13: 40, 1: 99}
    outlook_df = ask(
        forecasts.pollutant_outlook,
        weather_daily=[
            weather_day("Alder", day(n), wind_speed_10m_max=wind_speeds[n])
            for n in wind_speeds
        ],
        aqi_daily=[
            aqi_day("Alder", day(-2), 20, parameter=" CO"),
            aqi_day("Alder", day(-1), 40, parameter="CO"),
            aqi_day("Alder", day(-1), 490, parameter="PM10"),
            aqi_day("Birch", day(-1), 5, parameter="CO"),
        ],
        fire_outlook=[
            fire_outlook_row("Alder", day(n), day(-1), 5, None) for n in (0, 7, 14)
        ]
        + [fire_outlook_row("Birch", day(7), day(-1), None, 50)],
    )
    assert_rows_equal(
        outlook_df.select("city", "parameter", "weather_factor", "aqi"),
        [
            ("Alder", "CO", 0.575, 45.75),
            ("Alder", "CO", 0.5125, 45.125),
            ("Alder", "PM10", 0.575, 500),
            ("Alder", "PM10", 0.5125, 500),
            ("Birch", "CO", 0, 6),
        ],
    )
