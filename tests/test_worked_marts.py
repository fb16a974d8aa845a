"""Tests for mart thresholds, ties and nulls using synthetic rows and hand-calculated expected results."""

from datetime import date

from emberwind.queries import marts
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


def test_weather_flags_at_threshold_boundaries(ask):
    metric_cols = "precipitation_sum", "uv_index_max", "temp_max", "wind_speed_10m_max"
    cases = {
        "unknown": (0, None, None, None),
        "below": (0.01, 5.99, 31.99, 29.99),
        "abnormal": (9.99, 6, 32, 30),
        "between": (10, 7.99, 34.99, 39.99),
        "extreme": (0, 8, 35, 40),
    }
    weather_rows = [
        weather_day(city, TODAY, **dict(zip(metric_cols, cases[city])))
        for city in cases
    ]
    weather_rows[-1]["uv_index_clear_sky_max"] = 7
    features_df = ask(marts.daily_features, weather_daily=weather_rows)
    derived_cols = "is_rainy_day", "is_heavy_rain_day", "weather_type", "comfort_score"
    assert_rows_equal(
        features_df.select("city", *derived_cols),
        [
            ("unknown", 0, 0, "Clear Skies", None),
            ("below", 1, 0, "Rain", 75.005),
            ("abnormal", 1, 0, "Rain", 75),
            ("between", 1, 1, "Heavy Rain", 70.005),
            ("extreme", 0, 0, "Sunny", 80),
        ],
    )
    flag_cols = ["abnormal_day_uv", "abnormal_day_temp_max", "abnormal_day_wind"]
    flag_cols += ["high_uv_day", "heat_wave_day", "high_wind_day"]
    assert_rows_equal(
        ask(marts.historical_analytics, weather_daily=weather_rows).select(
            "city", *flag_cols
        ),
        [
            ("unknown", 0, 0, 0, 0, 0, 0),
            ("below", 0, 0, 0, 0, 0, 0),
            ("abnormal", 1, 1, 1, 0, 0, 0),
            ("between", 1, 1, 1, 0, 0, 0),
            ("extreme", 1, 1, 1, 1, 1, 1),
        ],
    )


def test_running_totals_span_years_and_reach_each_impact_level(ask):
    dates = [day(-900), day(-500), day(-40), day(-1)]
    fire_rows = [
        fire_day("Many", dt, count) for dt, count in zip(dates, (49, 1, None, 50))
    ]
    fire_rows += [
        fire_day("Wide", dt, 0, acres)
        for dt, acres in zip(dates, (1999.5, 0.5, 2999, 1))
    ]
    weather_rows = [weather_day(row["city"], row["date"]) for row in fire_rows]
    mart_df = ask(
        marts.historical_analytics, weather_daily=weather_rows, fire_daily=fire_rows
    )
    impact_levels = ["Lower Impact", "Medium Impact", "Medium Impact", "High Impact"]
    incidents = (49, 50, 50, 100)
    acres = (1999.5, 2000, 4999, 5000)
    zeros = (0, 0, 0, 0)
    assert_rows_equal(
        mart_df.select(
            [name for name in mart_df.columns if name.startswith("cumulative_")]
        ),
        [*zip(incidents, zeros, impact_levels), *zip(zeros, acres, impact_levels)],
    )


def test_forecast_with_null_issue_date_is_treated_as_latest(ask):
    features_df = ask(
        marts.forecast_features,
        fire_outlook=[
            fire_outlook_row("Alder", day(1), TODAY, 9),
            fire_outlook_row(
                "Alder", day(1), None, 1, 50.5, max_acres=20, is_forecast=False
            ),
            fire_outlook_row(
                "Birch", date(2025, 12, 1), TODAY, None, None, max_acres=20.5
            ),
        ],
        aqi_outlook=[
            aqi_outlook_row("Alder", day(1), None, 50),
            aqi_outlook_row("Alder", day(1), TODAY, 200),
            aqi_outlook_row("Alder", day(1), day(-9), 100, parameter="CO"),
            aqi_outlook_row("Cedar", day(1), TODAY, 10),
        ],
    )
    assert_rows_equal(
        features_df.select("city", "season", "wildfire_risk_score", "aqi", "aqi_range"),
        [
            ("Alder", "Fall", 22, 50, "Good"),
            ("Alder", "Fall", 22, 100, "Bad"),
            ("Birch", "Winter", 10, None, "Terrible"),
        ],
    )


def test_city_summary_counts_each_day_once_per_pollutant(ask):
    fire_rows = [
        fire_outlook_row("Twice", day(1), TODAY, 5, most_common_incident="Zed"),
        fire_outlook_row("Twice", day(2), TODAY, 0, most_common_incident="ash"),
        fire_outlook_row("Risky", day(1), TODAY, 37.5),
        *(fire_outlook_row("Calm", day(n), TODAY, 1.99, 100) for n in range(1, 5)),
    ]
    aqi_rows = [
        aqi_outlook_row("Twice", day(1), TODAY, 100, parameter="CO"),
        aqi_outlook_row("Twice", day(1), day(-1), 100.5),
        aqi_outlook_row("Risky", day(1), TODAY, 150.5),
    ]
    mart_df = ask(
        marts.forecast_analytics, fire_outlook=fire_rows, aqi_outlook=aqi_rows
    )
    assert_rows_equal(
        mart_df.filter("extreme_risk_day = 1").select("city"), [("Risky",)]
    )
    assert_rows_equal(
        mart_df.select("city", *mart_df.columns[-8:]).distinct(),
        [
            ("Twice", 2, 2, 0, 1, 1, 3, "ash", "Medium Impact Area"),
            ("Risky", 1, 1, 0, 1, 0, 1, None, "High Impact Area"),
            ("Calm", 4, 0, 4, 0, 0, 4, None, "Lower Impact Area"),
        ],
    )


def test_historical_dashboard_counts_each_city_day_once(ask):
    metrics_df = ask(
        marts.historical_dashboard,
        weather_daily=[
            weather_day("Alder", date(2024, 12, 31), temp_mean=0),
            weather_day("Alder", TODAY, temp_mean=10),
            weather_day("Birch", TODAY, temp_mean=50),
        ],
        aqi_daily=[
            aqi_day("Alder", TODAY, 70, parameter=name) for name in (None, "PM10", "CO")
        ],
        fire_daily=[fire_day("Alder", TODAY, 3)],
    )

    def select_metrics(condition, *columns):
        return metrics_df.filter(condition).select(*columns, "value")

    assert_rows_equal(
        select_metrics("metric = 'temp_mean' AND city IS NULL", "period"),
        [("2024-12", 0), ("2024", 0), ("2025-09", 30), ("2025", 30), ("all", 20)],
    )
    assert_rows_equal(
        select_metrics("metric = 'incident_count' AND period = 'all'", "city"),
        [("Alder", 3), ("Birch", None), (None, 3)],
    )
    assert_rows_equal(
        select_metrics(
            "panel = 'aqi_parameter' AND period = 'all' AND city IS NULL", "category"
        ),
        [("CO", 1), (None, 2)],
    )
