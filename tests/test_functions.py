"""Test column expressions against hand-computed values."""

import math
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from emberwind import periods
from emberwind.functions import air, dates, fire, geo, numbers, text, weather
from tests.comparison import assert_rows_equal


@pytest.fixture
def check(frame):
    """Return a helper that checks a column function against `(*args, expected)` cases."""

    def assert_cases(function, types, cases):
        schema = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(["int", *types.split()])
        )
        df = frame(
            schema, [(case_id, *case[:-1]) for case_id, case in enumerate(cases)]
        )
        result_df = df.select(
            "c0", function(*map(F.col, df.columns[1:])).alias("result")
        )
        assert_rows_equal(
            result_df, [(case_id, case[-1]) for case_id, case in enumerate(cases)]
        )

    return assert_cases


def test_to_number_parses_only_finite_decimals(check):
    valid = [(" +13.5 ", 13.5), ("-.5", -0.5), ("7.", 7.0), ("1E2", 100.0)]
    invalid = [None, "", " ", "NaN", "Infinity", "1e999"]
    invalid += ["12,5", "1d", "0x10", "1 2", "--1", "\t1", "e"]
    check(numbers.to_number, "string", valid + [(value, None) for value in invalid])


def test_nan_and_infinity_become_null(check):
    check(numbers.finite, "double", [(1.5, 1.5), (math.nan, None), (-math.inf, None)])


def test_clamp_preserves_null(check):
    cases = [(-1, 0), (5, 5), (11, 10), (None, None)]
    check(lambda value: numbers.clamp(value, 0, 10), "double", cases)


def test_rounding_matches_decimal_arithmetic(check):
    rng = Random(0)
    limits = [10**digits for digits in range(1, 12) for _ in range(40)]
    ties = [(rng.randrange(-limit, limit) + 0.5) / 1000 for limit in limits]
    values = [
        *ties,
        *(math.nextafter(tie, 0) for tie in ties if abs(tie) < 1e5),
        0.1 + 0.2,
    ]

    def round_with_decimal(value):
        denoised = Decimal(repr(value)).quantize(Decimal("1e-9"), ROUND_HALF_EVEN)
        return str(denoised.quantize(Decimal("1e-3"), ROUND_HALF_EVEN) + 0)

    check(
        lambda value: numbers.stable_round(value, 3)
        .cast("decimal(20,3)")
        .cast("string"),
        "double",
        [(value, round_with_decimal(value)) for value in values],
    )


def test_parses_only_valid_dates_in_supported_formats(check):
    valid = ["20240229", "20240229235959", "2024-02-29"]
    invalid = [
        None,
        "",
        "20230229",
        "20240229240000",
        "2024-2-29",
        "2024-02-29x",
        "2024",
        "00000101",
    ]
    cases = [(value, date(2024, 2, 29)) for value in valid] + [
        (value, None) for value in invalid
    ]
    check(dates.parse_date, "string", cases)


def test_epoch_ms_to_date_uses_utc_regardless_of_session_time_zone(check, configure):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    valid = [
        (1, date(1970, 1, 1)),
        (-1, date(1969, 12, 31)),
        (253402300799999, date.max),
    ]
    invalid = [(value, None) for value in (None, 0, 253402300800000, -(2**63))]
    check(dates.epoch_ms_to_date, "bigint", valid + invalid)


def test_time_buckets_ignore_dst_gap(check, configure):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    cases = [
        (datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 2)),
        (datetime(1969, 12, 31, 23, 59), datetime(1969, 12, 31, 23)),
    ]
    check(
        lambda timestamp: dates.time_bucket_start(timestamp, 60), "timestamp_ntz", cases
    )


def test_seasons(check):
    months = {
        2: "Winter",
        3: "Spring",
        8: "Summer",
        9: "Fall",
        11: "Fall",
        12: "Winter",
    }
    check(
        dates.season,
        "date",
        [(date(2025, month, 1), name) for month, name in months.items()],
    )


def test_text_normalization(check):
    check(text.strip_whitespace, "string", [(" PM 2.5\t", "PM 2.5"), (None, None)])
    check(
        text.or_if_empty,
        "string string",
        [("", "b", "b"), (None, "", ""), (" ", "b", " ")],
    )
    check(text.whole_number_text, "double", [(3.0, "3"), (None, None)])


def test_haversine_distance_across_antimeridian_and_to_antipode(check):
    km_per_degree = 6371 * math.pi / 180
    cases = [(0, 179.5, 0, -179.5, km_per_degree), (89.5, 0, 89.5, 180, km_per_degree)]
    cases.append((0, 0, 0, 180, 180 * km_per_degree))
    check(geo.haversine_km, "double " * 4, cases)


def test_comfort_score(check):
    cases = [
        (30, 20, 1, 65),
        (10, 0, 0, 85),
        (20, 0, 0, 100),
        (-40, 0, 0, 0),
        (30, None, 1, None),
    ]
    check(weather.comfort_score, "double " * 3, cases)


def test_weather_type(check):
    cases = [
        (10, 9, "Heavy Rain"),
        (0.1, 9, "Rain"),
        (0, 7, "Sunny"),
        (0, None, "Clear Skies"),
    ]
    check(weather.weather_type, "double double", cases)


def test_null_aqi_maps_to_worst_category(check):
    labels = [
        (50, "Good"),
        (50.5, "Moderate"),
        (300, "Very Unhealthy"),
        (None, "Hazardous"),
    ]
    check(air.aqi_label, "double", labels)
    ranges = [(50, "Good"), (100, "Bad"), (101, "Terrible"), (None, "Terrible")]
    check(air.aqi_range, "double", ranges)


def test_risk_scores_differ_only_for_null_incident_count(check):
    common_cases = [
        (1, 50, 20, 2),
        (1, 51, 21, 32),
        (60, 0, 0, 100),
        (3, None, None, 6),
    ]
    check(
        fire.risk_score, "bigint double double", [*common_cases, (None, 51, 21, None)]
    )
    check(fire.forecast_risk_score, "double " * 3, [*common_cases, (None, 51, 21, 30)])


def test_impact_scores_and_tiers(check):
    check(
        fire.impact_score,
        "bigint double",
        [(1, 9000, 52), (40, 400, 100), (None, None, 0)],
    )
    observed = [(5, 0, "High"), (None, 50, "Medium"), (None, None, "Lower")]
    check(fire.daily_impact_tier, "bigint double", observed)
    forecast = [(0, 0, 75, "High"), (0, 0, 50, "Medium"), (1.9, None, 49, "Low")]
    check(fire.forecast_impact_tier, "double " * 3, forecast)
    areas = [(0, 5, 0, 0, "High"), (0, 4, 3, 0, "Medium"), (1, 4, 2, 49, "Lower")]
    levels = [(*case, f"{name} Impact Area") for *case, name in areas]
    check(fire.area_impact_level, "int " * 4, levels)


def test_date_ranges():
    window = periods.backfill_window(date(2025, 9, 15))
    assert (window.first, window.last) == (date(2020, 9, 16), date(2025, 9, 14))
    assert [len(chunk) for chunk in window.chunks(30)] == [30] * 60 + [25]
    assert periods.years_before(date(2024, 2, 29), 1) == date(2023, 2, 28)
    assert periods.quarter_to_date(date(2025, 9, 15)).first == date(2025, 7, 1)
