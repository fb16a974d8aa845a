"""Tests for spatial matching and streaming queries using synthetic rows and hand-calculated expected results."""

import math

from emberwind.queries import matching, streams
from tests import builders as make
from tests.builders import TODAY, aqi_day, at, day, weather_day
from tests.comparison import assert_rows_equal

KM_PER_DEGREE = 6371 * math.pi / 180
ALDER = ("Alder", "34", "-118")


def point_perimeter(
    perimeter_id, lat, lon, discovery_day_offset, acres, **extra_fields
):
    bbox = {"min_lat": lat, "max_lat": lat, "min_lon": lon, "max_lon": lon}
    discovery_fields = {"discovered_ms": make.epoch_ms(at(24 * discovery_day_offset))}
    return {
        "perimeter_id": perimeter_id,
        "acres": acres,
        **discovery_fields,
        **bbox,
        **extra_fields,
    }


def test_smoke_is_attributed_to_largest_recent_upwind_fire(ask):
    aqi_by_offset = {0: 101, 1: 100, 7: 150, 9: 200}
    attribution_df = ask(
        matching.smoke_source_attribution,
        locations=[ALDER],
        aqi_daily=[aqi_day("Alder", day(n), aqi) for n, aqi in aqi_by_offset.items()],
        weather_daily=[
            weather_day("Alder", TODAY, wind_direction_10m_dominant=180),
            weather_day("Alder", TODAY, latitude=35, wind_direction_10m_dominant=350),
            weather_day("Alder", day(9), wind_direction_10m_dominant=0),
        ],
        fire_perimeters=[
            point_perimeter(1, 34.5, -118, -8, 999),
            point_perimeter(2, 34.5, -118, -7, 20, incident="North"),
            point_perimeter(3, 34, -118, 0, None),
            # Perimeters of the same fire are deduplicated to the larger one, which is downwind.
            point_perimeter(4, 34.5, -118, -1, 70, irwin_id="twice"),
            point_perimeter(5, 33.5, -118, -1, 80, irwin_id="twice"),
        ],
    )
    assert_rows_equal(
        attribution_df.drop("city"),
        [
            (TODAY, 101, 350, 3, 100, 2, 2, "North", 20),
            (day(7), 150, None, 1, 0, None, None, None, None),
            (day(9), 200, 0, 0, 0, 0, None, None, None),
        ],
    )


def test_daily_max_aqi_breaks_ties_by_earliest_fetch(ask):
    responses = [
        make.aqi_poll(1, "Alder", at(5), (TODAY, "later", 80)),
        make.aqi_poll(2, "Alder", at(1), (TODAY, "first", 80), (TODAY, "second", 80)),
        make.aqi_poll(3, "Alder", at(7), (TODAY, "mild", -1)),
        make.aqi_poll(
            4, "Alder", at(9), (TODAY, "unknown", None), ("2025-02-30", "undated", 99)
        ),
    ]
    daily_max_df = ask(streams.stream_aqi_daily_max, aqi_responses=responses)
    assert_rows_equal(daily_max_df, [("Alder", TODAY, "first", 80, at(1), at(7))])


def test_current_conditions_use_latest_valid_response_per_source(ask):
    conditions_df = ask(
        streams.stream_current_conditions,
        aqi_responses=[
            make.aqi_poll(1, "Alder", at(1), (TODAY, "old", 90)),
            make.aqi_poll(2, "Alder", at(1), (day(-9), "CO", 0)),
            make.aqi_poll(3, "Alder", at(2), (TODAY, "none", -1)),
        ],
        weather_responses=[
            make.weather_poll(1, "Birch", at(1), [day(-1), TODAY], temp_max=[5, 1.234]),
            make.weather_poll(2, "Birch", at(2), [day(-1)]),
        ],
    )
    assert_rows_equal(
        conditions_df,
        [
            ("Alder", at(1), 0, "CO", *[None] * 4),
            ("Birch", None, None, None, at(1), 1.234, 1, 1),
        ],
    )
