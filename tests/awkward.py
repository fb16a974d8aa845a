"""Small synthetic versions of all input tables, in which nearly every row is a tie or an edge case.

Values are sampled from short lists of boundary values, so duplicate keys and ties are common.
Locations cluster around a pole and the antimeridian. Some response bodies are deliberately corrupt.
"""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from emberwind.schemas import FIRE_LABELS, WEATHER_MEASURES
from tests import builders
from tests.builders import at, day

CITY_COORDINATES = {
    "Alder": (34.0, -118.0),
    "alder": (34.0, -118.0),
    "Birch": (34.25, -117.75),
    "Cedar": (34.75, -117.5),
    "Éast Edge": (67.0, 179.875),
    "West Edge": (67.125, -179.875),
    "Pole": (89.875, 10.0),
    "Over The Pole": (89.75, -170.0),
}
INVALID_COORDINATES = {
    "Comma": ("12,5", "3"),
    "Blank": ("", None),
    "Far": ("91", "1e1"),
    "Odd": ("NaN", "1d"),
}
CITIES = [*CITY_COORDINATES, "Comma"]
NAMES = [None, "", "Ash", "ash", "Ash ", "Ünter", "Zeal"]
POLLUTANTS = [None, "OZONE", "ozone", " OZONE ", "PM2.5", "PM2.5\t"]
AQIS = [None, -1, 0, 50, 50.5, 100, 101, 150, 151, 200, 300, 301, 640]
ACRES = [None, 0, 0.25, 20, 20.25, 50, 50.25, 100, 1999.75]
ISSUE_DATES = [None, date(2025, 6, 16), date(2025, 9, 13), date(2025, 9, 14)]
# Boundaries of the backfill, snapshot, lookback and year-over-year windows, plus a leap day.
BOUNDARY_DAY_OFFSETS = (
    -1839,
    -1832,
    -1826,
    -1460,
    -820,
    -731,
    -564,
    -455,
    -365,
    -106,
    -90,
)
DAYS = [
    *(
        day(boundary + delta)
        for boundary in BOUNDARY_DAY_OFFSETS
        for delta in (-1, 0, 1)
    ),
    *map(day, range(-40, 3)),
]
NUMERIC_EDGE_CASES = [" 5e1 ", "+.5", "NaN", "Infinity", "1e999", "0x10", "7f", "N/A"]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    draw = Random(seed)
    valid_locations = [
        (city, f" {lat:+}", f"{lon} ") for city, (lat, lon) in CITY_COORDINATES.items()
    ]
    return {
        "locations": valid_locations
        + [(city, *coordinates) for city, coordinates in INVALID_COORDINATES.items()],
        "monitor_lines": [
            _random_monitor_line(draw, line_id) for line_id in range(1500)
        ],
        "aqi_responses": _corrupt_responses(
            draw, [_random_aqi_poll(draw, i) for i in range(400)]
        ),
        "weather_responses": _corrupt_responses(
            draw, [_random_weather_poll(draw, i) for i in range(400)]
        ),
        "fire_history_pages": _corrupt_responses(
            draw, _random_fire_pages(draw, 40, _random_history_fire)
        ),
        "fire_current_pages": _corrupt_responses(
            draw, _random_fire_pages(draw, 200, _random_current_fire)
        ),
        "fire_perimeters": [
            _random_perimeter(draw, perimeter_id) for perimeter_id in range(300)
        ],
        "weather_daily": [
            _random_weather_day(draw, city, event_date, latitude)
            for city, event_date in _sample_city_days(draw, DAYS)
            for latitude in draw.choice([[34.0]] * 8 + [[34.0, 35.0]])
        ],
        "aqi_daily": [_random_aqi_day(draw) for _ in range(1200)],
        "fire_daily": [
            *(
                _random_fire_day(draw, city, event_date)
                for city, event_date in _sample_city_days(draw, DAYS)
            ),
            _random_fire_day(draw, "Only Ahead", day(2)),
            builders.fire_day("Always Quiet", day(-3), 0),
        ],
        "fire_outlook": [
            _random_fire_day(draw, city, forecast_date) | _issue(draw, issue_date)
            for issue_date in ISSUE_DATES
            for city, forecast_date in _sample_city_days(draw, DAYS[-12:], 0.5)
        ],
        "aqi_outlook": [
            builders.aqi_day(
                city,
                forecast_date,
                draw.choice(AQIS),
                parameter=draw.choice(POLLUTANTS[:3]),
            )
            | _issue(draw, issue_date)
            for issue_date in ISSUE_DATES
            for city, forecast_date in _sample_city_days(draw, DAYS[-12:], 0.5)
        ],
    }


def _sample_city_days(
    draw: Random, days: list[date], fraction: float = 0.85
) -> list[tuple[str, date]]:
    return [
        (city, event_date)
        for city in CITIES
        for event_date in days
        if draw.random() < fraction
    ]


def _random_point_near_city(draw: Random) -> tuple[float, float]:
    lat, lon = draw.choice(list(CITY_COORDINATES.values()))
    lon += draw.choice([-1, -0.25, 0, 0, 0.25, 1])
    return (
        min(90, lat + draw.choice([-1, -0.25, 0, 0, 0.125, 0.5])),
        (lon + 180) % 360 - 180,
    )


def _random_fetch_time(draw: Random):
    return at(draw.choice([-108, -72, -36, -35.9, -24, -0.1, 0, 0.05, 0.1, 0.2, 12]))


def _corrupt_responses(draw: Random, responses: list[dict]) -> list[dict]:
    """Corrupt some responses in place, add duplicates, and return them in random order."""
    for response in draw.sample(responses, len(responses) // 8):
        body = response["body"]
        corrupt_bodies = [
            None,
            "",
            " \t\n",
            body[:-1],
            body + "}",
            "<html>",
            "null",
            "7",
            "[]",
            "{}",
        ]
        corrupt_bodies += [
            '{"error": {"code": 1}}',
            '{"error": null}',
            body.replace('"', "'"),
        ]
        faults = [
            {"status": None},
            {"status": 500},
            *({"body": text} for text in corrupt_bodies),
        ]
        response.update(draw.choice(faults))
    with_duplicates = responses + draw.sample(responses, len(responses) // 8)
    return draw.sample(with_duplicates, len(with_duplicates))


def _random_monitor_line(draw: Random, line_id: int) -> dict:
    lat, lon = _random_point_near_city(draw)
    row = builders.reading(
        line_id,
        draw.choice(DAYS[:12] + DAYS[-20:]),
        draw.choice([*AQIS, *AQIS, *NUMERIC_EDGE_CASES]),
        draw.choice([lat] * 9 + ["", 90.5]),
        lon,
        aqsid=draw.choice(["", "N/A", "007", "7", "7"]),
        site=draw.choice(["N/A", *NAMES[1:], '"Quoted']),
        pollutant=draw.choice(["", *POLLUTANTS[1:]]),
    )
    text = row["line"]
    line_variants = [text] * 15 + [
        "",
        "  ",
        text + "|",
        text.rsplit("|", 1)[0],
        text[:30],
    ]
    return row | {"line": draw.choice(line_variants), "agency": draw.choice(NAMES[1:4])}


def _random_aqi_poll(draw: Random, response_id: int) -> dict:
    dates = [
        day(0),
        f"{day(0)} ",
        day(-1),
        day(-90),
        "2025-02-30",
        "2025-9-1",
        "",
        None,
    ]
    observations = [
        (draw.choice(dates), draw.choice(POLLUTANTS), draw.choice(AQIS[:7]))
        for _ in range(draw.randrange(4))
    ]
    return builders.aqi_poll(
        response_id, draw.choice(CITIES), _random_fetch_time(draw), *observations
    )


def _random_weather_poll(draw: Random, response_id: int) -> dict:
    fetched_at = _random_fetch_time(draw)
    is_full_year = draw.random() < 0.04
    request_date = (
        draw.choice([day(-1), day(-1461)]) if is_full_year else fetched_at.date()
    )
    day_offsets = (
        range(-364, 1)
        if is_full_year
        else draw.choice([(-1, 0), (-1, 0), (0, 1), (-1,), ()])
    )
    days = [request_date + timedelta(offset) for offset in day_offsets]
    if draw.random() < 0.2:
        days[:1] = ["2025-02-30"]
    values = [None, 2.675, 2.665, -0.004, 35, 35]
    measure_names = ("temp_max", "temp_mean", "precipitation_hours", "uv_index_max")
    baseline = draw.choice(values)
    measures = {
        name: [draw.choice([baseline] * 20 + values) for _ in days]
        for name in measure_names
    }
    measures["weather_code"] = [draw.choice([None, 3, 3.0]) for _ in days]
    if draw.random() < 0.1:
        measures[draw.choice(WEATHER_MEASURES)] = draw.choice([None, [], [1, 2, 3]])
    feed = "archive" if is_full_year or draw.random() < 0.2 else "recent"
    city = draw.choice(CITIES[:3])
    lat = draw.choice([34.0, 34.0, 35.0])
    poll = builders.weather_poll(
        response_id, city, fetched_at, days, feed, lat, **measures
    )
    return poll | {"request_date": request_date}


def _random_fire_pages(draw: Random, n_requests: int, fire_factory) -> list[dict]:
    pages = []
    for request_id in range(n_requests):
        city = draw.choice(CITIES[:5])
        fetched_at = _random_fetch_time(draw)
        offset = 0
        request_date = fetched_at.date() - timedelta(draw.choice([-1, 0, 0, 1, 1, 2]))
        for pages_remaining in reversed(range(draw.choice([1, 1, 2, 3]))):
            fires = [
                fire_factory(draw, request_date)
                for _ in range(draw.choice([0, 1, 4, 12]))
            ]
            has_more = (
                bool(pages_remaining)
                if draw.random() < 0.85
                else draw.choice([None, True, False])
            )
            if draw.random() < 0.93:
                page = builders.fire_page(
                    request_id, city, fetched_at, fires, offset, has_more, request_date
                )
                pages.append(page)
            offset += max(1, len(fires) + draw.choice([0] * 10 + [-1, 1]))
    return pages


def _random_history_fire(draw: Random, asked_for: date) -> dict | None:
    event_date = draw.choice([asked_for, *DAYS[6:9], day(-1)])
    date_strings = [
        f"{event_date:%Y%m%d}",
        f"{event_date:%Y%m%d}235959",
        str(event_date),
        f"{event_date:%Y%m%d}250000",
        "20250231",
        "",
    ]
    fire = builders.history_fire(
        draw.choice([*NAMES, *"ABCDEFGHIJ"]),
        draw.choice([*ACRES, " 20.25", "unknown", "NaN"]),
        event_date,
        DATE_CUR=draw.choice(date_strings),
        FIRE_YEAR_INT=draw.choice([None, 2018, 2019, 2025, 2025]),
        **{name: draw.choice(NAMES) for name in ("INCIDENT", "AGENCY", "SOURCE")},
    )
    return draw.choice([fire] * 12 + [None, {}])


def _random_discovery_ms(draw: Random, event_date: date) -> int | None:
    midnight_ms = (event_date - date(1970, 1, 1)).days * 86_400_000
    boundaries = [
        midnight_ms,
        midnight_ms,
        midnight_ms + 86_399_999,
        midnight_ms - 1,
        midnight_ms + 86_400_000,
    ]
    return draw.choice([*boundaries, *boundaries, None, 0, -1, 2**62, -(2**62)])


def _random_current_fire(draw: Random, asked_for: date) -> dict | None:
    label_fields = ("attr_IncidentName", "poly_IncidentName")
    label_fields += ("attr_POOResponsibleAgency", "attr_IncidentTypeCategory")
    fire = {name: draw.choice([*NAMES, "error"]) for name in label_fields}
    fire["attr_CalculatedAcres"] = draw.choice([*ACRES, 0.0005, 0.0015, 2.6745])
    fire["attr_FireDiscoveryDateTime"] = _random_discovery_ms(draw, asked_for)
    return draw.choice([fire] * 12 + [None])


def _random_perimeter(draw: Random, perimeter_id: int) -> dict:
    lat, lon = _random_point_near_city(draw)
    width, height = (draw.choice([0, 0, 0.125, 0.25, 0.25, 1, 40, -0.25]) for _ in "xy")
    bbox = draw.choice(
        [(lon, lat - height, lon + width, lat)] * 40 + [(-180, -90, 180, 90), ()]
    )
    return {
        "perimeter_id": perimeter_id,
        "irwin_id": draw.choice([None, None, f"F{draw.randrange(150)}"]),
        "acres": draw.choice(ACRES),
        "discovered_ms": _random_discovery_ms(draw, draw.choice(DAYS)),
        **{
            name: draw.choice(NAMES) for name in ("incident", "agency", "incident_type")
        },
        **dict(zip(("min_lon", "min_lat", "max_lon", "max_lat"), bbox)),
    }


def _random_weather_day(
    draw: Random, city: str, event_date: date, latitude: float
) -> dict:
    return builders.weather_day(
        city,
        event_date,
        latitude=latitude,
        temp_max=draw.choice([None, 31.75, 32, 35]),
        temp_mean=draw.choice([None, -30, 14, 15, 20, 25, 30]),
        precipitation_sum=draw.choice([None, 0, 0, 0, 0.25, 10]),
        wind_speed_10m_max=draw.choice([None, 0, 30, 40]),
        uv_index_max=draw.choice([None, 5.75, 6, 8]),
        uv_index_clear_sky_max=draw.choice([None, 6.75, 7]),
    )


def _random_aqi_day(draw: Random) -> dict:
    return builders.aqi_day(
        draw.choice([None, *CITIES[:-1]]),
        draw.choice([None, *DAYS]),
        draw.choice(AQIS + AQIS[:6] * 2),
        parameter=draw.choice(POLLUTANTS),
        site_name=draw.choice(NAMES[:3]),
        aqsid=draw.choice([None, "007"]),
        distance_km=draw.choice([None, 1.5]),
    )


def _random_fire_day(draw: Random, city: str, event_date: date) -> dict:
    return builders.fire_day(
        city,
        event_date,
        draw.choice([None, 0, 0, 0, 1, 2, 5, 25, 60]),
        draw.choice(ACRES),
        avg_acres=draw.choice(ACRES),
        max_acres=draw.choice(ACRES),
        **{name: draw.choice([None, None, *NAMES]) for name in FIRE_LABELS},
    )


def _issue(draw: Random, issue_date: date | None) -> dict:
    return {
        "is_forecast": draw.choice([True] * 6 + [False, None]),
        "forecast_generated_at": issue_date,
    }
