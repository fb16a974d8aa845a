"""Schemas and keys for the raw feeds and the daily and forecast tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


CITY_DAY_KEY = ["city", "date"]
WEATHER_KEY = ["latitude", "longitude", "date", "city"]
FIRE_KEY = ["city", "date", "incident_name", "discovered_ms"]
PAGE_KEY = ["request_id", "page_offset"]

# Deduplication key for the deliveries of each JSON feed.
DELIVERY_KEYS = {
    "aqi_responses": ["response_id"],
    "weather_responses": ["response_id"],
    "fire_history_pages": PAGE_KEY,
    "fire_current_pages": PAGE_KEY,
}

FIRE_MEASURES = ["incident_count", "total_acres", "avg_acres", "max_acres"]
FIRE_LABELS = ["most_common_incident", "most_common_agency", "most_common_source"]
WEATHER_MEASURES = [
    "temp_max",
    "temp_mean",
    "temp_min",
    "apparent_temp_max",
    "apparent_temp_mean",
    "apparent_temp_min",
    "precipitation_sum",
    "rain_sum",
    "precipitation_hours",
    "precipitation_probability_max",
    "precipitation_probability_mean",
    "precipitation_probability_min",
    "weather_code",
    "wind_speed_10m_max",
    "wind_direction_10m_dominant",
    "uv_index_max",
    "uv_index_clear_sky_max",
]

_DELIVERY_FIELDS = {"fetched_at": TIME, "status": INT, "body": TEXT}

LOCATIONS = struct_of(city=TEXT, lat=TEXT, lon=TEXT)
MONITOR_LINES = struct_of(line_id=LONG, file_path=TEXT, agency=TEXT, line=TEXT)
AQI_RESPONSES = struct_of(response_id=LONG, city=TEXT, **_DELIVERY_FIELDS)
WEATHER_RESPONSES = struct_of(
    response_id=LONG,
    feed=TEXT,
    city=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    request_date=DATE,
    **_DELIVERY_FIELDS,
)
FIRE_PAGES = struct_of(
    request_id=LONG, page_offset=INT, city=TEXT, request_date=DATE, **_DELIVERY_FIELDS
)
FIRE_PERIMETERS = struct_of(
    perimeter_id=LONG,
    irwin_id=TEXT,
    incident=TEXT,
    acres=DOUBLE,
    discovered_ms=LONG,
    agency=TEXT,
    incident_type=TEXT,
    min_lon=DOUBLE,
    min_lat=DOUBLE,
    max_lon=DOUBLE,
    max_lat=DOUBLE,
)
WEATHER_DAILY = struct_of(
    latitude=DOUBLE,
    longitude=DOUBLE,
    date=DATE,
    **{name: TEXT if name == "weather_code" else DOUBLE for name in WEATHER_MEASURES},
    city=TEXT,
)
AQI_DAILY = struct_of(
    date=DATE,
    city=TEXT,
    site_name=TEXT,
    parameter=TEXT,
    aqi=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    distance_km=DOUBLE,
    aqsid=TEXT,
)
FIRE_DAILY = struct_of(
    date=DATE,
    city=TEXT,
    **{name: LONG if name == "incident_count" else DOUBLE for name in FIRE_MEASURES},
    **dict.fromkeys(FIRE_LABELS, TEXT),
)
FIRE_OUTLOOK = struct_of(
    date=DATE,
    city=TEXT,
    **dict.fromkeys(FIRE_MEASURES, DOUBLE),
    **dict.fromkeys(FIRE_LABELS, TEXT),
    is_forecast=BOOLEAN,
    horizon_day=INT,
    forecast_generated_at=DATE,
)
AQI_OUTLOOK = struct_of(
    date=DATE,
    city=TEXT,
    aqi=DOUBLE,
    parameter=TEXT,
    is_forecast=BOOLEAN,
    forecast_generated_at=DATE,
)

INPUT_SCHEMAS = {
    "locations": LOCATIONS,
    "monitor_lines": MONITOR_LINES,
    "aqi_responses": AQI_RESPONSES,
    "weather_responses": WEATHER_RESPONSES,
    "fire_history_pages": FIRE_PAGES,
    "fire_current_pages": FIRE_PAGES,
    "fire_perimeters": FIRE_PERIMETERS,
    "weather_daily": WEATHER_DAILY,
    "aqi_daily": AQI_DAILY,
    "fire_daily": FIRE_DAILY,
    "fire_outlook": FIRE_OUTLOOK,
    "aqi_outlook": AQI_OUTLOOK,
}

DAILY_TABLES = ("weather_daily", "aqi_daily", "fire_daily")
OUTLOOK_TABLES = ("fire_outlook", "aqi_outlook")
