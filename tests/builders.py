"""Builders for test input rows. All cities, sites, fires and API responses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberwind.schemas import INPUT_SCHEMAS
from emberwind.sources.weather import API_FIELD_NAMES

TODAY = date(2025, 9, 15)
# Invalid page bodies that a lenient parser would read as "no fires", mapped to their failure type.
EDGE_CASE_BODIES = {
    '{"features":[]},"x":1': "malformed",
    '{"features":[]},"sealed":true}': "malformed",
    '{"features":[]}]': "malformed",
    '{"features":[]},{}': "malformed",
    r'{"\u0065rror":{"code":500}}': "error",
    '{"error":null}': "error",
}


def day(offset: int) -> date:
    """Return the date `offset` days from `TODAY`."""
    return TODAY + timedelta(offset)


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours from the start of `TODAY`."""
    return datetime.combine(TODAY, time()) + timedelta(hours=hours)


def epoch_ms(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def to_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    unknown_columns = {name for record in records for name in record} - set(
        schema.names
    )
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def to_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(schema, rows), schema)


def write_inputs(input_dir: Path, tables: Mapping[str, Iterable]) -> str:
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def write_landing_file(landing_dir: Path, feed: str, rows: Iterable) -> None:
    """Write rows to a new Parquet file in the feed's landing directory."""
    (landing_dir / feed).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(INPUT_SCHEMAS[feed], rows),
        landing_dir / feed / f"{uuid4().hex}.parquet",
    )


def raw_line(
    line_id: int, file_date: date, text: str, agency: str = "Air Board"
) -> dict:
    path = f"daily/{file_date:%Y}/{file_date:%Y%m%d}/daily_data_v2.dat"
    return {"line_id": line_id, "file_path": path, "agency": agency, "line": text}


def reading(
    line_id,
    file_date,
    aqi,
    lat=34.0,
    lon=-118.0,
    aqsid="001",
    site="Park",
    pollutant="OZONE",
):
    measurement = ["PPB", "1.5", "8", "Air Board", aqi, "1"]
    fields = ["01/01/99", aqsid, site, pollutant, *measurement, lat, lon, f"840{aqsid}"]
    return raw_line(line_id, file_date, "|".join(map(str, fields)))


def aqi_poll(
    response_id: int, city: str, fetched_at: datetime, *observations: tuple
) -> dict:
    """Build a valid AQI response. Each observation is a (date, pollutant, AQI) tuple."""
    items = [
        dict(zip(("DateObserved", "ParameterName", "AQI"), item))
        for item in observations
    ]
    return _build_response(city, fetched_at, items, response_id=response_id)


def weather_poll(
    response_id, city, fetched_at, days, feed="recent", lat=34.0, **measures
) -> dict:
    """Build a valid weather response. Pass measures as lists by column name; others default to 1."""
    arrays = {
        api_field: measures.get(column, [1] * len(days))
        for column, api_field in API_FIELD_NAMES.items()
    }
    request = {
        "feed": feed,
        "lat": lat,
        "lon": -118.0,
        "request_date": fetched_at.date(),
    }
    body = {"latitude": 0, "daily": {"time": days, **arrays}}
    return _build_response(city, fetched_at, body, response_id=response_id, **request)


def fire_page(
    request_id, city, fetched_at, fires, offset=0, more=False, request_date=None
) -> dict:
    """Build a valid response page with one feature per attribute dict in `fires`."""
    body = {
        "features": [{"attributes": fire} for fire in fires],
        "exceededTransferLimit": more,
    }
    request = {"page_offset": offset, "request_date": request_date or fetched_at.date()}
    return _build_response(city, fetched_at, body, request_id=request_id, **request)


def current_fire(
    name: str | None, acres: float | None, discovered_at: datetime, **others
) -> dict:
    return {
        "attr_IncidentName": name,
        "attr_CalculatedAcres": acres,
        "attr_FireDiscoveryDateTime": epoch_ms(discovered_at),
        **others,
    }


def history_fire(
    fire_id: str | None, acres: object, event_date: date, **others
) -> dict:
    attributes = {
        "IRWINID": fire_id,
        "GIS_ACRES": acres,
        "FIRE_YEAR_INT": event_date.year,
    }
    return {**attributes, "DATE_CUR": f"{event_date:%Y%m%d}", **others}


def weather_day(city: str, event_date: date, **overrides) -> dict:
    defaults = {
        "latitude": 34.0,
        "longitude": -118.0,
        "temp_mean": 20.0,
        "precipitation_sum": 0.0,
    }
    return {"city": city, "date": event_date, **defaults, **overrides}


def aqi_day(
    city: str | None, event_date: date | None, aqi: float | None, **overrides
) -> dict:
    return {"city": city, "date": event_date, "aqi": aqi, **overrides}


def fire_day(
    city: str,
    event_date: date,
    count: float | None,
    acres: float | None = 0.0,
    **overrides,
) -> dict:
    return {
        "city": city,
        "date": event_date,
        "incident_count": count,
        "total_acres": acres,
        **overrides,
    }


def fire_outlook_row(
    city, forecast_date, issue_date: date | None, count, acres=0.0, **overrides
) -> dict:
    """Build a `fire_outlook` row."""
    forecast_metadata = {"is_forecast": True, "forecast_generated_at": issue_date}
    return fire_day(city, forecast_date, count, acres, **forecast_metadata | overrides)


def aqi_outlook_row(
    city, forecast_date, issue_date: date | None, aqi, **overrides
) -> dict:
    """Build an `aqi_outlook` row."""
    return aqi_day(
        city,
        forecast_date,
        aqi,
        **{"is_forecast": True, "forecast_generated_at": issue_date} | overrides,
    )


def _build_response(city: str, fetched_at: datetime, body: object, **columns) -> dict:
    body_json = json.dumps(body, default=str)
    return {
        "city": city,
        "fetched_at": fetched_at,
        "status": 200,
        "body": body_json,
        **columns,
    }
