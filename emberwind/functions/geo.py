"""Coordinate and distance calculations using a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are non-null and in range. Never returns null."""
    return F.coalesce(
        latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False)
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the great-circle distance in km between two points given in degrees."""
    hav_lat = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    hav_lon = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    half_chord = F.sqrt(
        hav_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * hav_lon
    )
    # For antipodal points, floating-point error can push the half chord above 1.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(half_chord), F.lit(math.pi / 2))


def bearing(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the initial bearing in degrees clockwise from north; 0 for identical points."""
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    delta_lon = F.radians(lon2 - lon1)
    north = F.cos(phi1) * F.sin(phi2) - F.sin(phi1) * F.cos(phi2) * F.cos(delta_lon)
    return F.pmod(F.degrees(F.atan2(F.sin(delta_lon) * F.cos(phi2), north)), F.lit(360))


def angle_between(bearing1: Column, bearing2: Column) -> Column:
    """Return the smaller angle between two bearings, from 0 to 180 degrees."""
    diff = F.abs(bearing1 - bearing2) % 360
    return F.least(diff, 360 - diff)


def to_ecef(latitude: Column | str, longitude: Column | str) -> list[Column]:
    """Convert a point to Earth-centered, Earth-fixed (ECEF) x, y and z coordinates in km."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat_rad)
    return [
        xy_radius * F.cos(lon_rad),
        xy_radius * F.sin(lon_rad),
        EARTH_RADIUS_KM * F.sin(lat_rad),
    ]


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
