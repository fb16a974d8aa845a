"""Air quality index (AQI) categories."""

from __future__ import annotations

from pyspark.sql import Column

from emberwind.functions.logic import first_match

# Inclusive upper AQI bound of each public health category; higher values are hazardous.
CATEGORY_LIMITS = {
    "Good": 50,
    "Moderate": 100,
    "Unhealthy for Sensitive Groups": 150,
    "Unhealthy": 200,
    "Very Unhealthy": 300,
}
WORST_CATEGORY = "Hazardous"

# Coarser ranges used to report forecasts.
RANGE_LIMITS = {"Good": 50, "Bad": 100}
WORST_RANGE = "Terrible"

# AQI values above these thresholds are considered high and extreme, respectively.
HIGH_AQI, EXTREME_AQI = 100, 150


def aqi_label(aqi: Column) -> Column:
    """Return the health category for an AQI. Null maps to the worst category."""
    cases = {label: aqi <= limit for label, limit in CATEGORY_LIMITS.items()}
    return first_match(cases, WORST_CATEGORY)


def aqi_range(aqi: Column) -> Column:
    """Return the forecast range for an AQI. Null maps to the worst range."""
    return first_match(
        {label: aqi <= limit for label, limit in RANGE_LIMITS.items()}, WORST_RANGE
    )
