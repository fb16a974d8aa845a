"""Risk scores and impact tiers for fire activity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberwind.functions.air import EXTREME_AQI, HIGH_AQI
from emberwind.functions.logic import first_match, flag
from emberwind.functions.numbers import clamp

# Inclusive daily thresholds for high and medium impact: incidents, acres and risk score.
HIGH_INCIDENTS, MEDIUM_INCIDENTS = 5, 2
HIGH_ACRES, MEDIUM_ACRES = 100, 50
HIGH_RISK, MEDIUM_RISK = 75, 50

# Impact thresholds for a city's cumulative totals.
HIGH_TOTAL_INCIDENTS = 100
MEDIUM_TOTAL_INCIDENTS = 50
HIGH_TOTAL_ACRES, MEDIUM_TOTAL_ACRES = 5000, 2000

# Impact thresholds for the number of flagged days in a city's forecast.
HIGH_FIRE_DAYS = 5
MEDIUM_FIRE_DAYS = 2
MEDIUM_BAD_AIR_DAYS = 3

# Points per fire, for a daily total or single fire above an acreage threshold, and for burned area.
MAX_SCORE, POINTS_PER_FIRE = 100, 2
LARGE_DAY_ACRES, LARGE_DAY_POINTS = 50, 20
LARGE_FIRE_ACRES, LARGE_FIRE_POINTS = 20, 10
ACRES_PER_POINT, MAX_AREA_POINTS = 10, 50


def risk_score(incidents: Column, total_acres: Column, max_acres: Column) -> Column:
    """Compute daily fire risk, capped at 100. Null if `incidents` is null; null acres add 0."""
    points = (
        POINTS_PER_FIRE * incidents
        + LARGE_DAY_POINTS * flag(total_acres > LARGE_DAY_ACRES)
        + LARGE_FIRE_POINTS * flag(max_acres > LARGE_FIRE_ACRES)
    )
    return clamp(points, high=MAX_SCORE)


def forecast_risk_score(
    incidents: Column, total_acres: Column, max_acres: Column
) -> Column:
    """Compute the risk score for a forecast day, treating a null incident count as zero."""
    return risk_score(F.zeroifnull(incidents), total_acres, max_acres)


def impact_score(incidents: Column, acres: Column) -> Column:
    """Compute the daily impact score, capped at 100. Burned area contributes at most 50."""
    area_points = F.least(F.zeroifnull(acres) / ACRES_PER_POINT, F.lit(MAX_AREA_POINTS))
    return F.least(
        POINTS_PER_FIRE * F.zeroifnull(incidents) + area_points, F.lit(MAX_SCORE)
    )


def fire_flags(incidents: Column, acres: Column) -> dict[str, Column]:
    """Return daily flags for a high incident count and a large burned area."""
    return {
        "high_incident_day": flag(incidents >= HIGH_INCIDENTS),
        "high_wildfire_area_day": flag(acres >= HIGH_ACRES),
    }


def smoke_flags(aqi: Column, risk: Column) -> dict[str, Column]:
    """Return flags for high AQI and for extreme AQI combined with high fire risk."""
    return {
        "high_aqi_day": flag(aqi > HIGH_AQI),
        "extreme_risk_day": flag((risk >= HIGH_RISK) & (aqi > EXTREME_AQI)),
    }


def daily_impact_tier(incidents: Column, acres: Column) -> Column:
    """Classify an observed day's impact as High, Medium or Lower."""
    cases = {
        "High": (incidents >= HIGH_INCIDENTS) | (acres >= HIGH_ACRES),
        "Medium": (incidents >= MEDIUM_INCIDENTS) | (acres >= MEDIUM_ACRES),
    }
    return first_match(cases, "Lower")


def forecast_impact_tier(incidents: Column, acres: Column, risk: Column) -> Column:
    """Classify a forecast day's impact as High, Medium or Low."""
    base_tier = daily_impact_tier(incidents, acres)
    cases = {
        "High": (base_tier == "High") | (risk >= HIGH_RISK),
        "Medium": (base_tier == "Medium") | (risk >= MEDIUM_RISK),
    }
    return first_match(cases, "Low")


def cumulative_impact(incidents: Column, acres: Column) -> Column:
    """Classify a city's impact level from its cumulative totals."""
    cases = {
        "High Impact": (incidents >= HIGH_TOTAL_INCIDENTS)
        | (acres >= HIGH_TOTAL_ACRES),
        "Medium Impact": (incidents >= MEDIUM_TOTAL_INCIDENTS)
        | (acres >= MEDIUM_TOTAL_ACRES),
    }
    return first_match(cases, "Lower Impact")


def area_impact_level(
    incident_days: Column, area_days: Column, bad_air_days: Column, peak_risk: Column
) -> Column:
    """Classify a city's forecast impact level from its flagged day counts and peak risk."""
    meets_high_days = F.greatest(incident_days, area_days) >= HIGH_FIRE_DAYS
    meets_medium_days = (incident_days >= MEDIUM_FIRE_DAYS) | (
        bad_air_days >= MEDIUM_BAD_AIR_DAYS
    )
    cases = {
        "High Impact Area": meets_high_days | (peak_risk >= HIGH_RISK),
        "Medium Impact Area": meets_medium_days | (peak_risk >= MEDIUM_RISK),
    }
    return first_match(cases, "Lower Impact Area")
