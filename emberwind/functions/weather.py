"""Scores, flags and labels for daily weather."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberwind.functions.logic import first_match, flag
from emberwind.functions.numbers import clamp

# Inclusive thresholds for rain (mm), UV index, temperature (Celsius) and wind speed (km/h).
HEAVY_RAIN_MM = 10
ABNORMAL_UV, SUNNY_UV, HIGH_UV = 6, 7, 8
ABNORMAL_HEAT, HEAT_WAVE = 32, 35
ABNORMAL_WIND, HIGH_WIND = 30, 40

# Mean temperature range (Celsius) with no comfort penalty, and the penalty per unit.
COMFORTABLE_TEMP = (15, 25)
COST_PER_DEGREE = 3
COST_PER_KMH = 0.5
COST_OF_RAIN = 10


def rain_flags(precipitation: Column) -> dict[str, Column]:
    """Return flags for any rain and for heavy rain."""
    return {
        "is_rainy_day": flag(precipitation > 0),
        "is_heavy_rain_day": flag(precipitation >= HEAVY_RAIN_MM),
    }


def hazard_flags(temp_max: Column, wind: Column, uv: Column) -> dict[str, Column]:
    """Return flags for abnormal and extreme heat, wind and UV."""
    return {
        "abnormal_day_uv": flag(uv >= ABNORMAL_UV),
        "abnormal_day_temp_max": flag(temp_max >= ABNORMAL_HEAT),
        "abnormal_day_wind": flag(wind >= ABNORMAL_WIND),
        "heat_wave_day": flag(temp_max >= HEAT_WAVE),
        "high_wind_day": flag(wind >= HIGH_WIND),
        "high_uv_day": flag(uv >= HIGH_UV),
    }


def comfort_score(temp_mean: Column, wind: Column, precipitation: Column) -> Column:
    """Score comfort from 0 to 100 (mild, calm and dry). Null if temperature or wind is null."""
    temp_deviation = F.abs(temp_mean - clamp(temp_mean, *COMFORTABLE_TEMP))
    score = 100 - COST_PER_DEGREE * temp_deviation - COST_PER_KMH * wind
    return clamp(score - COST_OF_RAIN * flag(precipitation > 0), 0, 100)


def weather_type(precipitation: Column, clear_sky_uv: Column) -> Column:
    """Classify a day as Heavy Rain, Rain, Sunny or Clear Skies."""
    cases = {
        "Heavy Rain": precipitation >= HEAVY_RAIN_MM,
        "Rain": precipitation > 0,
        "Sunny": clear_sky_uv >= SUNNY_UV,
    }
    return first_match(cases, "Clear Skies")
