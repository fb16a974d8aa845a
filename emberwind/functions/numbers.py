"""Numeric expressions for strict parsing, clamping and rounding."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DENOISE_DECIMALS = 9
_DENOISE_MAX_MAGNITUDE = 1e6


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def to_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces; null if invalid.

    A plain cast would also accept `NaN`, `Infinity`, `1d` and hexadecimal floats.
    """
    return F.when(~text.rlike(r"[^0-9eE+. -]"), finite(text.try_cast("double")))


def clamp(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clamp a value to optional bounds. Unlike `least` and `greatest`, this preserves nulls."""
    clamped = value if high is None else F.least(value, F.lit(high))
    clamped = clamped if low is None else F.greatest(clamped, F.lit(low))
    return F.when(value.isNotNull(), clamped)


def stable_round(value: Column, scale: int) -> Column:
    """Round a sum or mean half-to-even to `scale` decimals, regardless of summation order.

    Rounding to nine decimals first removes floating-point noise that could break a tie either way.
    Typical magnitudes are exact in double arithmetic; only large values use the slow decimal path.
    """
    denoised = F.rint(value * 10.0**_DENOISE_DECIMALS)
    fast_path = F.rint(denoised / 10.0 ** (_DENOISE_DECIMALS - scale)) / 10.0**scale
    decimal_path = F.bround(F.bround(value, _DENOISE_DECIMALS), scale)
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(F.abs(value) < _DENOISE_MAX_MAGNITUDE, fast_path + 0.0).otherwise(
        decimal_path
    )
