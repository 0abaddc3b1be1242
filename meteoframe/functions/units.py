"""Unit conversions and rounding, as whole-column native expressions.

The order is always aggregate, then convert, then round.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factors: hPa to inches of mercury, km/h to mph, rain-gauge tips
# (tenths of an inch) to inches.
HPA_TO_INHG = 0.02953
KPH_TO_MPH = 0.621371
TIPS_TO_INCHES = 0.1


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(value, places: int) -> Column:
    """Banker's rounding to ``places`` decimals; NULL stays NULL."""
    return F.bround(_as_col(value), places)


def celsius_to_fahrenheit(value) -> Column:
    return _as_col(value) * 9 / 5 + 32


def hpa_to_inhg(value) -> Column:
    return _as_col(value) * HPA_TO_INHG


def kph_to_mph(value) -> Column:
    return _as_col(value) * KPH_TO_MPH


def tips_to_inches(value) -> Column:
    return _as_col(value) * TIPS_TO_INCHES
