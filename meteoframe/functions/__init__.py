"""Column expressions: instant parsing, measurement parsing, calendar, units."""

from meteoframe.functions.calendar import (
    hour_label,
    hour_start,
    local_date,
    local_hour,
    local_year_start,
    quarter_hours_in_local_day,
    to_instant,
)
from meteoframe.functions.measures import MISSING_TOKENS, measure_is_valid, parse_measure
from meteoframe.functions.timeparse import instant_is_valid, parse_instant, parse_instant_strict
from meteoframe.functions.units import (
    celsius_to_fahrenheit,
    hpa_to_inhg,
    kph_to_mph,
    round_half_even,
    tips_to_inches,
)

__all__ = [
    "MISSING_TOKENS",
    "celsius_to_fahrenheit",
    "hour_label",
    "hour_start",
    "hpa_to_inhg",
    "instant_is_valid",
    "kph_to_mph",
    "local_date",
    "local_hour",
    "local_year_start",
    "measure_is_valid",
    "parse_instant",
    "parse_instant_strict",
    "parse_measure",
    "quarter_hours_in_local_day",
    "round_half_even",
    "tips_to_inches",
    "to_instant",
]
