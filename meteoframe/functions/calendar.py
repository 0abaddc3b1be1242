"""Local calendar parts and UTC hour buckets.

Instants are stored as UTC timestamps. Reports take their dates in a named
zone (daylight saving included), while hourly summaries bucket by UTC hour.
These expressions assume the session zone is UTC (see ``session.prepare``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoframe.functions.timeparse import parse_instant_strict


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_instant(text: str) -> Column:
    """A literal ISO-8601 parameter such as ``as_of`` as a timestamp column."""
    return parse_instant_strict(F.lit(text), "parameter")


def local_wall_clock(ts, zone: str) -> Column:
    return F.from_utc_timestamp(_as_col(ts), zone)


def local_date(ts, zone: str) -> Column:
    return F.to_date(local_wall_clock(ts, zone))


def local_hour(ts, zone: str) -> Column:
    return F.hour(local_wall_clock(ts, zone))


def local_year_start(year, zone: str) -> Column:
    """The instant at which local 1 January of ``year`` begins."""
    y = _as_col(year)
    return F.to_utc_timestamp(F.make_date(y, F.lit(1), F.lit(1)).cast("timestamp"), zone)


def local_midnight(date, zone: str) -> Column:
    return F.to_utc_timestamp(_as_col(date).cast("timestamp"), zone)


def quarter_hours_in_local_day(date, zone: str) -> Column:
    """92, 96 or 100: quarter-hours between two local midnights."""
    d = _as_col(date)
    start = F.unix_seconds(local_midnight(d, zone))
    end = F.unix_seconds(local_midnight(F.date_add(d, 1), zone))
    return ((end - start) / 900).cast("int")


def hour_start(ts) -> Column:
    """Start of the UTC hour holding the instant."""
    return F.date_trunc("hour", _as_col(ts))


def quarter_hour_start(ts) -> Column:
    micros = F.unix_micros(_as_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(900_000_000)))


def hour_label(hour) -> Column:
    """UTC hour as ``YYYY-MM-DDTHH:00:00Z``."""
    return F.date_format(_as_col(hour), "yyyy-MM-dd'T'HH:00:00'Z'")
