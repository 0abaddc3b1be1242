"""Sinks: per-station report files and typed tables."""

from meteoframe.sinks.writers import (
    write_station_csv,
    write_station_json_lines,
    write_station_snapshot,
    write_table,
)

__all__ = [
    "write_station_csv",
    "write_station_json_lines",
    "write_station_snapshot",
    "write_table",
]
