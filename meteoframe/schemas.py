"""Schemas of the feeds and the metric policy of the hourly summaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Metric:
    """How one reading field is rolled up, converted and shown."""

    field: str  # input field of the 15-minute readings feed
    reducer: str  # "mean", "max" or "sum" over the hour's values
    conversion: str  # "c_to_f", "hpa_to_inhg", "kph_to_mph", "tips_to_in" or "none"
    places: int  # decimals kept after conversion
    name: str  # dashboard name
    default: float | None  # value when the hour holds none


# The ten known reading metrics, in output order: rollup, conversion to US
# units, rounding places, dashboard name and the value used when the hour has
# no reading of that metric.
METRICS: tuple[Metric, ...] = (
    Metric("dew_point_c", "mean", "c_to_f", 1, "dew_point", None),
    Metric("temperature_c", "mean", "c_to_f", 1, "temperature", None),
    Metric("sea_level_pressure_hPa", "mean", "hpa_to_inhg", 2, "sea_level_pressure", None),
    Metric("wind_speed_kph", "mean", "kph_to_mph", 1, "wind_speed", None),
    Metric("wind_direction_degrees", "mean", "none", 1, "wind_direction", None),
    Metric("wind_gust_kph_max", "max", "kph_to_mph", 1, "wind_gust", None),
    Metric("solar_radiation_watts_per_meter_squared", "max", "none", 1, "solar_radiation", None),
    Metric("humidity_percent", "mean", "none", 1, "humidity", None),
    Metric("pressure_hPa", "mean", "hpa_to_inhg", 2, "pressure", None),
    Metric("rainfall_in", "sum", "tips_to_in", 2, "rainfall", 0.0),
)

METRIC_FIELDS: tuple[str, ...] = tuple(m.field for m in METRICS)
METRIC_NAMES: tuple[str, ...] = tuple(m.name for m in METRICS)

READING_VALUE = T.StructType([T.StructField(f, T.DoubleType()) for f in METRIC_FIELDS])
OBSERVATION_VALUE = T.StructType(
    [T.StructField("temperature", T.DoubleType()), T.StructField("rainfall", T.DoubleType())]
)

PAYLOAD_COLUMNS = ("payload_id", "station_id", "fetched_at", "file_path", "body")

READINGS_COLUMNS = ("station_id", "ts", *METRIC_FIELDS, "payload_id")
OBSERVATIONS_COLUMNS = ("station_id", "ts", "temperature", "rainfall", "payload_id")
ARCHIVE_COLUMNS = ("station_id", "ts", "temperature", "rainfall", "humidity", "archive_file")
ARCHIVE_TEXT_COLUMNS = (
    "archive_file",
    "station_id",
    "ts_text",
    "temperature_text",
    "rainfall_text",
    "humidity_text",
)

HOURLY_COLUMNS = ("station_id", "timestamp", *METRIC_NAMES)

TEMPERATURE_REPORT_COLUMNS = (
    "Date",
    "hist_min_temp",
    "hist_max_temp",
    "hist_avg_temp",
    "cur_min_temp",
    "cur_max_temp",
    "cur_avg_temp",
)
RAINFALL_REPORT_COLUMNS = ("Date", "hist_avg_rainfall", "daily_rainfall", "running_total")
