"""The history archive: CSV lines typed by column name, with a quarantine.

Archive lines arrive as text (``ts_text``, ``temperature_text``,
``rainfall_text``, ``humidity_text``). Values are bound by name, trimmed, and
missing-value tokens become NULL. Repeated lines are kept: a re-logged
reading counts each time it was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.functions.measures import measure_is_valid, parse_measure
from meteoframe.functions.timeparse import instant_is_valid, parse_instant
from meteoframe.schemas import ARCHIVE_TEXT_COLUMNS


def typed_archive(archive_rows: DataFrame) -> DataFrame:
    """station_id, ts, temperature, rainfall, humidity, archive_file.

    One row per line whose timestamp parses; other lines belong to
    :func:`archive_quarantine`.
    """
    typed = archive_rows.select(
        F.col("station_id"),
        parse_instant("ts_text").alias("ts"),
        parse_measure("temperature_text").alias("temperature"),
        parse_measure("rainfall_text").alias("rainfall"),
        parse_measure("humidity_text").alias("humidity"),
        F.col("archive_file"),
    )
    return typed.where(F.col("ts").isNotNull())


def archive_quarantine(archive_rows: DataFrame) -> DataFrame:
    """Lines that cannot be typed, as stored, with the first failing check."""
    reason = (
        F.when(~instant_is_valid("ts_text") | parse_instant("ts_text").isNull(), "bad_timestamp")
        .when(~measure_is_valid("temperature_text"), "bad_temperature")
        .when(~measure_is_valid("rainfall_text"), "bad_rainfall")
        .when(~measure_is_valid("humidity_text"), "bad_humidity")
    )
    return (
        archive_rows.select(*ARCHIVE_TEXT_COLUMNS, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
