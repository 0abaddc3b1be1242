"""Publish the dashboard: both yearly reports and the current hour under one
object-store prefix.

The dashboard reads three reports from one prefix: ``temperature_summary``
and ``rainfall_summary`` (a CSV file per station) and ``weather_summary``
(one indented JSON object per station). Executors write them straight to the
prefix, which may be any Hadoop file system URI (``s3a://bucket/dashboard/
data``); nothing passes through the driver. Each report folder is replaced
per station with dynamic partition overwrite, so a run swaps in the files of
every station it has rows for and leaves the others as they were.

The job returns a manifest read back from the prefix: one row per report,
station and file with the number of data rows it holds, so a caller can see
exactly what the dashboard now serves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe import DEFAULT_AS_OF, DEFAULT_ZONE, session
from meteoframe.plans.hourly import _readings, hourly_snapshot
from meteoframe.plans.yearly import _inputs, publish_yearly_reports, yearly_report
from meteoframe.schemas import HOURLY_COLUMNS
from meteoframe.sinks.writers import write_station_snapshot

REPORTS = ("temperature_summary", "rainfall_summary", "weather_summary")


def publish_dashboard(yearly: DataFrame, snapshot: DataFrame, prefix: str) -> None:
    """Write the yearly report (both CSV reports) and the hourly snapshot
    under ``prefix``."""
    publish_yearly_reports(yearly, prefix)
    write_station_snapshot(snapshot, f"{prefix}/weather_summary", HOURLY_COLUMNS[1:])


def published_manifest(spark: SparkSession, prefix: str) -> DataFrame:
    """report, station_id, file and rows for every file under the three
    report folders. CSV rows exclude the header; a snapshot file holds one
    object per station, counted as one row."""
    parts = []
    for report in REPORTS:
        # The station comes from the file's partition folder, which also
        # holds when a report has no station yet (no partition to discover).
        lines = (spark.read.text(f"{prefix}/{report}")
                 .select(F.input_file_name().alias("file"), "value")
                 .withColumn("station_id", F.regexp_extract("file", r"station_id=(-?\d+)", 1)
                             .cast("bigint")))
        if report == "weather_summary":
            counted = lines.where(F.col("value") == "{")
        else:
            counted = lines.where(~F.col("value").startswith("Date,"))
        parts.append(counted.groupBy("station_id", "file").agg(F.count("*").alias("rows"))
                     .select(F.lit(report).alias("report"), "station_id", "file", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_dashboard_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                          zone: str = DEFAULT_ZONE, prefix: str | None = None) -> DataFrame:
    """Compute both yearly reports and the hourly snapshot at ``as_of``,
    publish them under ``prefix`` and return the manifest of what is there."""
    archive, obs = _inputs(spark, root)
    prefix = prefix or session.fresh_output(spark, "dashboard")
    publish_dashboard(yearly_report(archive, obs, as_of, zone),
                      hourly_snapshot(_readings(spark, root), as_of), prefix)
    return published_manifest(spark, prefix)
