"""Loading the stored feed tables from a folder of Parquet files.

A deployment keeps its tables side by side: ``stations``, ``station_changes``,
``reading_payloads``, ``observation_payloads``, ``archive_rows`` and
``response_inbox``, each as
``<root>/<name>.parquet``. Station ids are cast to ``bigint`` so that feeds
written with other integer widths join cleanly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.schemas import ARCHIVE_TEXT_COLUMNS, PAYLOAD_COLUMNS

_STATION_COLUMNS = (
    "station_id",
    "device_eui",
    "site_name",
    "latitude",
    "longitude",
    "elevation_m",
    "installed_at",
    "firmware",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _load(spark: SparkSession, root: str, name: str, columns) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(
        *[F.col(c).cast("bigint").alias(c) if c in ("station_id", "payload_id") else F.col(c)
          for c in columns]
    )


def stations(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "stations", _STATION_COLUMNS)


def station_changes(spark: SparkSession, root: str) -> DataFrame:
    """The log of sensor swaps, firmware updates and retirements."""
    return _load(spark, root, "station_changes", ("change_id", "station_id", "changed_at", "kind", "metric", "detail"))


def reading_payloads(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "reading_payloads", PAYLOAD_COLUMNS)


def observation_payloads(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "observation_payloads", PAYLOAD_COLUMNS)


def archive_rows(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "archive_rows", ARCHIVE_TEXT_COLUMNS)


def response_inbox(spark: SparkSession, root: str) -> DataFrame:
    """Saved responses of both feeds before any check."""
    return _load(spark, root, "response_inbox", ("payload_id", "feed", "station_id", "fetched_at", "file_path", "body"))
