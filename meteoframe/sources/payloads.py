"""Saved API responses flattened into typed, deduplicated rows.

Each payload row holds one fetch: ``station_id``, ``payload_id``,
``fetched_at``, ``file_path`` and ``body``, a JSON object that maps
timestamp text to an object of fields. Consecutive fetches overlap, so one
station instant can arrive many times; a key can even repeat inside one body.
Batch ingestion keeps the latest copy (latest ``fetched_at``, then greatest
``file_path``, then later position in the body). A stream keeps the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoframe.functions.timeparse import parse_instant_strict
from meteoframe.schemas import METRIC_FIELDS, OBSERVATION_VALUE, READING_VALUE

_META = ("station_id", "payload_id", "fetched_at", "file_path")


def body_map(value_schema: T.DataType) -> Column:
    """The body parsed as ``map<string, value_schema>``; a body that is not a
    JSON object, an empty or null one included, fails the job instead of
    turning into NULL."""
    parsed = F.from_json("body", T.MapType(T.StringType(), value_schema), {"mode": "FAILFAST"})
    return F.coalesce(parsed, F.raise_error(F.concat(F.lit("malformed payload body: payload_id "), F.col("payload_id").cast("string"))))


def payload_entries(payloads: DataFrame, value_schema: T.StructType) -> DataFrame:
    """One row per body entry, with its position in the body and its instant.

    Columns: station_id, payload_id, fetched_at, file_path, pos, key, ts and
    one column per field of ``value_schema``. Empty bodies give no rows and
    fields outside the schema are dropped by the parser.
    """
    return raw_entries(payloads, value_schema).select(
        *_META, "pos", "key", "ts", *[F.col("v").getField(f.name).alias(f.name) for f in value_schema.fields])


def raw_entries(payloads: DataFrame, value_schema: T.DataType) -> DataFrame:
    """:func:`payload_entries` with the entry left whole, in ``v``. Parsed as a
    map, it tells a field that is null from one that is absent."""
    exploded = payloads.select(
        *[F.col(c) for c in _META],
        F.posexplode(body_map(value_schema)).alias("pos", "key", "v"),
    )
    return exploded.select(
        *_META,
        "pos",
        "key",
        # A null entry must not pass as a reading without values: as the latest
        # copy it would erase a good one.
        F.when(F.col("v").isNull(), F.raise_error(F.concat(F.lit("null entry in payload body: "), F.col("key"))))
         .otherwise(parse_instant_strict("key", "instant key")).alias("ts"),
        "v",
    )


def _copy_order() -> Column:
    return F.struct("fetched_at", "file_path", "pos")


def keep_latest(entries: DataFrame, value_cols: tuple[str, ...] | list[str]) -> DataFrame:
    """One row per station and instant: the values of the latest copy.

    A ``max_by`` aggregate keyed by (station_id, ts): partial aggregation on
    the map side already folds the overlap of consecutive fetches, and the
    fine-grained key spreads even a very busy station over all reducers.
    """
    winner = F.max_by(F.struct(*value_cols, "payload_id"), _copy_order())
    return (
        entries.groupBy("station_id", "ts")
        .agg(winner.alias("w"))
        .select("station_id", "ts", *[F.col("w").getField(c).alias(c) for c in value_cols],
                F.col("w.payload_id").alias("payload_id"))
    )


def keep_first(entries: DataFrame, value_cols: tuple[str, ...] | list[str]) -> DataFrame:
    """One row per station and instant: the values of the earliest copy."""
    winner = F.min_by(F.struct(*value_cols, "payload_id"), _copy_order())
    return (
        entries.groupBy("station_id", "ts")
        .agg(winner.alias("w"))
        .select("station_id", "ts", *[F.col("w").getField(c).alias(c) for c in value_cols],
                F.col("w.payload_id").alias("payload_id"))
    )


def reading_entries(reading_payloads: DataFrame) -> DataFrame:
    return payload_entries(reading_payloads, READING_VALUE)


def observation_entries(observation_payloads: DataFrame) -> DataFrame:
    return payload_entries(observation_payloads, OBSERVATION_VALUE)


def readings(reading_payloads: DataFrame) -> DataFrame:
    """Deduplicated 15-minute readings: station_id, ts, the ten metrics in raw
    units, payload_id. One row per station and instant."""
    return keep_latest(reading_entries(reading_payloads), METRIC_FIELDS)


def observations(observation_payloads: DataFrame) -> DataFrame:
    """Deduplicated observations: station_id, ts, temperature (°C), rainfall
    (gauge tips), payload_id. One row per station and instant."""
    return keep_latest(observation_entries(observation_payloads), ("temperature", "rainfall"))


COPY_ORDER_COLUMNS = ("fetched_at", "file_path", "pos")


def latest_with_copy_order(entries: DataFrame, value_cols: tuple[str, ...] | list[str]) -> DataFrame:
    """Like :func:`keep_latest`, but keeps the winner's ``fetched_at``,
    ``file_path`` and ``pos`` too, so that a stored table can later be merged
    with newer fetches and still pick the same winner a full rebuild would.

    ``entries`` may already be such a table (a stored table unioned with new
    entries): the columns needed are station_id, ts, the value columns,
    payload_id, fetched_at, file_path and pos.
    """
    winner = F.max_by(F.struct(*value_cols, "payload_id", *COPY_ORDER_COLUMNS), _copy_order())
    return (
        entries.groupBy("station_id", "ts")
        .agg(winner.alias("w"))
        .select("station_id", "ts",
                *[F.col("w").getField(c).alias(c) for c in (*value_cols, "payload_id",
                                                            *COPY_ORDER_COLUMNS)])
    )
