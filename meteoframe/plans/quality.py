"""Feed health and data-quality audits for the operations dashboard.

These jobs look at what the feeds deliver rather than at the weather:
implausible values, corrections between overlapping fetches, repetition,
completeness, outages, freshness, delivery lag, unknown stations and fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoframe import DEFAULT_AS_OF, DEFAULT_ZONE, session
from meteoframe.functions.calendar import (
    hour_start,
    local_date,
    local_wall_clock,
    quarter_hour_start,
    quarter_hours_in_local_day,
)
from meteoframe.functions.timeparse import parse_instant_strict
from meteoframe.operators.ranking import kth_smallest
from meteoframe.operators.sequence import with_previous
from meteoframe.plans.yearly import parse_as_of, utc_literal
from meteoframe.schemas import METRIC_FIELDS, READING_VALUE
from meteoframe.sources import tables
from meteoframe.sources.archive import typed_archive
from meteoframe.sources.payloads import (
    body_map,
    observations,
    payload_entries,
    readings,
)

# Plausible range of each reading metric, bounds inclusive, in raw units.
METRIC_RANGES = {
    "temperature_c": (-60.0, 60.0),
    "dew_point_c": (-60.0, 60.0),
    "humidity_percent": (0.0, 100.0),
    "wind_direction_degrees": (0.0, 360.0),
    "wind_speed_kph": (0.0, 300.0),
    "wind_gust_kph_max": (0.0, 300.0),
    "pressure_hPa": (800.0, 1100.0),
    "sea_level_pressure_hPa": (800.0, 1100.0),
    "solar_radiation_watts_per_meter_squared": (0.0, 1500.0),
    "rainfall_in": (0.0, 500.0),
}


def distinct_entries(payloads: DataFrame, value_schema: T.StructType) -> DataFrame:
    """Body entries, once each: rows equal in payload_id are stored copies of
    one fetch. Bodies are parsed first, so that only small columns are shuffled."""
    return payload_entries(payloads, value_schema).dropDuplicates(["payload_id", "pos"])


def stack_metrics(readings_df: DataFrame, fields=METRIC_FIELDS) -> DataFrame:
    """station_id, ts, metric, value: one row per reading and non-null metric."""
    return readings_df.select(
        "station_id", "ts",
        F.explode(F.array(*[F.struct(F.lit(f).alias("metric"), F.col(f).alias("value"))
                            for f in fields])).alias("m"),
    ).select("station_id", "ts", "m.metric", "m.value").where(F.col("value").isNotNull())


def sensor_range_violations(readings_df: DataFrame) -> DataFrame:
    stacked = stack_metrics(readings_df)
    outside = F.lit(False)
    for field, (lo, hi) in METRIC_RANGES.items():
        outside = outside | ((F.col("metric") == field) & ((F.col("value") < lo) | (F.col("value") > hi)))
    return stacked.where(outside).select("station_id", "ts", "metric", "value")


def duplicate_reading_conflicts(reading_payloads: DataFrame) -> DataFrame:
    """Station instants delivered with differing metric values."""
    entries = distinct_entries(reading_payloads, READING_VALUE)
    version = F.struct(*[F.col(f) for f in METRIC_FIELDS])
    return (
        entries.groupBy("station_id", "ts")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(version).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def reading_redundancy(reading_payloads: DataFrame) -> DataFrame:
    stored = reading_payloads.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("payload_rows"),
        F.count_distinct("payload_id").alias("payloads"),
    )
    entries = distinct_entries(reading_payloads, T.StructType([]))
    body = entries.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("ts").alias("readings"),
    )
    return (
        stored.join(body, "station_id", "left")
        .select(
            "station_id", "payload_rows", "payloads",
            F.coalesce("entries", F.lit(0)).alias("entries"),
            F.coalesce("readings", F.lit(0)).alias("readings"),
            F.when(F.col("readings") > 0, F.col("entries") / F.col("readings")).alias("redundancy"),
        )
    )


def station_completeness_daily(readings_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    days = readings_df.groupBy("station_id", local_date("ts", zone).alias("local_date")).agg(
        F.count(F.lit(1)).alias("readings"))
    expected = quarter_hours_in_local_day("local_date", zone)
    return days.select("station_id", "local_date", "readings", expected.alias("expected"),
                       (F.col("readings") / expected).alias("completeness"))


def reporting_gaps(readings_df: DataFrame, max_minutes: float = 60.0) -> DataFrame:
    """Every interval longer than ``max_minutes`` between consecutive readings."""
    paired = with_previous(readings_df.select("station_id", "ts"), [])
    minutes = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / 60_000_000
    return (
        paired.where(F.col("prev_ts").isNotNull())
        .select("station_id", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                minutes.alias("gap_minutes"))
        .where(F.col("gap_minutes") > max_minutes)
    )


def station_freshness(stations: DataFrame, readings_df: DataFrame, as_of: str = DEFAULT_AS_OF,
                      stale_minutes: float = 180.0) -> DataFrame:
    moment = utc_literal(parse_as_of(as_of))
    last = (
        readings_df.where(F.col("ts") <= moment)
        .groupBy("station_id").agg(F.max("ts").alias("last_reading"))
    )
    age = (F.unix_micros(moment) - F.unix_micros("last_reading")) / 60_000_000
    return (
        stations.select("station_id").join(last, "station_id", "left")
        .select("station_id", "last_reading", age.alias("age_minutes"))
        .withColumn("stale", F.col("last_reading").isNull() | (F.col("age_minutes") > stale_minutes))
    )


def arrival_lag_stats(reading_payloads: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Per station, how long after its newest reading each fetch was saved.

    The median is exact (the smallest lag with at least half of the payloads
    at or below it), computed by a distributed rank rather than by gathering
    a station's payloads in one task.
    """
    keys = F.map_keys(body_map(T.StringType()))
    newest = F.array_max(F.transform(keys, lambda k: parse_instant_strict(k, "instant key")))
    lags = (
        reading_payloads
        .select("payload_id", "station_id", "fetched_at", newest.alias("newest"))
        .dropDuplicates(["payload_id"])
        .where(F.col("newest").isNotNull())
        .select("station_id",
                ((F.unix_micros("fetched_at") - F.unix_micros("newest")) / 1_000_000).alias("lag_s"))
    )
    stats = lags.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.min("lag_s").alias("min_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
        F.count(F.when(F.col("lag_s") > late_seconds, 1)).alias("late_payloads"),
    )
    k = stats.select("station_id", F.ceil(F.col("payloads") / 2).alias("k"))
    median = kth_smallest(lags, ["station_id"], "lag_s", k, "median_lag_s")
    return stats.join(median, "station_id", "left").select(
        "station_id", "payloads", "min_lag_s", "median_lag_s", "max_lag_s", "late_payloads")


# What unregistered_stations returns, stated in SQL over the four stored
# tables; tests run it in DuckDB and compare.
UNREGISTERED_STATIONS_SQL = """
WITH feeds AS (
    SELECT station_id, 'reading_payloads' AS feed FROM reading_payloads
    UNION ALL
    SELECT station_id, 'observation_payloads' AS feed FROM observation_payloads
    UNION ALL
    SELECT station_id, 'archive_rows' AS feed FROM archive_rows
)
SELECT CAST(station_id AS BIGINT) AS station_id, feed, COUNT(*) AS rows
FROM feeds
WHERE station_id NOT IN (SELECT station_id FROM stations)
GROUP BY station_id, feed
"""


def unregistered_stations(stations: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """station_id, feed, rows for ids absent from the registry."""
    known = stations.select("station_id")
    parts = [
        df.groupBy("station_id").agg(F.count(F.lit(1)).alias("rows"))
        .join(known, "station_id", "left_anti")
        .select("station_id", F.lit(name).alias("feed"), "rows")
        for name, df in feeds.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unknown_metric_fields(reading_payloads: DataFrame) -> DataFrame:
    """Fields outside the ten known metrics (exact, case-sensitive names)."""
    entries = reading_payloads.select(
        "payload_id", "station_id",
        F.posexplode(body_map(T.MapType(T.StringType(), T.StringType()))).alias("pos", "key", "fields"))
    names = entries.select("payload_id", "pos", "station_id", F.map_keys("fields").alias("names")) \
        .dropDuplicates(["payload_id", "pos"]).select("station_id", F.explode("names").alias("field"))
    return (
        names.where(~F.col("field").isin(*METRIC_FIELDS))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("station_id").alias("stations"))
    )


def late_arrivals(reading_payloads: DataFrame, allowed_hours: int = 3) -> DataFrame:
    """Readings first delivered at or after their UTC hour's start plus
    ``allowed_hours`` (the hour's end plus the streaming watermark)."""
    entries = payload_entries(reading_payloads, T.StructType([]))
    first = entries.groupBy("station_id", "ts").agg(F.min("fetched_at").alias("first_fetched"))
    hour = hour_start("ts")
    return (
        first.select("station_id", "ts", hour.alias("hour"), "first_fetched")
        .where(F.col("first_fetched") >= F.col("hour") + F.expr(f"INTERVAL {allowed_hours} HOURS"))
        .withColumn("delay_minutes",
                    (F.unix_micros("first_fetched") - F.unix_micros("ts")) / 60_000_000)
    )


def station_monthly_uptime(stations: DataFrame, readings_df: DataFrame, first_month: str = "2024-01",
                           last_month: str = "2024-10", zone: str = DEFAULT_ZONE) -> DataFrame:
    """Share of a local month's quarter-hours holding a reading, per station."""
    fy, fm = (int(x) for x in first_month.split("-"))
    ly, lm = (int(x) for x in last_month.split("-"))
    months = F.sequence(F.make_date(F.lit(fy), F.lit(fm), F.lit(1)),
                        F.make_date(F.lit(ly), F.lit(lm), F.lit(1)), F.expr("INTERVAL 1 MONTH"))
    spine = stations.select("station_id", F.explode(months).alias("m")).select(
        "station_id", F.year("m").alias("year"), F.month("m").alias("month"),
        ((F.unix_seconds(F.to_utc_timestamp(F.add_months("m", 1).cast("timestamp"), zone))
          - F.unix_seconds(F.to_utc_timestamp(F.col("m").cast("timestamp"), zone))) / 900)
        .cast("bigint").alias("slots"),
    )
    quarter = quarter_hour_start("ts")
    local = local_wall_clock(quarter, zone)
    covered = (
        readings_df.select("station_id", quarter.alias("q"), F.year(local).alias("year"),
                           F.month(local).alias("month"))
        .groupBy("station_id", "year", "month").agg(F.count_distinct("q").alias("covered"))
    )
    return (
        spine.join(covered, ["station_id", "year", "month"], "left")
        .select("station_id", "year", "month", "slots",
                F.coalesce("covered", F.lit(0)).cast("bigint").alias("covered"))
        .withColumn("uptime", F.col("covered") / F.col("slots"))
    )


def archive_profile(archive: DataFrame) -> DataFrame:
    return (
        archive.groupBy("station_id", F.year("ts").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("ts").alias("distinct_instants"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.when(F.col("temperature").isNull(), 1)).alias("temperature_missing"),
            F.count(F.when(F.col("rainfall").isNull(), 1)).alias("rainfall_missing"),
        )
        .withColumn("missing_share", F.col("temperature_missing") / F.col("rows"))
    )


@F.pandas_udf(T.StructType([T.StructField("site_name", T.StringType()),
                            T.StructField("site_key", T.StringType())]))
def _clean_site_name(names):
    import unicodedata

    import pandas as pd

    cleaned = names.map(lambda s: None if s is None else
                        unicodedata.normalize("NFC", " ".join(s.split())))
    keys = cleaned.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.casefold()))
    return pd.DataFrame({"site_name": cleaned, "site_key": keys})


def station_directory(stations: DataFrame, reading_payloads: DataFrame) -> DataFrame:
    """Registry rows with normalized names and each station's fetch activity.

    Name cleaning (white space, Unicode NFC, case folding) is a vectorized
    pandas function over the registry, which holds one row per station.
    """
    activity = reading_payloads.groupBy("station_id").agg(
        F.count_distinct("payload_id").alias("payloads"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    names = _clean_site_name(F.col("site_name"))
    return (
        stations.join(activity, "station_id", "left")
        .select("station_id", F.upper("device_eui").alias("device_eui"), names.alias("n"),
                "latitude", "longitude", "elevation_m",
                F.coalesce("payloads", F.lit(0)).alias("payloads"), "first_fetch", "last_fetch")
        .select("station_id", "device_eui", F.col("n.site_name"), F.col("n.site_key"),
                "latitude", "longitude", "elevation_m", "payloads", "first_fetch", "last_fetch")
    )


def archive_feed_reconciliation(archive: DataFrame, observations_df: DataFrame) -> DataFrame:
    per_instant = archive.groupBy("station_id", "ts").agg(
        F.count(F.lit(1)).alias("archive_rows"),
        F.avg("temperature").alias("archive_temp_c"),
        F.sum("rainfall").alias("archive_rain"),
    )
    return per_instant.join(observations_df, ["station_id", "ts"]).select(
        "station_id", "ts", "archive_rows", "archive_temp_c",
        F.col("temperature").alias("feed_temp_c"),
        (F.col("temperature") - F.col("archive_temp_c")).alias("diff_c"),
        "archive_rain", F.col("rainfall").alias("feed_rain"),
    )


def feed_cross_check(readings_df: DataFrame, observations_df: DataFrame) -> DataFrame:
    r = readings_df.select("station_id", "ts", F.col("temperature_c").alias("reading_temp_c")) \
        .where(F.col("reading_temp_c").isNotNull())
    o = observations_df.select("station_id", "ts", F.col("temperature").alias("observation_temp_c")) \
        .where(F.col("observation_temp_c").isNotNull())
    return r.join(o, ["station_id", "ts"]).select(
        "station_id", "ts", "reading_temp_c", "observation_temp_c",
        (F.col("observation_temp_c") - F.col("reading_temp_c")).alias("diff_c"))


def dew_point_above_temperature(readings_df: DataFrame) -> DataFrame:
    return readings_df.where(F.col("dew_point_c") > F.col("temperature_c")).select(
        "station_id", "ts", "dew_point_c", "temperature_c",
        (F.col("dew_point_c") - F.col("temperature_c")).alias("excess_c"))


# Jobs over a folder of stored feed tables -------------------------------


def _readings(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return readings(tables.reading_payloads(spark, root))


def sensor_range_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_range_violations(_readings(spark, root))


def duplicate_reading_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return duplicate_reading_conflicts(tables.reading_payloads(spark, root))


def reading_redundancy_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return reading_redundancy(tables.reading_payloads(spark, root))


def station_completeness_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return station_completeness_daily(_readings(spark, root))


def reporting_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    # The gap scan reads its rows in several branches; store the two columns once.
    return reporting_gaps(session.stored(_readings(spark, root).select("station_id", "ts")))


def station_freshness_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return station_freshness(tables.stations(spark, root), _readings(spark, root), as_of)


def arrival_lag_stats_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return arrival_lag_stats(tables.reading_payloads(spark, root))


def unregistered_stations_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return unregistered_stations(tables.stations(spark, root), {
        "reading_payloads": tables.reading_payloads(spark, root),
        "observation_payloads": tables.observation_payloads(spark, root),
        "archive_rows": tables.archive_rows(spark, root),
    })


def unknown_metric_fields_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return unknown_metric_fields(tables.reading_payloads(spark, root))


def late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return late_arrivals(tables.reading_payloads(spark, root))


def station_monthly_uptime_job(spark: SparkSession, root: str) -> DataFrame:
    return station_monthly_uptime(tables.stations(spark, root), _readings(spark, root))


def archive_profile_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return archive_profile(typed_archive(tables.archive_rows(spark, root)))


def station_directory_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return station_directory(tables.stations(spark, root), tables.reading_payloads(spark, root))


def archive_feed_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return archive_feed_reconciliation(typed_archive(tables.archive_rows(spark, root)),
                                       observations(tables.observation_payloads(spark, root)))


def feed_cross_check_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return feed_cross_check(_readings(spark, root),
                            observations(tables.observation_payloads(spark, root)))


def dew_point_above_temperature_job(spark: SparkSession, root: str) -> DataFrame:
    return dew_point_above_temperature(_readings(spark, root))
