"""Per-day and per-calendar-day aggregates of observations and history.

All of them are keyed aggregates (partial aggregation on the map side, one
shuffle of already-reduced rows), so a station holding a large share of the
rows costs no more than its number of distinct days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.functions.calendar import local_date
from meteoframe.functions.units import celsius_to_fahrenheit, round_half_even, tips_to_inches


def with_local_date(df: DataFrame, zone: str, ts: str = "ts") -> DataFrame:
    return df.withColumn("local_date", local_date(ts, zone))


def observation_days(observations: DataFrame, zone: str, *more: str) -> DataFrame:
    """station_id, local_date, min_c, max_c, avg_c, rain_tips, observations; one
    row for each day, or for each day and value of the columns ``more``.

    ``rain_tips`` is the day's rainfall sum with absent values adding 0, so
    a day with observations but no rainfall value gives 0.
    """
    return (
        with_local_date(observations, zone)
        .groupBy("station_id", "local_date", *more)
        .agg(
            F.min("temperature").alias("min_c"),
            F.max("temperature").alias("max_c"),
            F.avg("temperature").alias("avg_c"),
            F.coalesce(F.sum("rainfall"), F.lit(0.0)).alias("rain_tips"),
            F.count(F.lit(1)).alias("observations"),
        )
    )


def calendar_day_history(archive: DataFrame, zone: str) -> DataFrame:
    """Per station and local (month, day) over all archive years.

    station_id, month, day, hist_min_c, hist_max_c, hist_avg_c (mean weights
    readings, not years), hist_avg_rainfall (mean per reading, raw units),
    hist_rows. Repeated archive lines count each time.
    """
    d = local_date("ts", zone)
    return (
        archive.select("station_id", "temperature", "rainfall", F.month(d).alias("month"),
                       F.dayofmonth(d).alias("day"))
        .groupBy("station_id", "month", "day")
        .agg(
            F.min("temperature").alias("hist_min_c"),
            F.max("temperature").alias("hist_max_c"),
            F.avg("temperature").alias("hist_avg_c"),
            F.avg("rainfall").alias("hist_avg_rainfall"),
            F.count(F.lit(1)).alias("hist_rows"),
        )
    )


def fahrenheit_2(col) -> F.Column:
    """°C → °F, two decimals, half to even."""
    return round_half_even(celsius_to_fahrenheit(col), 2)


def inches_2(col) -> F.Column:
    """Gauge tips → inches, two decimals, half to even."""
    return round_half_even(tips_to_inches(col), 2)


def running_total(value: str, partition: list[str], order: str) -> F.Column:
    """Cumulative sum of already-rounded values in exact decimal arithmetic, so
    0.1 + 0.2 gives 0.3; NULL where the value itself is NULL.

    Callers partition by station and year, so one window partition never
    holds more than 366 rows.
    """
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.col(value).cast("decimal(20,2)")).over(w).cast("double")
    return F.when(F.col(value).isNotNull(), total)
