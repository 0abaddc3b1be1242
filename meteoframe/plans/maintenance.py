"""Which stations need a technician: sensor drift, lasting shifts and a daily
health score."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe import DEFAULT_ZONE, session
from meteoframe.functions.calendar import (
    local_date,
    local_midnight,
    quarter_hour_start,
    quarter_hours_in_local_day,
)
from meteoframe.plans.events import stuck_sensor_readings
from meteoframe.plans.network import neighbor_temperature_deviation
from meteoframe.plans.quality import METRIC_RANGES
from meteoframe.sources import tables
from meteoframe.sources.payloads import readings

_SECONDS_PER_30_DAYS = 30 * 86400


def _clean(name: str) -> Column:
    return F.lower(F.trim(name))


def temperature_swaps(changes: DataFrame) -> DataFrame:
    return changes.where((_clean("kind") == "sensor") & (_clean("metric") == "temperature_c"))


def temperature_sensor_drift(stations: DataFrame, changes: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Drift of each temperature sensor against its neighbours.

    A station's hours are split at its logged sensor swaps, so that a new
    sensor does not look like a jump of the old one. ``drift_c_per_30d`` is
    the least-squares slope of the hourly deviation; one hour has none.
    """
    deviation = neighbor_temperature_deviation(stations, readings_df, max_km=float("inf")).select(
        "station_id", "hour", "deviation_c")
    swaps = temperature_swaps(changes).groupBy("station_id").agg(F.collect_set("changed_at").alias("swaps"))
    sensor = F.coalesce(F.array_size(F.filter("swaps", lambda s: s <= F.col("hour"))), F.lit(0))
    # Months since 2020: small numbers keep the slope exact.
    months = (F.unix_seconds("hour") - 1_577_836_800) / _SECONDS_PER_30_DAYS
    return (
        deviation.join(swaps, "station_id", "left")
        .select("station_id", "hour", "deviation_c", months.alias("months"), sensor.alias("sensor_no"))
        .groupBy("station_id", "sensor_no")
        .agg(F.count(F.lit(1)).alias("hours"), F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
             F.avg("deviation_c").alias("mean_deviation_c"),
             F.when(F.count(F.lit(1)) > 1, F.regr_slope("deviation_c", "months")).alias("drift_c_per_30d"))
    )


def shift_periods(values: np.ndarray, penalty: float = 10.0, shortest: int = 7) -> list[int]:
    """First positions of the consecutive periods that minimize the squared
    distances to the periods' means plus ``penalty`` for each period."""
    n = len(values)
    values = values - values.mean()
    one, two = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values ** 2))
    cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(min(shortest, n), n + 1):
        begin = np.arange(max(1, end - shortest + 1))
        whole = cost[begin] + two[end] - two[begin] - (one[end] - one[begin]) ** 2 / (end - begin)
        start[end] = whole.argmin()
        cost[end] = whole[start[end]] + penalty
    starts, at = [], n
    while at:
        at = int(start[at])
        starts.append(at)
    return starts[::-1]


def temperature_shift_periods(stations: DataFrame, changes: DataFrame, readings_df: DataFrame, zone: str = DEFAULT_ZONE,
                              near_days: int = 7) -> DataFrame:
    """Each station's record cut where its temperature shifted lastingly against
    its neighbours, and whether a sensor swap within ``near_days`` explains it.

    A station's series has one value a day, so it is small whatever its rate.
    """
    deviation = neighbor_temperature_deviation(stations, readings_df, max_km=float("inf"))
    days = deviation.groupBy("station_id", local_date("hour", zone).alias("local_date")).agg(F.avg("deviation_c").alias("d"))

    def cut(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("local_date")
        starts = shift_periods(found.d.to_numpy())
        number = np.searchsorted(starts, np.arange(len(found)), "right")
        out = found.groupby(number).agg(station_id=("station_id", "first"), first_date=("local_date", "min"), last_date=("local_date", "max"),
                                        days=("d", "size"), mean_deviation_c=("d", "mean"))
        return out.assign(period_no=out.index, shift_c=out.mean_deviation_c.diff())

    periods = days.groupBy("station_id").applyInPandas(
        cut, "station_id bigint, period_no int, first_date date, last_date date, days bigint, mean_deviation_c double, shift_c double")
    swaps = temperature_swaps(changes).groupBy("station_id").agg(F.collect_set(local_date("changed_at", zone)).alias("swaps"))
    logged = F.coalesce(F.exists("swaps", lambda d: F.abs(F.date_diff(d, F.col("first_date"))) <= near_days), F.lit(False))
    return periods.join(swaps, "station_id", "left").select(*periods.columns, F.when(F.col("period_no") > 1, logged).alias("swap_logged"))


def service_days(stations: DataFrame, changes: DataFrame, first: str, last: str, zone: str) -> DataFrame:
    """station_id, local_date: the dates on which each station was in service,
    from the first that starts after its installation, without those that
    start while it is retired."""
    dates = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    log = (
        changes.where(_clean("kind").isin("retired", "returned"))
        .groupBy("station_id").agg(F.collect_list(F.struct("changed_at", "change_id", _clean("kind").alias("kind"))).alias("log"))
    )
    start = local_midnight("local_date", zone)
    latest = F.array_max(F.filter("log", lambda e: e.getField("changed_at") <= start)).getField("kind")
    return (
        stations.select("station_id", "installed_at").join(log, "station_id", "left")
        .select("station_id", "installed_at", "log", dates.alias("local_date"))
        .where((start >= F.col("installed_at")) & (F.coalesce(latest, F.lit("")) != "retired"))
        .select("station_id", "local_date")
    )


def station_health_score(stations: DataFrame, changes: DataFrame, readings_df: DataFrame,
                         first: str = "2024-01-01", last: str = "2024-10-30", zone: str = DEFAULT_ZONE) -> DataFrame:
    """One score from 0 to 100 per station and date in service.

    completeness (share of the date's quarter-hours with a reading) times the
    share of readings in range, the share outside stuck runs, and closeness to
    the neighbours' temperature (10 °C off or more scores 0). A silent date
    scores 0.
    """
    day = local_date("ts", zone).alias("local_date")
    outside = F.lit(0)
    for field, (lo, hi) in METRIC_RANGES.items():
        outside = outside + F.coalesce((~F.col(field).between(lo, hi)).cast("int"), F.lit(0))
    # Quarter-hours first: their number is small, whatever a station's rate.
    quarters = readings_df.groupBy("station_id", day, quarter_hour_start("ts").alias("quarter")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(outside > 0).alias("bad"))
    days = quarters.groupBy("station_id", "local_date").agg(
        F.count(F.lit(1)).alias("quarters"), F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    stuck = stuck_sensor_readings(readings_df).groupBy("station_id", day).agg(F.count(F.lit(1)).alias("stuck_n"))
    deviation = (
        neighbor_temperature_deviation(stations, readings_df, max_km=float("inf"))
        .groupBy("station_id", local_date("hour", zone).alias("local_date"))
        .agg(F.avg(F.abs("deviation_c")).alias("deviation"))
    )
    key = ["station_id", "local_date"]

    def share(part: str) -> Column:
        return F.coalesce(F.col(part) / F.col("n"), F.lit(0.0))

    parts = (
        service_days(stations, changes, first, last, zone)
        .join(days, key, "left").join(stuck, key, "left").join(deviation, key, "left")
        .select(*key, (F.coalesce("quarters", F.lit(0)) / quarter_hours_in_local_day("local_date", zone)).alias("completeness"),
                share("bad").alias("violations"), share("stuck_n").alias("stuck"), "deviation")
    )
    off = F.least(F.coalesce("deviation", F.lit(0.0)), F.lit(10.0)) / 10
    return parts.withColumn("score", 100 * F.col("completeness") * (1 - F.col("violations")) * (1 - F.col("stuck")) * (1 - off))


# Jobs over a folder of stored feed tables -------------------------------


def _inputs(spark: SparkSession, root: str):
    session.prepare(spark)
    return (tables.stations(spark, root), tables.station_changes(spark, root),
            session.stored(readings(tables.reading_payloads(spark, root))))


def temperature_sensor_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return temperature_sensor_drift(*_inputs(spark, root))


def station_health_score_job(spark: SparkSession, root: str) -> DataFrame:
    return station_health_score(*_inputs(spark, root))


def temperature_shift_periods_job(spark: SparkSession, root: str) -> DataFrame:
    return temperature_shift_periods(*_inputs(spark, root))
