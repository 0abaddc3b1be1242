"""Events in each station's reading sequence: frozen sensors, spikes, rain
events, rolling rainfall, interpolated gaps and feed alignment.

All ordered scans go through :mod:`meteoframe.operators.sequence`, which
partitions by (station, day) and stitches days together, so a station with
a very high reading rate is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe import session
from meteoframe.functions.calendar import quarter_hour_start
from meteoframe.functions.units import tips_to_inches
from meteoframe.operators.sequence import carry_forward, with_halo, with_previous
from meteoframe.sources import tables
from meteoframe.sources.payloads import observations, readings

_MINUTE_US = 60_000_000


def _minutes_between(later: str, earlier: str):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / _MINUTE_US


def same_value_runs(readings_df: DataFrame) -> DataFrame:
    """Readings with a temperature and the start of their run of one value.

    A run starts where the value differs from the previous reading's; the
    start is carried forward to every reading of the run.
    """
    temps = readings_df.where(F.col("temperature_c").isNotNull()).select(
        "station_id", "ts", "temperature_c")
    paired = with_previous(temps, ["temperature_c"])
    starts = paired.withColumn(
        "start", F.when(F.col("prev_ts").isNull()
                        | (F.col("prev_temperature_c") != F.col("temperature_c")), F.col("ts")))
    return carry_forward(starts, "start", "run_start")


def stuck_sensor_runs(readings_df: DataFrame, min_readings: int = 8) -> DataFrame:
    """Maximal runs of consecutive non-null temperatures with one value, a
    keyed aggregate on (station, run_start)."""
    return (
        same_value_runs(readings_df).groupBy("station_id", "run_start")
        .agg(F.max("ts").alias("run_end"), F.count(F.lit(1)).alias("readings"),
             F.first("temperature_c").alias("temperature_c"))
        .where(F.col("readings") >= min_readings)
        .select("station_id", "run_start", "run_end", "readings", "temperature_c")
    )


def stuck_sensor_readings(readings_df: DataFrame, min_readings: int = 8) -> DataFrame:
    """station_id, ts of every reading in a run of :func:`stuck_sensor_runs`."""
    runs = session.stored(same_value_runs(readings_df).select("station_id", "ts", "run_start"))
    long = runs.groupBy("station_id", "run_start").count().where(F.col("count") >= min_readings)
    return runs.join(long, ["station_id", "run_start"], "left_semi").select("station_id", "ts")


def temperature_spikes(readings_df: DataFrame, max_minutes: float = 30.0,
                       min_jump_c: float = 10.0) -> DataFrame:
    temps = readings_df.where(F.col("temperature_c").isNotNull()).select(
        "station_id", "ts", "temperature_c")
    paired = with_previous(temps, ["temperature_c"])
    delta = F.col("temperature_c") - F.col("prev_temperature_c")
    return (
        paired.where(F.col("prev_ts").isNotNull()
                     & (_minutes_between("ts", "prev_ts") <= max_minutes)
                     & (F.abs(delta) > min_jump_c))
        .select("station_id", "ts", "prev_ts", F.col("prev_temperature_c").alias("prev_temp_c"),
                F.col("temperature_c").alias("temp_c"), delta.alias("delta_c"))
    )


def rain_event_sessions(wet: DataFrame, dry_hours: int = 6) -> DataFrame:
    """Wet readings (station_id, ts, rainfall_in) with their event's start:
    a reading opens an event when it comes ``dry_hours`` or more after the
    previous wet reading of its station."""
    paired = with_previous(wet, ["rainfall_in"])
    opens = F.col("prev_ts").isNull() | (_minutes_between("ts", "prev_ts") >= dry_hours * 60)
    return carry_forward(paired.withColumn("start", F.when(opens, F.col("ts"))),
                         "start", "event_start")


def rain_events(readings_df: DataFrame, dry_hours: int = 6) -> DataFrame:
    wet = readings_df.where(F.col("rainfall_in") > 0).select("station_id", "ts", "rainfall_in")
    sessions = rain_event_sessions(wet, dry_hours)
    return (
        sessions.groupBy("station_id", "event_start")
        .agg(F.max("ts").alias("event_end"), F.count(F.lit(1)).alias("wet_readings"),
             tips_to_inches(F.sum("rainfall_in")).alias("total_in"),
             tips_to_inches(F.max("rainfall_in")).alias("peak_in"))
    )


def merge_events(events: DataFrame, dry_hours: int = 6) -> DataFrame:
    """Rain events found in separate sets of readings, joined where less than
    ``dry_hours`` lie between them.

    Events of one set are ``dry_hours`` apart, so a station's window holds a
    few rows a day however often it reports.
    """
    by_start = Window.partitionBy("station_id").orderBy("event_start", "event_end")
    events = events.withColumn("reached", F.max("event_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)))
    opens = F.col("reached").isNull() | (_minutes_between("event_start", "reached") >= dry_hours * 60)
    return (
        events.withColumn("event", F.sum(opens.cast("int")).over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("station_id", "event")
        .agg(F.min("event_start").alias("event_start"), F.max("event_end").alias("event_end"),
             F.sum("wet_readings").alias("wet_readings"), F.sum("total_in").alias("total_in"),
             F.max("peak_in").alias("peak_in"))
        .drop("event")
    )


def rolling_24h_rainfall(readings_df: DataFrame) -> DataFrame:
    """Rain over (ts − 24 h, ts] at every reading.

    Each reading is also copied into the next day's bucket, so the 24-hour
    range frame runs inside one (station, day) partition.
    """
    base = readings_df.select("station_id", "ts", "rainfall_in")
    haloed = with_halo(base)
    w = (Window.partitionBy("station_id", "bucket").orderBy(F.unix_micros("ts"))
         .rangeBetween(-(24 * 60 * _MINUTE_US - 1), 0))
    summed = haloed.withColumn("rain", F.sum("rainfall_in").over(w))
    return summed.where(~F.col("is_halo")).select(
        "station_id", "ts", tips_to_inches(F.coalesce("rain", F.lit(0.0))).alias("rain_24h_in"))


def gap_fill_interpolation(readings_df: DataFrame, max_gap_minutes: float = 60.0) -> DataFrame:
    """A 15-minute temperature grid per station with short holes interpolated.

    Grid points run from the quarter-hour floor of the station's first to its
    last reading with a temperature, generated day by day. Only readings that
    sit on the grid give values. These and the grid
    points are merged into one sequence; the nearest reading before and
    after each point are carried to it from both directions.
    """
    temps = readings_df.where(F.col("temperature_c").isNotNull()).select(
        "station_id", "ts", "temperature_c")
    span = temps.groupBy("station_id").agg(
        quarter_hour_start(F.min("ts")).alias("first_q"), F.max("ts").alias("last_ts"))
    days = span.select(
        "station_id", "first_q", "last_ts",
        F.explode(F.sequence(F.date_trunc("day", "first_q"), F.date_trunc("day", "last_ts"),
                             F.expr("INTERVAL 1 DAY"))).alias("day"))
    grid = days.select(
        "station_id", "first_q", "last_ts",
        F.explode(F.sequence(F.col("day"), F.col("day") + F.expr("INTERVAL 1425 MINUTES"),
                             F.expr("INTERVAL 15 MINUTES"))).alias("ts"),
    ).where((F.col("ts") >= F.col("first_q")) & (F.col("ts") <= F.col("last_ts"))).select(
        "station_id", "ts")
    point = F.struct(F.col("ts").alias("at"), F.col("temperature_c").alias("t"))
    merged = (
        temps.where(F.col("ts") == quarter_hour_start("ts")).select("station_id", "ts", point.alias("r"), F.lit(0).alias("kind"))
        .unionByName(grid.select("station_id", "ts", F.lit(None).cast(temps.select(point.alias("r"))
                                 .schema["r"].dataType).alias("r"), F.lit(1).alias("kind")))
    )
    before = carry_forward(merged, "r", "before", order=["ts", "kind"])
    both = carry_forward(before, "r", "after", order=["ts", "kind"], reverse=True)
    on_grid = both.where(F.col("kind") == 1)
    b, a = F.col("before"), F.col("after")
    exact = b.isNotNull() & (b.getField("at") == F.col("ts"))
    span_min = (F.unix_micros(a.getField("at")) - F.unix_micros(b.getField("at"))) / _MINUTE_US
    fraction = (F.unix_micros("ts") - F.unix_micros(b.getField("at"))) / \
        (F.unix_micros(a.getField("at")) - F.unix_micros(b.getField("at")))
    interpolated = b.getField("t") + (a.getField("t") - b.getField("t")) * fraction
    can_fill = b.isNotNull() & a.isNotNull() & (span_min <= max_gap_minutes)
    return on_grid.select(
        "station_id", "ts",
        F.when(exact, b.getField("t")).when(can_fill, interpolated).alias("temperature_c"),
        (~exact & can_fill).alias("filled"),
    )


def feed_asof_alignment(observations_df: DataFrame, readings_df: DataFrame,
                        tolerance_minutes: float = 30.0) -> DataFrame:
    """Each observation with the station's latest reading at or before it,
    no more than ``tolerance_minutes`` earlier.

    Observations and readings are merged into one ordered sequence (readings
    first at equal instants) and the latest reading is carried forward, an
    as-of join without pairing rows.
    """
    reading = F.struct(F.col("ts").alias("at"), F.col("temperature_c").alias("temp"),
                       F.col("humidity_percent").alias("humidity"))
    r = readings_df.select("station_id", "ts", reading.alias("r"), F.lit(0).alias("kind"),
                           F.lit(None).cast("double").alias("temperature"),
                           F.lit(None).cast("double").alias("rainfall"))
    o = observations_df.select("station_id", "ts", F.lit(None).cast(r.schema["r"].dataType).alias("r"),
                               F.lit(1).alias("kind"), "temperature", "rainfall")
    merged = carry_forward(r.unionByName(o), "r", "latest", order=["ts", "kind"])
    latest = F.col("latest")
    close = latest.isNotNull() & (_minutes_between("ts", "latest.at") <= tolerance_minutes)
    return merged.where(F.col("kind") == 1).select(
        "station_id", "ts", "temperature", "rainfall",
        F.when(close, latest.getField("at")).alias("reading_ts"),
        F.when(close, latest.getField("temp")).alias("reading_temp_c"),
        F.when(close, latest.getField("humidity")).alias("humidity_percent"),
    )


# Jobs over a folder of stored feed tables -------------------------------


def _readings(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return readings(tables.reading_payloads(spark, root))


def _temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Readings with a temperature, stored once: the sequence operators read
    them in several branches."""
    r = _readings(spark, root)
    return session.stored(r.where(F.col("temperature_c").isNotNull())
                          .select("station_id", "ts", "temperature_c"))


def stuck_sensor_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return stuck_sensor_runs(_temperatures(spark, root))


def temperature_spikes_job(spark: SparkSession, root: str) -> DataFrame:
    return temperature_spikes(_temperatures(spark, root))


def rain_events_job(spark: SparkSession, root: str) -> DataFrame:
    r = _readings(spark, root)
    wet = session.stored(r.where(F.col("rainfall_in") > 0).select("station_id", "ts", "rainfall_in"))
    return rain_events(wet)


def rolling_24h_rainfall_job(spark: SparkSession, root: str) -> DataFrame:
    return rolling_24h_rainfall(_readings(spark, root))


def gap_fill_interpolation_job(spark: SparkSession, root: str) -> DataFrame:
    return gap_fill_interpolation(_temperatures(spark, root))


def feed_asof_alignment_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    obs = observations(tables.observation_payloads(spark, root))
    r = _readings(spark, root)
    return feed_asof_alignment(
        session.stored(obs.select("station_id", "ts", "temperature", "rainfall")),
        session.stored(r.select("station_id", "ts", "temperature_c", "humidity_percent")))
