"""Structured Streaming jobs over arriving payload files.

Payload rows (``payload_id``, ``station_id``, ``fetched_at``, ``file_path``,
``body``) arrive as files in fetch order. Every job is a ``foreachBatch``
handler that

1. flattens the micro-batch's bodies into entries,
2. adds the readings it had not seen to an append-only table
   (see :mod:`meteoframe.streaming.tables`),
3. recomputes its outputs only for the keys the batch touched, with the same
   batch operators the backfills use, and adds those too.

A replayed micro-batch writes the same rows again, so a stream restarted from
its checkpoint reaches the same tables as one that never stopped. Copies are
ranked by their fetch order rather than by arrival inside a micro-batch, which
is why the jobs do not rely on streaming de-duplication (it keeps an arbitrary
copy among those of one micro-batch).

Lateness: a live summary counts a reading only if its payload was fetched
before the end of the reading's UTC hour (or local day) plus a grace period.
The rule is applied per row on ``fetched_at``, so results do not depend on
how arrivals are cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoframe import DEFAULT_AS_OF, DEFAULT_ZONE, session
from meteoframe.functions.calendar import hour_start, local_date, local_midnight
from meteoframe.functions.units import tips_to_inches
from meteoframe.operators.daily import calendar_day_history
from meteoframe.operators.hourly import conditions, hourly_rollup
from meteoframe.plans.events import merge_events, rain_events
from meteoframe.plans.yearly import (
    current_days,
    publish_yearly_reports,
    read_yearly_reports,
    yearly_report_from_days,
    yearly_report_from_history,
)
from meteoframe.schemas import (
    HOURLY_COLUMNS,
    METRIC_FIELDS,
    METRIC_NAMES,
    OBSERVATION_VALUE,
    PAYLOAD_COLUMNS,
    READING_VALUE,
    READINGS_COLUMNS,
)
from meteoframe.sinks.writers import write_station_snapshot
from meteoframe.sources.payloads import keep_first, latest_with_copy_order, payload_entries
from meteoframe.streaming.tables import (
    last_version,
    newest,
    read_batches,
    write_batch,
)

PAYLOAD_SCHEMA = ("payload_id bigint, station_id bigint, fetched_at timestamp, file_path string, "
                  "body string")


def _doubles(names) -> str:
    return ", ".join(f"{n} double" for n in names)


_COPY_ORDER = "payload_id bigint, fetched_at timestamp, file_path string, pos int"
_READINGS = f"station_id bigint, ts timestamp, {_doubles(METRIC_FIELDS)}, {_COPY_ORDER}"
_OBSERVATIONS = f"station_id bigint, ts timestamp, temperature double, rainfall double, {_COPY_ORDER}"
_HOURS = f"station_id bigint, timestamp string, {_doubles(METRIC_NAMES)}"
_DAYS = ("station_id bigint, readings bigint, temp_min_c double, temp_max_c double, "
         "temp_avg_c double, rainfall_in double")
_OBSERVED_DAYS = "station_id bigint, min_c double, max_c double, avg_c double, rain_tips double, observations bigint"
_EVENTS = ("station_id bigint, event_start timestamp, event_end timestamp, wet_readings bigint, "
           "total_in double, peak_in double")


def payload_stream(spark: SparkSession, source: str, files_per_batch: int | None = 1) -> DataFrame:
    """Payload files under ``source`` as a stream, oldest file first; with
    ``None``, all files that have arrived make one micro-batch."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).select(*PAYLOAD_COLUMNS)


def _start(stream: DataFrame, value_schema, handler, checkpoint: str, name: str,
           available_now: bool = True) -> StreamingQuery:
    """Run ``handler`` on each micro-batch's entries, parsed once.

    By default the query processes what has arrived and stops (an
    incremental run per schedule); with ``available_now=False`` it keeps
    polling for new files.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        entries = payload_entries(batch, value_schema).persist()
        try:
            handler(entries, batch_id)
        finally:
            entries.unpersist()

    writer = (stream.writeStream.queryName(name)
              .option("checkpointLocation", checkpoint).foreachBatch(run))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _utc_day() -> Column:
    return local_date("ts", "UTC")


def hour_deadline(grace_hours: int = 2) -> Column:
    """End of the reading's UTC hour plus the grace period."""
    return hour_start("ts") + F.expr(f"INTERVAL {1 + grace_hours} HOURS")


def local_day_deadline(zone: str, grace_hours: int = 2) -> Column:
    """End of the reading's local day plus the grace period."""
    return local_midnight(F.date_add(local_date("ts", zone), 1), zone) + \
        F.expr(f"INTERVAL {grace_hours} HOURS")


def counted(entries: DataFrame, deadline: Column) -> DataFrame:
    return entries.where(F.col("fetched_at") < deadline)


def _add_unseen(entries: DataFrame, fields, day: Column, path: str, batch_id: int) -> DataFrame:
    """Store the readings that no earlier batch had, each with its first copy.

    Returns all stored readings of the days that ``entries`` touch; the new
    ones carry this ``batch_id``. Only the list of days, bounded by the
    calendar, comes to the driver.
    """
    spark = entries.sparkSession
    columns = f"station_id bigint, ts timestamp, {_doubles(fields)}, payload_id bigint"
    first = keep_first(entries, fields).withColumn("day", day)
    days = [r.day for r in entries.select(day.alias("day")).distinct().collect()]
    seen = read_batches(spark, path, columns, days).where(F.col("batch") < batch_id)
    write_batch(first.join(seen, ["station_id", "ts"], "left_anti"), path, batch_id)
    return read_batches(spark, path, columns, days)


# Ingestion: latest copy wins ------------------------------------------------


def start_reading_ingest(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Continuously merge arriving reading payloads into the readings table.

    The table keeps each batch's latest copies with their fetch order;
    :func:`read_readings` shows the latest of all.
    """
    def handle(entries: DataFrame, batch_id: int) -> None:
        latest = latest_with_copy_order(entries, METRIC_FIELDS)
        write_batch(latest.withColumn("day", _utc_day()), table, batch_id)

    return _start(stream, READING_VALUE, handle, checkpoint, "reading_ingest")


def read_readings(spark: SparkSession, table: str) -> DataFrame:
    copies = read_batches(spark, table, _READINGS)
    return latest_with_copy_order(copies, METRIC_FIELDS).select(*READINGS_COLUMNS)


# Live hourly conditions: first counted copy wins ----------------------------


def start_hourly_summary(stream: DataFrame, out: str, checkpoint: str, grace_hours: int = 2,
                         snapshot_json: str | None = None) -> StreamingQuery:
    """Hourly conditions updated while each hour is open.

    Tables under ``out``: ``copies`` (first counted copy per station and
    instant) and ``hourly`` (a row per station and hour from every batch that
    added readings to that hour; the last one counts). With ``snapshot_json``
    each station's newest hour is also published as one JSON object, whenever
    a batch changes it.
    """
    hourly_path = f"{out}/hourly"

    def handle(entries: DataFrame, batch_id: int) -> None:
        stored = _add_unseen(counted(entries, hour_deadline(grace_hours)), METRIC_FIELDS, _utc_day(),
                             f"{out}/copies", batch_id).withColumn("hour", hour_start("ts"))
        touched = stored.where(F.col("batch") == batch_id).select("station_id", "hour").distinct()
        hours = conditions(hourly_rollup(stored.join(touched, ["station_id", "hour"], "left_semi")))
        write_batch(hours.select(*HOURLY_COLUMNS, F.to_date("hour").alias("day")), hourly_path, batch_id)
        if snapshot_json:
            write_station_snapshot(_changed_snapshots(entries.sparkSession, hourly_path, batch_id),
                                   snapshot_json, HOURLY_COLUMNS[1:])

    return _start(stream, READING_VALUE, handle, checkpoint, "hourly_summary")


def _changed_snapshots(spark: SparkSession, hourly_path: str, batch_id: int) -> DataFrame:
    """The newest hour of each station for which this batch wrote that hour.

    An hour newer than the batch's own lies on one of its days or later, so
    older days are not read.
    """
    hours = read_batches(spark, hourly_path, _HOURS)
    first_day = hours.where(F.col("batch") == batch_id).agg(F.min("day")).first()[0]
    recent = hours.where(F.col("day") >= F.lit(first_day))
    return newest(recent, ["station_id"], "timestamp", "batch").where(F.col("batch") == batch_id)


def read_hourly_summary(spark: SparkSession, out: str) -> DataFrame:
    hours = read_batches(spark, f"{out}/hourly", _HOURS)
    return newest(hours, ["station_id", "timestamp"], "batch").select(*HOURLY_COLUMNS)


def read_latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    hours = read_batches(spark, f"{out}/hourly", _HOURS)
    return newest(hours, ["station_id"], "timestamp", "batch").select(*HOURLY_COLUMNS)


# Running daily statistics ----------------------------------------------------


def start_daily_station_stats(stream: DataFrame, out: str, checkpoint: str,
                              zone: str = DEFAULT_ZONE, grace_hours: int = 2) -> StreamingQuery:
    """Per station and local day: readings, temperature range and mean,
    rainfall in inches; rows updated while the day is open."""
    def handle(entries: DataFrame, batch_id: int) -> None:
        stored = _add_unseen(counted(entries, local_day_deadline(zone, grace_hours)),
                             ("temperature_c", "rainfall_in"), local_date("ts", zone),
                             f"{out}/copies", batch_id)
        touched = stored.where(F.col("batch") == batch_id).select("station_id", "day").distinct()
        stats = stored.join(touched, ["station_id", "day"], "left_semi").groupBy("station_id", "day").agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("temperature_c").alias("temp_min_c"),
            F.max("temperature_c").alias("temp_max_c"),
            F.avg("temperature_c").alias("temp_avg_c"),
            tips_to_inches(F.coalesce(F.sum("rainfall_in"), F.lit(0.0))).alias("rainfall_in"),
        )
        write_batch(stats, f"{out}/daily", batch_id)

    return _start(stream, READING_VALUE, handle, checkpoint, "daily_station_stats")


def read_daily_station_stats(spark: SparkSession, out: str) -> DataFrame:
    days = newest(read_batches(spark, f"{out}/daily", _DAYS), ["station_id", "day"], "batch")
    return days.select("station_id", F.col("day").alias("local_date"), "readings", "temp_min_c",
                       "temp_max_c", "temp_avg_c", "rainfall_in")


# Rain events -----------------------------------------------------------------


def start_rain_events(stream: DataFrame, out: str, checkpoint: str, dry_hours: int = 6,
                      grace_hours: int = 2) -> StreamingQuery:
    """Rain events (wet readings less than ``dry_hours`` apart) per station,
    each emitted once, when no counted reading can extend it any more.

    ``events`` holds what was emitted. Events still open are the only state
    besides the readings seen: each batch joins its new wet readings to those
    of the batch before and stores the ones that stay open as ``open/batch=N``.
    That folder is written last, so it also marks the batch's events complete.
    """
    gap = F.expr(f"INTERVAL {dry_hours} HOURS")

    def handle(entries: DataFrame, batch_id: int) -> None:
        spark = entries.sparkSession
        stored = _add_unseen(counted(entries, hour_deadline(grace_hours)), ("rainfall_in",), _utc_day(),
                             f"{out}/copies", batch_id)
        events = rain_events(stored.where(F.col("batch") == batch_id), dry_hours)
        if batch_id > 0:
            before = spark.read.schema(_EVENTS).parquet(f"{out}/open/batch={batch_id - 1}")
            events = merge_events(events.unionByName(before), dry_hours)
        final_at = F.date_trunc("hour", F.col("event_end") + gap) + F.expr(f"INTERVAL {1 + grace_hours} HOURS")
        clock = entries.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
        closed = F.coalesce(F.unix_micros(final_at) <= F.lit(clock), F.lit(False))
        events = session.stored(events.withColumn("closed", closed))
        write_batch(events.where("closed").drop("closed").withColumn("day", F.to_date("event_start")),
                    f"{out}/events", batch_id)
        events.where("NOT closed").drop("closed").write.mode("overwrite").parquet(f"{out}/open/batch={batch_id}")

    return _start(stream, READING_VALUE, handle, checkpoint, "rain_events")


def read_rain_events(spark: SparkSession, out: str) -> DataFrame:
    """All emitted events and those still open."""
    last = last_version(spark, f"{out}/open")
    events = read_batches(spark, f"{out}/events", _EVENTS)
    if last is not None:
        still_open = spark.read.schema(_EVENTS).parquet(f"{out}/open/batch={last}")
        events = events.where(F.col("batch") <= last).drop("day", "batch").unionByName(still_open)
    return events.select("station_id", "event_start", "event_end", "wet_readings", "total_in")


# Yearly reports refreshed from arriving observations -------------------------


def start_daily_refresh(stream: DataFrame, archive: DataFrame, out: str, checkpoint: str,
                        as_of: str = DEFAULT_AS_OF, zone: str = DEFAULT_ZONE) -> StreamingQuery:
    """Keep both yearly reports current as observation payloads arrive.

    The archive is reduced to its calendar days once, when the job first
    starts, and every station's report is published from it. ``observations``
    keeps each batch's latest copies by local day, and ``daily`` the figures of
    every station and day. A batch reads the observations of its own
    station-days only, replaces their figures, and republishes the reports of
    the stations it touched from the figures.
    """
    history_path, reports = f"{out}/history", f"{out}/reports"
    spark = stream.sparkSession
    history = calendar_day_history(archive, zone)
    columns = history.schema
    # Written last, the stored history marks the first publication complete.
    if not session.path_exists(spark, f"{history_path}/_SUCCESS"):
        history = session.stored(history)
        nothing_yet = spark.createDataFrame([], _OBSERVATIONS)
        publish_yearly_reports(yearly_report_from_history(history, nothing_yet, as_of, zone), reports)
        history.write.mode("overwrite").parquet(history_path)
    values = ("temperature", "rainfall")

    def handle(entries: DataFrame, batch_id: int) -> None:
        spark = entries.sparkSession
        latest = latest_with_copy_order(entries, values).withColumn("day", local_date("ts", zone))
        write_batch(latest, f"{out}/observations", batch_id)
        touched = latest.select("station_id", "day").distinct()
        copies = read_batches(spark, f"{out}/observations", _OBSERVATIONS, [r.day for r in touched.select("day").distinct().collect()])
        again = latest_with_copy_order(copies.join(touched, ["station_id", "day"], "left_semi"), values)
        write_batch(current_days(again, as_of, zone).withColumnRenamed("local_date", "day"), f"{out}/daily", batch_id)
        stations = touched.select("station_id").distinct()
        days = newest(read_batches(spark, f"{out}/daily", _OBSERVED_DAYS).join(stations, "station_id", "left_semi"), ["station_id", "day"], "batch")
        past = spark.read.schema(columns).parquet(history_path).join(stations, "station_id", "left_semi")
        publish_yearly_reports(yearly_report_from_days(past, days.withColumnRenamed("day", "local_date"), as_of, zone), reports)

    return _start(stream, OBSERVATION_VALUE, handle, checkpoint, "daily_refresh")


def read_daily_refresh(spark: SparkSession, out: str) -> DataFrame:
    return read_yearly_reports(spark, f"{out}/reports")
