"""Yearly dashboard reports: every day of the reporting year against history.

The reporting year is the local year (in ``zone``) of ``as_of``. History is
the typed archive over all of its years; current data are observations from
local 1 January of that year up to, not including, ``as_of``. Every station
with history or current data gets one row per date of the year, future dates
included, so charts always span the full year.

Historical columns are aggregated per calendar (month, day) over every
archive year: minimum and maximum are all-time records, the mean weights
readings rather than years, and ``hist_avg_rainfall`` is a mean *per
reading* in raw gauge units. It is therefore not comparable with
``daily_rainfall``, a daily total in inches; dashboards show it as the
historical per-reading intensity. 29 February's history only shows in leap
years.
"""

from __future__ import annotations

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe import DEFAULT_AS_OF, DEFAULT_ZONE, session
from meteoframe.functions.calendar import local_date
from meteoframe.operators.daily import (
    calendar_day_history,
    fahrenheit_2,
    inches_2,
    observation_days,
    running_total,
)
from meteoframe.schemas import RAINFALL_REPORT_COLUMNS, TEMPERATURE_REPORT_COLUMNS
from meteoframe.sinks.writers import write_station_csv
from meteoframe.sources import tables
from meteoframe.sources.archive import typed_archive
from meteoframe.sources.payloads import observations as flatten_observations


def parse_as_of(as_of: str) -> datetime:
    text = as_of.strip().replace(" ", "T")
    if text.endswith("Z"):
        text = text[:-1] + "+00:00"
    moment = datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def reporting_year(as_of: str, zone: str = DEFAULT_ZONE) -> tuple[int, datetime, datetime]:
    """(year, first instant of local 1 January, as_of) as UTC datetimes."""
    moment = parse_as_of(as_of)
    year = moment.astimezone(ZoneInfo(zone)).year
    start = datetime(year, 1, 1, tzinfo=ZoneInfo(zone)).astimezone(timezone.utc)
    return year, start, moment


def utc_literal(moment: datetime):
    """A UTC datetime as a timestamp literal, independent of the session zone."""
    return F.lit(moment.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def current_window(observations: DataFrame, as_of: str, zone: str) -> DataFrame:
    """Observations from local 1 January of the reporting year up to as_of.

    Bounds are literals, so the range reaches a Parquet scan as a pushed
    filter when observations come from the stored table.
    """
    _, start, end = reporting_year(as_of, zone)
    ts = F.col("ts")
    return observations.where((ts >= utc_literal(start)) & (ts < utc_literal(end)))


def dates_of(year: int) -> F.Column:
    """Every date of ``year`` as an array."""
    return F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)),
                      F.make_date(F.lit(year), F.lit(12), F.lit(31)),
                      F.expr("INTERVAL 1 DAY"))


def calendar_spine(station_ids: DataFrame, year: int) -> DataFrame:
    """station_id, Date, month, day: every date of ``year`` for every station row.

    A generator per station row rather than a join, so it never pairs rows.
    """
    return (
        station_ids.select("station_id", F.explode(dates_of(year)).alias("Date"))
        .select("station_id", "Date", F.month("Date").alias("month"), F.dayofmonth("Date").alias("day"))
    )


def temperature_climatology(archive: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Record low, record high and mean per station and calendar day, in °F."""
    hist = calendar_day_history(archive, zone)
    return hist.select(
        "station_id", "month", "day",
        fahrenheit_2("hist_min_c").alias("hist_min_temp"),
        fahrenheit_2("hist_max_c").alias("hist_max_temp"),
        fahrenheit_2("hist_avg_c").alias("hist_avg_temp"),
    )


def rainfall_climatology(archive: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Mean rainfall per reading per station and calendar day, raw units."""
    return calendar_day_history(archive, zone).select(
        "station_id", "month", "day", "hist_avg_rainfall")


def daily_temperature(observations: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily min, max and mean temperature in °F per station and local date."""
    return observation_days(observations, zone).select(
        "station_id", "local_date",
        fahrenheit_2("min_c").alias("cur_min_temp"),
        fahrenheit_2("max_c").alias("cur_max_temp"),
        fahrenheit_2("avg_c").alias("cur_avg_temp"),
    )


def daily_rainfall(observations: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily rainfall in inches and its running total within each local year."""
    days = observation_days(observations, zone).select(
        "station_id", "local_date", inches_2("rain_tips").alias("daily_rainfall"),
        F.year("local_date").alias("year"))
    return days.select(
        "station_id", "local_date", "daily_rainfall",
        running_total("daily_rainfall", ["station_id", "year"], "local_date").alias("running_total"),
    )


def yearly_report(archive: DataFrame, observations: DataFrame, as_of: str = DEFAULT_AS_OF,
                  zone: str = DEFAULT_ZONE) -> DataFrame:
    """Both yearly reports side by side, one row per station and date.

    station_id, Date, hist_min_temp, hist_max_temp, hist_avg_temp,
    cur_min_temp, cur_max_temp, cur_avg_temp, hist_avg_rainfall,
    daily_rainfall, running_total.

    History is reduced once per (station, month, day) and the current year
    once per (station, date); the two reduced tables are joined on their
    calendar-day key. Each station's joined days (at most 367 entries, one
    per calendar day) are then gathered into one map, and the station's
    dates of the year are generated against it. The whole report is thus one
    pipeline from one scan of each input: the set of stations is not
    computed in a second branch that would read and parse the inputs again.
    The running total reuses the station partitioning of that gathering
    step, so it adds no exchange.
    """
    return yearly_report_from_history(calendar_day_history(archive, zone), observations, as_of, zone)


def yearly_report_from_history(history: DataFrame, observations: DataFrame, as_of: str = DEFAULT_AS_OF,
                               zone: str = DEFAULT_ZONE) -> DataFrame:
    """:func:`yearly_report` from an archive already reduced by ``calendar_day_history``."""
    return yearly_report_from_days(history, current_days(observations, as_of, zone), as_of, zone)


def current_days(observations: DataFrame, as_of: str, zone: str) -> DataFrame:
    """The reporting year's observations so far, reduced by ``observation_days``."""
    return observation_days(current_window(observations, as_of, zone), zone)


def yearly_report_from_days(history: DataFrame, days: DataFrame, as_of: str = DEFAULT_AS_OF,
                            zone: str = DEFAULT_ZONE) -> DataFrame:
    """:func:`yearly_report` from inputs that are both reduced to days."""
    year, _, _ = reporting_year(as_of, zone)
    hist = history.select(
        "station_id", "month", "day",
        fahrenheit_2("hist_min_c").alias("hist_min_temp"),
        fahrenheit_2("hist_max_c").alias("hist_max_temp"),
        fahrenheit_2("hist_avg_c").alias("hist_avg_temp"),
        "hist_avg_rainfall",
    )
    cur = days.select(
        "station_id",
        F.month("local_date").alias("month"),
        F.dayofmonth("local_date").alias("day"),
        fahrenheit_2("min_c").alias("cur_min_temp"),
        fahrenheit_2("max_c").alias("cur_max_temp"),
        fahrenheit_2("avg_c").alias("cur_avg_temp"),
        inches_2("rain_tips").alias("daily_rainfall"),
    )
    values = ("hist_min_temp", "hist_max_temp", "hist_avg_temp", "cur_min_temp",
              "cur_max_temp", "cur_avg_temp", "hist_avg_rainfall", "daily_rainfall")
    by_station = (
        hist.join(cur, ["station_id", "month", "day"], "full")
        .groupBy("station_id")
        .agg(F.map_from_entries(F.collect_list(F.struct(
            (F.col("month") * 100 + F.col("day")).alias("k"),
            F.struct(*values).alias("v")))).alias("days"))
    )
    # Each date takes its own values before the explode, so that no row
    # carries the station's whole map.
    dated = F.transform(dates_of(year), lambda d: F.struct(
        d.alias("Date"), F.try_element_at("days", F.month(d) * 100 + F.dayofmonth(d)).alias("v")))
    joined = by_station.select("station_id", F.explode(dated).alias("d")).select("station_id", "d.Date", "d.v")
    return joined.select(
        "station_id", "Date",
        *[F.col("v").getField(c).alias(c) for c in values],
    ).select(
        "station_id", "Date",
        "hist_min_temp", "hist_max_temp", "hist_avg_temp",
        "cur_min_temp", "cur_max_temp", "cur_avg_temp",
        "hist_avg_rainfall", "daily_rainfall",
        running_total("daily_rainfall", ["station_id"], "Date").alias("running_total"),
    )


def temperature_summary(archive: DataFrame, observations: DataFrame, as_of: str = DEFAULT_AS_OF,
                        zone: str = DEFAULT_ZONE) -> DataFrame:
    return yearly_report(archive, observations, as_of, zone).select(
        "station_id", *TEMPERATURE_REPORT_COLUMNS)


def rainfall_summary(archive: DataFrame, observations: DataFrame, as_of: str = DEFAULT_AS_OF,
                     zone: str = DEFAULT_ZONE) -> DataFrame:
    return yearly_report(archive, observations, as_of, zone).select(
        "station_id", *RAINFALL_REPORT_COLUMNS)


def reporting_calendar(station_ids: DataFrame, as_of: str = DEFAULT_AS_OF,
                       zone: str = DEFAULT_ZONE) -> DataFrame:
    year, _, _ = reporting_year(as_of, zone)
    return calendar_spine(station_ids.select("station_id").distinct(), year)


# Jobs over a folder of stored feed tables -------------------------------


def _inputs(spark: SparkSession, root: str):
    session.prepare(spark)
    archive = typed_archive(tables.archive_rows(spark, root))
    obs = flatten_observations(tables.observation_payloads(spark, root))
    return archive, obs


def temperature_summary_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                            zone: str = DEFAULT_ZONE) -> DataFrame:
    archive, obs = _inputs(spark, root)
    return temperature_summary(archive, obs, as_of, zone)


def rainfall_summary_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                         zone: str = DEFAULT_ZONE) -> DataFrame:
    archive, obs = _inputs(spark, root)
    return rainfall_summary(archive, obs, as_of, zone)


def daily_temperature_job(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    session.prepare(spark)
    return daily_temperature(flatten_observations(tables.observation_payloads(spark, root)), zone)


def daily_rainfall_job(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    session.prepare(spark)
    return daily_rainfall(flatten_observations(tables.observation_payloads(spark, root)), zone)


def temperature_climatology_job(spark: SparkSession, root: str,
                                zone: str = DEFAULT_ZONE) -> DataFrame:
    session.prepare(spark)
    return temperature_climatology(typed_archive(tables.archive_rows(spark, root)), zone)


def rainfall_climatology_job(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    session.prepare(spark)
    return rainfall_climatology(typed_archive(tables.archive_rows(spark, root)), zone)


def reporting_calendar_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                           zone: str = DEFAULT_ZONE) -> DataFrame:
    session.prepare(spark)
    ids = (tables.archive_rows(spark, root).select("station_id")
           .union(tables.observation_payloads(spark, root).select("station_id")))
    return reporting_calendar(ids, as_of, zone)


def yearly_report_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                      zone: str = DEFAULT_ZONE) -> DataFrame:
    archive, obs = _inputs(spark, root)
    return yearly_report(archive, obs, as_of, zone)


__all__ = [
    "calendar_spine",
    "current_window",
    "daily_rainfall",
    "daily_temperature",
    "local_date",
    "rainfall_climatology",
    "rainfall_summary",
    "reporting_calendar",
    "reporting_year",
    "temperature_climatology",
    "temperature_summary",
    "yearly_report",
]


def publish_yearly_reports(report: DataFrame, out: str) -> DataFrame:
    """Write the temperature and rainfall reports as per-station CSV files;
    returns the stored report.

    The combined report is first materialized by a reliable checkpoint in
    the cluster's checkpoint folder, which cuts the lineage: both CSV writes
    read the stored rows instead of recomputing the aggregates, and a lost
    executor only reruns a cheap scan.
    """
    session.checkpoint_root(report.sparkSession)
    combined = report.checkpoint(eager=True)
    write_station_csv(combined, f"{out}/temperature_summary", TEMPERATURE_REPORT_COLUMNS)
    write_station_csv(combined, f"{out}/rainfall_summary", RAINFALL_REPORT_COLUMNS)
    return combined


def read_yearly_reports(spark: SparkSession, out: str) -> DataFrame:
    """Both published CSV reports joined back into one row per station and date."""
    temp_schema = ("Date date, hist_min_temp double, hist_max_temp double, hist_avg_temp double, "
                   "cur_min_temp double, cur_max_temp double, cur_avg_temp double, "
                   "station_id bigint")
    rain_schema = ("Date date, hist_avg_rainfall double, daily_rainfall double, "
                   "running_total double, station_id bigint")
    temp = spark.read.schema(temp_schema).option("header", "true").csv(f"{out}/temperature_summary")
    rain = spark.read.schema(rain_schema).option("header", "true").csv(f"{out}/rainfall_summary")
    return temp.join(rain, ["station_id", "Date"]).select(
        "station_id", *TEMPERATURE_REPORT_COLUMNS, *RAINFALL_REPORT_COLUMNS[1:])


def yearly_dashboard_refresh_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                                 zone: str = DEFAULT_ZONE, out: str | None = None) -> DataFrame:
    """Daily job: compute both yearly reports and publish them per station."""
    archive, obs = _inputs(spark, root)
    out = out or session.fresh_output(spark, "yearly_dashboard_refresh")
    publish_yearly_reports(yearly_report(archive, obs, as_of, zone), out)
    return read_yearly_reports(spark, out)
