"""Dashboard files of chosen devices, refreshed from the stored tables.

One device's owner need not wait for the whole network: the ingest jobs store
the feeds partitioned by station and month, and this job reads only the
partitions of the stations it refreshes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe import DEFAULT_AS_OF, DEFAULT_ZONE, session
from meteoframe.plans import ingest
from meteoframe.plans.hourly import hourly_snapshot
from meteoframe.plans.yearly import (
    parse_as_of,
    publish_yearly_reports,
    read_yearly_reports,
    yearly_report,
)
from meteoframe.schemas import (
    ARCHIVE_COLUMNS,
    HOURLY_COLUMNS,
    OBSERVATIONS_COLUMNS,
    READINGS_COLUMNS,
)
from meteoframe.sinks.writers import write_station_snapshot
from meteoframe.sources import tables

DEFAULT_DEVICES = ("0f5eed00a9c0ee07",)


def chosen_stations(stations: DataFrame, device_euis) -> DataFrame:
    """station_id and clean device_eui of every station with one of the ids."""
    device = F.upper(F.trim("device_eui"))
    return stations.select("station_id", device.alias("device_eui")).where(
        F.col("device_eui").isin([d.strip().upper() for d in device_euis]))


def refresh_devices(spark: SparkSession, stations: DataFrame, stored: str, out: str, device_euis,
                    as_of: str = DEFAULT_AS_OF, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Write both yearly reports and the hourly snapshot of the chosen devices.

    ``stored`` holds the tables ``archive``, ``observations`` and ``readings``
    that the ingest jobs wrote. The chosen stations come to the driver as
    literals, as many as the caller's devices have, so that the scans skip all
    other partitions. Files of other stations stay untouched.
    """
    chosen = chosen_stations(stations, device_euis)
    ids = [r.station_id for r in chosen.collect()]
    archive = ingest.load_stored(spark, f"{stored}/archive", ARCHIVE_COLUMNS, ids)
    observations = ingest.load_stored(spark, f"{stored}/observations", OBSERVATIONS_COLUMNS, ids)
    this_month = ingest.load_stored(spark, f"{stored}/readings", READINGS_COLUMNS, ids,
                                    [parse_as_of(as_of).strftime("%Y-%m")])
    report = publish_yearly_reports(yearly_report(archive, observations, as_of, zone), out)
    write_station_snapshot(hourly_snapshot(this_month, as_of), f"{out}/hourly", HOURLY_COLUMNS[1:])
    # A chosen station without data has no report; one left from an earlier
    # run is not part of this result.
    refreshed = chosen.join(report.select("station_id").distinct(), "station_id", "left_semi")
    rows = read_yearly_reports(spark, out).join(refreshed, "station_id")
    return rows.select("station_id", "device_eui", *[c for c in report.columns if c != "station_id"])


def station_dashboard_refresh_job(spark: SparkSession, root: str, device_euis=DEFAULT_DEVICES,
                                  as_of: str = DEFAULT_AS_OF, stored: str | None = None,
                                  out: str | None = None) -> DataFrame:
    """Refresh the chosen devices from the tables at ``stored``, which are
    ingested first if no folder is given."""
    session.prepare(spark)
    if stored is None:
        stored = session.fresh_output(spark, "stored_tables")
        ingest.ingest_archive_job(spark, root, stored)
        ingest.ingest_observation_payloads_job(spark, root, f"{stored}/observations")
        ingest.ingest_reading_payloads_job(spark, root, f"{stored}/readings")
    out = out or session.fresh_output(spark, "station_dashboard_refresh")
    return refresh_devices(spark, tables.stations(spark, root), stored, out, device_euis, as_of)
