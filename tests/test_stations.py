"""Snapshot history, archive rollover, device refresh, irrigation and maintenance."""

from __future__ import annotations

import json
import tempfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from conftest import assert_frames_match
from pyspark.sql import functions as F

from meteoframe.plans import devices, irrigation, maintenance, yearly
from meteoframe.schemas import METRIC_FIELDS

PAYLOADS = "payload_id long, station_id long, fetched_at timestamp, file_path string, body string"
READINGS = "station_id long, ts timestamp, " + ", ".join(f"{f} double" for f in METRIC_FIELDS)
STATIONS = "station_id long, latitude double, longitude double, elevation_m double, installed_at timestamp"
CHANGES = "change_id long, station_id long, changed_at timestamp, kind string, metric string"
T0 = datetime(2024, 5, 1)


def _readings(spark, rows):
    """Readings from (station, ts, {field: value})."""
    return spark.createDataFrame([(s, ts, *[v.get(f) for f in METRIC_FIELDS]) for s, ts, v in rows], READINGS)


def test_chosen_devices_get_the_network_wide_reports(spark, data_dir):
    root, out = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="devices-")
    whole = yearly.yearly_report_job(spark, root).toPandas()
    ids = [r.device_eui for r in spark.read.parquet(f"{root}/stations.parquet").orderBy("station_id").collect()]
    first = devices.station_dashboard_refresh_job(spark, root, [f" {ids[0].lower()} ", ids[0]], out=out).toPandas()
    files = {p: p.stat().st_mtime_ns for p in Path(out).rglob("part-*")}
    second = devices.station_dashboard_refresh_job(spark, root, ids[1:2], out=out).toPandas()
    assert set(first.device_eui) == {ids[0].strip().upper()}
    for part in (first, second):
        expected = whole[whole.station_id.isin(part.station_id.unique())]
        # A mean half way between two hundredths may round either way.
        means = ["hist_avg_temp", "cur_avg_temp"]
        key = ["station_id", "Date"]
        assert_frames_match(part.drop(columns=["device_eui", *means]), expected.drop(columns=means), key)
        apart = part.set_index(key)[means] - expected.set_index(key)[means]
        assert apart.abs().max().max() < 0.0101
    assert not set(first.station_id) & set(second.station_id)
    assert all(p.stat().st_mtime_ns == t for p, t in files.items())


def test_evapotranspiration_matches_the_published_example(spark):
    # Brussels on 6 July, the worked daily example of FAO paper 56: 3.9 mm.
    values = [12.3, 21.5, 12.06, 2.078, 22.07, 50.8, 100.0, 187]
    et0 = spark.range(1).select(irrigation.reference_evapotranspiration(*[F.lit(v) for v in values])).first()[0]
    assert et0 == pytest.approx(3.88, abs=0.03)


def test_irrigation_skips_days_without_sun_readings(spark):
    full = {"temperature_c": 20.0, "dew_point_c": 10.0, "wind_speed_kph": 7.2,
            "solar_radiation_watts_per_meter_squared": 250.0, "rainfall_in": 2.0}
    day = timedelta(days=1)
    noon = datetime(2024, 6, 1, 16)
    rows = _readings(spark, [(1, noon, full), (1, noon + day, full | {"solar_radiation_watts_per_meter_squared": 9999.0}),
                             (1, noon + 2 * day, full | {"rainfall_in": None}), (2, noon, full), (3, noon, full)])
    sites = spark.createDataFrame([(1, 40.0, -75.0, 10.0, T0), (2, 70.0, 0.0, 10.0, T0), (3, 40.0, 0.0, None, T0)], STATIONS)
    got = irrigation.irrigation_demand_daily(sites, rows).orderBy("local_date").collect()
    assert [(r.station_id, r.local_date, round(r.rain_mm, 6), round(r.rain_ytd_mm, 6)) for r in got] == [
        (1, date(2024, 6, 1), 5.08, 5.08), (1, date(2024, 6, 3), 0.0, 5.08)]
    assert got[1].et0_ytd_mm == pytest.approx(got[0].et0_mm + got[1].et0_mm)


def _network(spark):
    return spark.createDataFrame([(i, 40.0 + i / 10, -75.0, 10.0, datetime(2024, 5, 1, 12)) for i in (1, 2, 3, 4)], STATIONS)


@pytest.mark.parametrize("offset", [0.0, 7.0])
def test_drift_restarts_with_a_new_sensor(spark, offset):
    hours = range(48)
    rows = [(s, T0 + timedelta(hours=h), {"temperature_c": 10.0}) for s in (2, 3, 4) for h in hours]
    # 0.1 °C an hour until the swap at hour 24, then level.
    rows += [(1, T0 + timedelta(hours=h), {"temperature_c": 10.0 + offset + (h / 10 if h < 24 else 0)}) for h in hours]
    swap = T0 + timedelta(hours=24)
    log = spark.createDataFrame([(1, 1, swap, " Sensor", "Temperature_C "), (2, 1, swap, "sensor", "temperature_c"),
                                 (3, 1, T0, "sensor", None), (4, 1, T0, "firmware", "temperature_c")], CHANGES)
    drift = maintenance.temperature_sensor_drift(_network(spark), log, _readings(spark, rows))
    got = {r.sensor_no: r for r in drift.where("station_id = 1").collect()}
    assert {k: (r.hours, r.first_hour) for k, r in got.items()} == {0: (24, T0), 1: (24, swap)}
    assert got[0].drift_c_per_30d == pytest.approx(72.0)
    assert got[1].drift_c_per_30d == pytest.approx(0.0, abs=1e-9)
    assert got[1].mean_deviation_c == pytest.approx(offset)


def test_health_score_of_a_full_a_faulty_and_a_silent_day(spark):
    start = datetime(2024, 5, 2, 4)  # midnight in New York
    quarters = [start + timedelta(minutes=15 * q) for q in range(96)]
    rows = [(s, t, {"temperature_c": 10.0 + i % 2}) for s in (2, 3, 4) for i, t in enumerate(quarters)]
    # Station 1: half the day, 2 °C too warm, stuck in its first 12 readings, 6 humidities out of range.
    rows += [(1, t, {"temperature_c": 12.5 if i < 12 else 12.0 + i % 2, "humidity_percent": 150.0 if i < 6 else 50.0})
             for i, t in enumerate(quarters[:48])]
    log = spark.createDataFrame([(1, 2, start + timedelta(hours=1), "Retired ", None), (2, 2, start + timedelta(days=2), "returned", None)], CHANGES)
    scores = maintenance.station_health_score(_network(spark), log, _readings(spark, rows), "2024-05-01", "2024-05-04")
    got = {(r.station_id, r.local_date.day): r for r in scores.collect()}
    # Installed at noon on the 1st; station 2 is retired on the 3rd and back on the 4th.
    assert sorted(k for k in got if k[0] < 3) == [(1, 2), (1, 3), (1, 4), (2, 2), (2, 4)]
    one = got[1, 2]
    assert (one.completeness, one.violations, one.stuck) == (0.5, 0.125, 0.25)
    assert one.deviation == pytest.approx(2.0)
    assert one.score == pytest.approx(100 * 0.5 * 0.875 * 0.75 * 0.8)
    assert (got[1, 3].score, got[1, 3].deviation) == (0.0, None)
