"""Feed audits against plain loops over the stored bodies, and on worked rows."""

from __future__ import annotations

import json
import unicodedata
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import bruteforce as bf
import pandas as pd
import pytest
from conftest import assert_frames_match

from meteoframe import session
from meteoframe.plans import quality
from meteoframe.schemas import METRIC_FIELDS
from meteoframe.sources import tables
from meteoframe.sources.payloads import readings

ZONE, UTC = ZoneInfo("America/New_York"), ZoneInfo("UTC")
INSTANT = ["station_id", "ts"]
MINUTE = timedelta(minutes=1)


@pytest.fixture(scope="module")
def root(spark, data_dir):
    session.prepare(spark)
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def plain(root):
    """Body entries of all stored rows, entries once per fetch, readings and observations."""
    entries = bf.entries(bf.load(root, "reading_payloads"), METRIC_FIELDS)
    once = list({(e["payload_id"], e["pos"]): e for e in entries}.values())
    return {"entries": entries, "once": once, "rd": bf.readings(root), "ob": bf.observations(root)}


@pytest.fixture(scope="module")
def rd(spark, root):
    return session.stored(readings(tables.reading_payloads(spark, root)))


def _by(rows, *keys):
    groups = {}
    for r in rows:
        groups.setdefault(tuple(r[k] for k in keys), []).append(r)
    return groups


def _quarters(first: date, after: date) -> int:
    """Quarter-hours between two local midnights."""
    a, b = (datetime(d.year, d.month, d.day, tzinfo=ZONE).astimezone(UTC) for d in (first, after))
    return (b - a) // (15 * MINUTE)


def test_range_violations(rd, plain):
    limits = {"temperature_c": (-60, 60), "dew_point_c": (-60, 60), "humidity_percent": (0, 100),
              "wind_direction_degrees": (0, 360), "wind_speed_kph": (0, 300), "wind_gust_kph_max": (0, 300),
              "pressure_hPa": (800, 1100), "sea_level_pressure_hPa": (800, 1100),
              "solar_radiation_watts_per_meter_squared": (0, 1500), "rainfall_in": (0, 500)}
    want = [(r.station_id, r.ts, m, getattr(r, m)) for r in plain["rd"].itertuples()
            for m, (lo, hi) in limits.items() if getattr(r, m) < lo or getattr(r, m) > hi]
    got = quality.sensor_range_violations(rd).toPandas()
    assert want
    assert_frames_match(got, pd.DataFrame(want, columns=[*INSTANT, "metric", "value"]), [*INSTANT, "metric"])


def test_conflicting_copies(spark, root, plain):
    want = []
    for (sid, ts), copies in _by(plain["once"], *INSTANT).items():
        versions = {tuple(c[f] for f in METRIC_FIELDS) for c in copies}
        if len(versions) > 1:
            want.append((sid, ts, len(copies), len(versions)))
    got = quality.duplicate_reading_conflicts_job(spark, root).toPandas()
    assert want
    assert_frames_match(got, pd.DataFrame(want, columns=[*INSTANT, "copies", "versions"]), INSTANT)


def test_redundancy(spark, root, plain):
    stored, entries = bf.load(root, "reading_payloads"), _by(plain["once"], "station_id")
    want = []
    for sid, g in stored.groupby("station_id"):
        own = entries.get((sid,), [])
        instants = len({e["ts"] for e in own})
        want.append((sid, len(g), g.payload_id.nunique(), len(own), instants, len(own) / instants if instants else None))
    got = quality.reading_redundancy_job(spark, root).toPandas()
    assert_frames_match(got, pd.DataFrame(want, columns=["station_id", "payload_rows", "payloads", "entries", "readings", "redundancy"]),
                        ["station_id"])


def test_daily_completeness(rd, plain):
    days = plain["rd"].assign(local_date=plain["rd"].ts.map(bf.local_date)).groupby(["station_id", "local_date"]).size()
    want = [(sid, d, n, e := _quarters(d, d + timedelta(days=1)), n / e) for (sid, d), n in days.items()]
    got = quality.station_completeness_daily(rd).toPandas()
    assert_frames_match(got, pd.DataFrame(want, columns=["station_id", "local_date", "readings", "expected", "completeness"]),
                        ["station_id", "local_date"])


def test_days_of_clock_changes_hold_other_numbers_of_quarters(spark):
    rows = spark.createDataFrame([(1, datetime(2024, m, d, 16)) for m, d in ((3, 10), (3, 11), (11, 3))], "station_id long, ts timestamp")
    got = quality.station_completeness_daily(rows).orderBy("local_date").collect()
    assert [r.expected for r in got] == [92, 96, 100]


def test_freshness(spark, root, rd, plain):
    as_of = datetime(2024, 10, 15, 16)
    last = plain["rd"][plain["rd"].ts <= as_of].groupby("station_id").ts.max()
    want = []
    for sid in bf.load(root, "stations").station_id:
        age = (as_of - last[sid]) / MINUTE if sid in last else None
        want.append((sid, last.get(sid), age, age is None or age > 180))
    got = quality.station_freshness(tables.stations(spark, root), rd).toPandas()
    assert_frames_match(got, pd.DataFrame(want, columns=["station_id", "last_reading", "age_minutes", "stale"]), ["station_id"])


def test_arrival_lag(spark, root, plain):
    fetches = _by(plain["once"], "station_id", "payload_id")
    lags = {}
    for (sid, _), own in fetches.items():
        lags.setdefault(sid, []).append((own[0]["fetched_at"] - max(e["ts"] for e in own)).total_seconds())
    want = [(sid, len(v), min(v), sorted(v)[(len(v) + 1) // 2 - 1], max(v), sum(x > 3600 for x in v)) for sid, v in lags.items()]
    got = quality.arrival_lag_stats_job(spark, root).toPandas()
    columns = ["station_id", "payloads", "min_lag_s", "median_lag_s", "max_lag_s", "late_payloads"]
    assert_frames_match(got, pd.DataFrame(want, columns=columns), ["station_id"])


def test_unknown_fields(spark, root, plain):
    seen = {}
    for e in plain["once"]:
        for name in set(e["names"]) - set(METRIC_FIELDS):
            seen.setdefault(name, []).append(e["station_id"])
    want = [(name, len(s), len(set(s))) for name, s in seen.items()]
    got = quality.unknown_metric_fields_job(spark, root).toPandas()
    assert want
    assert_frames_match(got, pd.DataFrame(want, columns=["field", "entries", "stations"]), ["field"])


def test_late_arrivals(spark, root, plain):
    want = []
    for (sid, ts), copies in _by(plain["entries"], *INSTANT).items():
        first, hour = min(c["fetched_at"] for c in copies), ts.replace(minute=0, second=0, microsecond=0)
        if first >= hour + timedelta(hours=3):
            want.append((sid, ts, hour, first, (first - ts) / MINUTE))
    got = quality.late_arrivals_job(spark, root).toPandas()
    assert want
    assert_frames_match(got, pd.DataFrame(want, columns=[*INSTANT, "hour", "first_fetched", "delay_minutes"]), INSTANT)


def test_monthly_uptime(spark, root, rd, plain):
    held = {}
    for r in plain["rd"].itertuples():
        d = bf.local_date(r.ts)
        held.setdefault((r.station_id, d.year, d.month), set()).add((r.ts - datetime(2024, 1, 1)) // (15 * MINUTE))
    want = []
    for sid in bf.load(root, "stations").station_id:
        for month in range(1, 11):
            slots, covered = _quarters(date(2024, month, 1), date(2024, month + 1, 1)), len(held.get((sid, 2024, month), ()))
            want.append((sid, 2024, month, slots, covered, covered / slots))
    got = quality.station_monthly_uptime(tables.stations(spark, root), rd).toPandas()
    keys = ["station_id", "year", "month"]
    assert_frames_match(got, pd.DataFrame(want, columns=[*keys, "slots", "covered", "uptime"]), keys)


def test_archive_profile(spark, root):
    hi = bf.archive(root)
    want = hi.assign(year=hi.ts.dt.year).groupby(["station_id", "year"], as_index=False).agg(
        rows=("ts", "size"), distinct_instants=("ts", "nunique"), first_ts=("ts", "min"), last_ts=("ts", "max"),
        temperature_missing=("temperature", lambda v: v.isna().sum()), rainfall_missing=("rainfall", lambda v: v.isna().sum()))
    want["missing_share"] = want.temperature_missing / want.rows
    assert_frames_match(quality.archive_profile_job(spark, root).toPandas(), want, ["station_id", "year"])


def test_directory(spark, root):
    fetches = bf.load(root, "reading_payloads").groupby("station_id")
    want = []
    for s in bf.load(root, "stations").itertuples():
        name = unicodedata.normalize("NFC", " ".join(s.site_name.split()))
        g = fetches.get_group(s.station_id) if s.station_id in fetches.groups else None
        times = (0, None, None) if g is None else (g.payload_id.nunique(), bf.naive_utc(g.fetched_at.min()), bf.naive_utc(g.fetched_at.max()))
        want.append((s.station_id, s.device_eui.upper(), name, unicodedata.normalize("NFC", name.casefold()),
                     s.latitude, s.longitude, s.elevation_m, *times))
    got = quality.station_directory_job(spark, root).toPandas()
    assert_frames_match(got, pd.DataFrame(want, columns=got.columns), ["station_id"])


def test_names_that_differ_in_case_or_spacing_share_a_key(spark):
    names = ["  Straße  1 ", "STRASSE 1", "Café", "CAFÉ", None]
    sites = spark.createDataFrame([(i, "ab", n, None, None, None) for i, n in enumerate(names)],
                                  "station_id long, device_eui string, site_name string, latitude double, longitude double, elevation_m double")
    none = spark.createDataFrame([], "payload_id long, station_id long, fetched_at timestamp")
    got = quality.station_directory(sites, none).orderBy("station_id").collect()
    assert [r.site_name for r in got] == ["Straße 1", "STRASSE 1", "Café", "CAFÉ", None]
    assert got[0].site_key == got[1].site_key and got[2].site_key == got[3].site_key
    assert {(r.payloads, r.first_fetch) for r in got} == {(0, None)}


def test_archive_against_feed(spark):
    t, schema = datetime(2024, 1, 1), "station_id long, ts timestamp, temperature double, rainfall double"
    hour = timedelta(hours=1)
    archive = spark.createDataFrame([(1, t, 2.0, 1.0), (1, t, 4.0, 1.0), (1, t, None, None),  # logged three times
                                     (1, t + hour, None, None), (1, t + 2 * hour, 5.0, 1.0), (2, t, 5.0, 1.0)], schema)
    feed = spark.createDataFrame([(1, t, 3.5, None), (1, t + hour, 1.0, 2.0), (1, t + 3 * hour, 1.0, 2.0)], schema)
    got = quality.archive_feed_reconciliation(archive, feed).orderBy("ts").collect()
    assert [tuple(r) for r in got] == [(1, t, 3, 3.0, 3.5, 0.5, 2.0, None), (1, t + hour, 1, None, 1.0, None, None, 2.0)]


def test_feeds_against_each_other(spark, root, plain):
    m = plain["rd"][[*INSTANT, "temperature_c"]].merge(plain["ob"][[*INSTANT, "temperature"]], on=INSTANT).dropna()
    m = m.rename(columns={"temperature_c": "reading_temp_c", "temperature": "observation_temp_c"})
    m["diff_c"] = m.observation_temp_c - m.reading_temp_c
    assert len(m)
    assert_frames_match(quality.feed_cross_check_job(spark, root).toPandas(), m, INSTANT)


def test_dew_point_above_temperature(rd, plain):
    m = plain["rd"][plain["rd"].dew_point_c > plain["rd"].temperature_c][[*INSTANT, "dew_point_c", "temperature_c"]]
    assert_frames_match(quality.dew_point_above_temperature(rd).toPandas(), m.assign(excess_c=m.dew_point_c - m.temperature_c), INSTANT)


def test_copies_of_a_fetch_count_once(spark):
    at = datetime(2024, 6, 1, 12)
    twice = (1, 5, at, "a", '{"2024-06-01T11:00:00Z": {"temperature_c": 1}, "2024-06-01T07:00:00-04:00": {"temperature_c": 2}}')
    empty = (2, 6, at, "b", json.dumps({}))
    rows = spark.createDataFrame([twice, twice, empty], "payload_id long, station_id long, fetched_at timestamp, file_path string, body string")
    got = {r.station_id: tuple(r)[1:] for r in quality.reading_redundancy(rows).collect()}
    assert got == {5: (2, 1, 2, 1, 2.0), 6: (1, 1, 0, 0, None)}
    (conflict,) = quality.duplicate_reading_conflicts(rows).collect()
    assert (conflict.copies, conflict.versions) == (2, 2)
    assert [r.station_id for r in quality.arrival_lag_stats(rows).collect()] == [5]
