"""Versions of daily figures against a replay of the fetches."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import numpy as np
import pytest
from conftest import assert_frames_match
from pyspark.sql import functions as F

from meteoframe.plans import yearly
from meteoframe.plans.versions import daily_summary_versions
from meteoframe.sources import tables
from meteoframe.sources.payloads import observations

PAYLOADS = "payload_id long, station_id long, fetched_at timestamp, file_path string, body string"
T0 = datetime(2024, 5, 1, 12)


def test_versions_follow_a_replay(spark):
    random = np.random.default_rng(0)
    rows = []
    for k in range(40):
        fetched = int(random.integers(1, 20))
        body = {(T0 + timedelta(hours=int(h))).isoformat() + "Z":
                {"temperature": random.choice([1, 2, None]), "rainfall": random.choice([0, 4, None])} for h in random.integers(0, 12, 3)}
        rows.append((k, int(random.integers(1, 4)), T0 + timedelta(hours=fetched), f"{random.integers(0, 3)}/{k:02}.json", json.dumps(body)))
    rows.append((99, 1, T0, "a", "{}"))
    payloads = spark.createDataFrame([*rows, *rows[:5]], PAYLOADS)
    expected = []
    for station in (1, 2, 3):
        known, last = {}, None
        of = sorted((r for r in rows if r[1] == station), key=lambda r: (r[2], r[3]))
        for at in sorted({r[2] for r in of}):
            for r in of:
                if r[2] == at:
                    known.update({t: (v["temperature"], v["rainfall"]) for t, v in json.loads(r[4]).items()})
            # In New York all hours up to 04:00 UTC the next day are 1 May.
            if known and known != last:
                temps, rain = [t for t, _ in known.values() if t is not None], sum(r or 0 for _, r in known.values())
                expected.append((station, at, *((min(temps) * 1.8 + 32, max(temps) * 1.8 + 32) if temps else (None, None)), rain / 10))
                last = dict(known)
    got = daily_summary_versions(payloads).orderBy("station_id", "version").collect()
    assert [(r.station_id, r.valid_from) for r in got] == [e[:2] for e in expected]
    for r, e in zip(got, expected):
        assert (r.cur_min_temp, r.cur_max_temp, r.daily_rainfall) == pytest.approx(e[2:]), e
    for a, b in zip(got, got[1:]):
        same = a.station_id == b.station_id
        assert (a.valid_to, b.version) == ((b.valid_from, a.version + 1) if same else (None, 1))


def test_last_versions_are_the_current_figures(spark, data_dir):
    payloads = tables.observation_payloads(spark, f"{data_dir}/odd")
    last = daily_summary_versions(payloads).where("valid_to IS NULL").drop("version", "valid_from", "valid_to")
    current = observations(payloads)
    figures = yearly.daily_temperature(current).join(yearly.daily_rainfall(current).drop("running_total"), ["station_id", "local_date"])
    # A mean half way between two hundredths may round either way.
    assert_frames_match(last.drop("cur_avg_temp").toPandas(), figures.drop("cur_avg_temp").toPandas(), ["station_id", "local_date"])
    apart = last.join(figures.select("station_id", "local_date", F.col("cur_avg_temp").alias("other")), ["station_id", "local_date"])
    assert apart.where("abs(cur_avg_temp - other) > 0.0101").isEmpty()
