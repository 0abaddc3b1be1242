"""Ordered scans: brute-force checks plus rows that cross day buckets."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from conftest import assert_frames_match

import bruteforce as bf
from meteoframe.plans import events, quality
from meteoframe.schemas import METRIC_FIELDS
from meteoframe.sources import tables
from meteoframe.sources.payloads import observations, readings

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    out = {}
    for scale in SCALES:
        root = f"{data_dir}/{scale}"
        out[scale] = (readings(tables.reading_payloads(spark, root)), bf.readings(root),
                      observations(tables.observation_payloads(spark, root)), bf.observations(root))
    return out


def _readings_df(spark, rows):
    """Rows of (station_id, ts, temperature_c, rainfall_in); other metrics null."""
    full = [(s, t, *[temp if f == "temperature_c" else rain if f == "rainfall_in" else None
                     for f in METRIC_FIELDS], 0) for s, t, temp, rain in rows]
    schema = "station_id long, ts timestamp, " + ", ".join(f"{f} double" for f in METRIC_FIELDS) + \
        ", payload_id long"
    return spark.createDataFrame(full, schema)


def _series(start, step_min, values, station=1, rain=None):
    return [(station, start + timedelta(minutes=step_min * i), v,
             None if rain is None else float(rain[i])) for i, v in enumerate(values)]


@pytest.mark.parametrize("scale", SCALES)
def test_gaps_spikes_runs_match_bruteforce(feeds, scale):
    rd, brd = feeds[scale][0], feeds[scale][1]
    assert_frames_match(quality.reporting_gaps(rd).toPandas(), bf.gaps(brd),
                        ["station_id", "gap_start"])
    assert_frames_match(events.temperature_spikes(rd).toPandas(), bf.spikes(brd),
                        ["station_id", "ts"])
    assert_frames_match(events.stuck_sensor_runs(rd).toPandas(), bf.stuck_runs(brd),
                        ["station_id", "run_start"])


@pytest.mark.parametrize("scale", SCALES)
def test_rain_and_rolling_match_bruteforce(feeds, scale):
    rd, brd = feeds[scale][0], feeds[scale][1]
    assert_frames_match(events.rain_events(rd).toPandas(), bf.rain_events(brd),
                        ["station_id", "event_start"])
    assert_frames_match(events.rolling_24h_rainfall(rd).toPandas(), bf.rolling_24h(brd),
                        ["station_id", "ts"])


@pytest.mark.parametrize("scale", SCALES)
def test_gap_fill_and_asof_match_bruteforce(feeds, scale):
    rd, brd, ob, bob = feeds[scale]
    assert_frames_match(events.gap_fill_interpolation(rd).toPandas(), bf.gap_fill(brd),
                        ["station_id", "ts"])
    assert_frames_match(events.feed_asof_alignment(ob, rd).toPandas(), bf.asof(bob, brd),
                        ["station_id", "ts"])


def test_runs_and_events_cross_midnight(spark):
    # A frozen sensor over three days, then a 7-hour rain event spanning midnight,
    # plus a second station interleaved in time.
    start = datetime(2024, 3, 1, 22, 0)
    rows = _series(start, 15, [4.2] * 250 + [5.0])
    rows += _series(datetime(2024, 3, 6, 21, 0), 60, [1.0] * 8, rain=[1, 0, 2, 0, 0, 3, 0, 1])
    rows += _series(datetime(2024, 3, 7, 15, 0), 60, [1.0], rain=[4])
    rows += _series(start, 30, [float(i % 3) for i in range(100)], station=2)
    rd = _readings_df(spark, rows)
    brd = rd.toPandas()
    runs = events.stuck_sensor_runs(rd).toPandas()
    assert_frames_match(runs, bf.stuck_runs(brd), ["station_id", "run_start"])
    assert runs[runs.station_id == 1].readings.max() == 250
    ev = events.rain_events(rd).toPandas()
    assert_frames_match(ev, bf.rain_events(brd), ["station_id", "event_start"])
    assert len(ev) == 2
    assert_frames_match(events.rolling_24h_rainfall(rd).toPandas(), bf.rolling_24h(brd),
                        ["station_id", "ts"])
    assert_frames_match(quality.reporting_gaps(rd).toPandas(), bf.gaps(brd),
                        ["station_id", "gap_start"])


def test_interpolation_across_midnight(spark):
    rows = [(1, datetime(2024, 3, 1, 23, 45), 10.0, None),
            (1, datetime(2024, 3, 1, 23, 50), 99.0, None),  # off the grid
            (1, datetime(2024, 3, 2, 0, 30), 20.0, None),
            (1, datetime(2024, 3, 2, 3, 0), 5.0, None)]
    rd = _readings_df(spark, rows)
    out = events.gap_fill_interpolation(rd).toPandas()
    assert_frames_match(out, bf.gap_fill(rd.toPandas()), ["station_id", "ts"])
    midnight = out[out.ts == datetime(2024, 3, 2, 0, 0)].iloc[0]
    assert midnight.filled and abs(midnight.temperature_c - (10 + 10 / 3)) < 1e-9
