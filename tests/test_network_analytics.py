"""Firmware quality, network overview, fronts, temperature maps and shifts
against plain loops on built readings."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from meteoframe.plans import firmware, fronts, maintenance, maps, overview
from meteoframe.plans.quality import METRIC_RANGES
from meteoframe.schemas import METRIC_FIELDS

READINGS = "station_id long, ts timestamp, " + ", ".join(f"{f} double" for f in METRIC_FIELDS)
T0 = datetime(2024, 1, 31, 20)
HOUR = timedelta(hours=1)


def _local(ts: datetime) -> date:
    return ts.replace(tzinfo=ZoneInfo("UTC")).astimezone(ZoneInfo("America/New_York")).date()


def _rows(seed: int, stations: int, hours: int) -> list[dict]:
    random = np.random.default_rng(seed)
    return [{"station_id": s, "ts": T0 + h * HOUR + timedelta(minutes=int(random.integers(0, 60)))}
            | {f: None if random.random() < 0.1 else float(random.integers(-70, 1200)) for f in METRIC_FIELDS}
            for s in range(1, stations + 1) for h in range(hours) if random.random() < 0.8]


def _frame(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in ("station_id", "ts", *METRIC_FIELDS)) for r in rows], READINGS)


def test_firmware_of_every_reading(spark):
    rows = _rows(1, 4, 1500)
    rows.append({"station_id": 1, "ts": T0 + 700 * HOUR, "temperature_c": 5.0})
    registry = {1: " 1.0 ", 2: "2.0", 3: None}
    log = [(1, 1, T0 + 700 * HOUR, "Firmware ", "1.1"), (2, 1, T0 + 700 * HOUR, "firmware", " 1.2"), (3, 1, T0 + 900 * HOUR, "firmware", None),
           (4, 1, T0 + 910 * HOUR, "sensor", "9"), (5, 2, datetime(2024, 3, 1), "firmware", "1.2"), (6, 3, T0 - 900 * HOUR, "firmware", "1.0"), (7, 2, T0 + 9000 * HOUR, "firmware", "3")]
    seen: dict = {}
    for r in rows:
        past = [(at, k, detail) for k, s, at, kind, detail in log if s == r["station_id"] and kind.strip().lower() == "firmware" and at <= r["ts"]]
        version = max(past, key=lambda e: e[:2])[2] if past else registry.get(r["station_id"])
        seen.setdefault((version or "").strip() or None, []).append(r)
    expected = {}
    for version, of in seen.items():
        for f in METRIC_FIELDS:
            values = [r[f] for r in of if r.get(f) is not None]
            low, high = METRIC_RANGES[f]
            expected[version, f] = (len({r["station_id"] for r in of}), len(of), 1 - len(values) / len(of),
                                    sum(not low <= v <= high for v in values) / len(values) if values else None)
    got = firmware.firmware_metric_quality(
        spark.createDataFrame(list(registry.items()), "station_id long, firmware string"),
        spark.createDataFrame(log, "change_id long, station_id long, changed_at timestamp, kind string, detail string"), _frame(spark, rows))
    found = {(r.firmware, r.metric): tuple(r)[2:] for r in got.collect()}
    assert found.keys() == expected.keys() and len(seen) == 4
    for key, values in expected.items():
        assert found[key] == pytest.approx(values), key


@pytest.mark.parametrize("days", [1, 4])
def test_trailing_overview_within_its_error(spark, tmp_path, days):
    rows = [r for r in _rows(2, 40, 400) if _local(r["ts"]) != date(2024, 2, 3)]
    rows.append({"station_id": 99, "ts": datetime(2024, 4, 1)})
    overview.daily_summaries(_frame(spark, rows)).write.parquet(str(tmp_path / "days"))
    summaries = spark.read.parquet(str(tmp_path / "days"))
    got = {r.local_date: r for r in overview.trailing_network_overview(summaries, days).collect()}
    assert got.keys() == {_local(r["ts"]) for r in rows}
    for day, r in got.items():
        window = [x for x in rows if 0 <= (day - _local(x["ts"])).days < days]
        values = np.sort([x["temperature_c"] for x in window if x.get("temperature_c") is not None])
        assert r.stations == pytest.approx(len({x["station_id"] for x in window}), rel=0.05)
        assert r.temperatures == len(values)
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            if not len(values):
                assert value is None
                continue
            ranks = np.flatnonzero(values == value) + 1
            assert abs(ranks - math.ceil(q * len(values))).min() <= max(1, 0.02 * len(values))
    whole = overview.period_overview(summaries, "2024-02-01", "2024-02-10").first()
    assert whole.temperatures == sum(x.get("temperature_c") is not None and date(2024, 2, 1) <= _local(x["ts"]) <= date(2024, 2, 10) for x in rows)


def test_fronts_match_a_state_machine(spark):
    random = np.random.default_rng(5)
    tendency, change = {}, {}
    for s in (1, 2, 3):
        for h in range(600):
            if random.random() < 0.9:
                tendency[s, h] = str(random.choice(["falling", "rising", "steady"], p=[0.2, 0.2, 0.6]))
                change[s, h] = (float(random.choice([-3.0, -2.0, -1.5, 1.0])), int(random.choice([1, 1, 1, 2])))
    expected = set()
    for s in (1, 2, 3):
        risen = None
        for h in range(600):
            drop, apart = change.get((s, h), (0, 0))
            fall = next((h - k for k in range(1, 7) if tendency.get((s, h - k)) == "falling"), None)
            rise = next((h + k for k in range(1, 7) if tendency.get((s, h + k)) == "rising"), None)
            if drop <= -2 and apart == 1 and fall is not None and rise is not None and (risen is None or fall > risen):
                expected.add((s, *(T0 + x * HOUR for x in (h, fall, rise)), drop))
                risen = rise
    found = fronts.front_passages(fronts.front_candidates(
        spark.createDataFrame([(s, T0 + h * HOUR, t) for (s, h), t in tendency.items()], "station_id long, hour timestamp, tendency string"),
        spark.createDataFrame([(s, T0 + h * HOUR, c, n) for (s, h), (c, n) in change.items()], "station_id long, hour timestamp, change_c double, hours_between int")))
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 20


def _km(a, b, c, d) -> float:
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def test_map_equals_all_pairs_of_stations_and_grid_points(spark):
    """Also across the date line, on a grid point and next to a pole."""
    places = {1: (40.5, -75.0), 2: (41.2, -74.1), 3: (-17.3, 179.8), 4: (89.2, 12.0), 5: (None, 3.0), 6: (95.0, 0.0), 7: (-90.0, 180.0), 8: (60.0, -180.0)}
    temps = {s: [10.0 + s, 20.0 + s] for s in places}
    rows = [{"station_id": s, "ts": T0 + k * HOUR, "temperature_c": t} for s, ts in temps.items() for k, t in enumerate([*ts, 999.0])]
    stations = spark.createDataFrame([(s, *p) for s, p in places.items()], "station_id long, latitude double, longitude double")
    got = {(r.latitude, r.longitude): r for r in maps.temperature_map_daily(stations, _frame(spark, rows)).collect()}
    expected = {}
    for y in range(-180, 181):
        for x in range(-360, 360):
            near = [(max(_km(*places[s], y / 2, x / 2), 0.001), sum(temps[s]) / 2) for s in (1, 2, 3, 4, 7, 8)
                    if abs(places[s][0] - y / 2) < 2 and _km(*places[s], y / 2, x / 2) <= 200]
            if near:
                weights = [d ** -2 for d, _ in near]
                expected[y / 2, x / 2] = (sum(w * t for w, (_, t) in zip(weights, near)) / sum(weights), len(near), min(near)[0])
    assert got.keys() == expected.keys()
    for key, (temperature, n, nearest) in expected.items():
        r = got[key]
        assert (r.temperature_c, r.stations, max(r.nearest_km, 0.001)) == pytest.approx((temperature, n, nearest), rel=1e-6)


def _cheapest(values: list[float], shortest: int, penalty: float) -> float:
    best = {0: 0.0}
    for end in range(1, len(values) + 1):
        options = [best[b] + sum((v - np.mean(values[b:end])) ** 2 for v in values[b:end]) + penalty
                   for b in range(end) if b in best and (end - b >= shortest or (b, end) == (0, len(values)))]
        if options:
            best[end] = min(options)
    return best[len(values)]


@pytest.mark.parametrize("n", [1, 6, 7, 13, 14, 15, 40])
def test_periods_cost_least(n):
    random = np.random.default_rng(n)
    for _ in range(5):
        values = random.normal(size=n) + np.where(np.arange(n) > n // 2, random.integers(0, 4), 0)
        starts = maintenance.shift_periods(values)
        parts = np.split(values, starts[1:])
        assert starts[0] == 0 and (len(parts) == 1 or min(map(len, parts)) >= 7)
        cost = sum(((p - p.mean()) ** 2).sum() + 10 for p in parts)
        assert cost == pytest.approx(_cheapest(values.tolist(), 7, 10), abs=1e-6)


@pytest.mark.parametrize("offset", [0.0, 5.0])
def test_unlogged_shift_is_told_from_a_swap(spark, offset):
    """Made-up jumps at days 20 (swap logged two days later) and 40 (nothing logged)."""
    rows = [{"station_id": s, "ts": T0 + d * 24 * HOUR, "temperature_c": 10.0 + (s == 1) * (offset + 3 * (d >= 20) - 5 * (d >= 40))}
            for s in (1, 2, 3, 4) for d in range(60)]
    stations = spark.createDataFrame([(i, 40.0 + i / 10, -75.0) for i in (1, 2, 3, 4)], "station_id long, latitude double, longitude double")
    log = spark.createDataFrame([(1, 1, T0 + 22 * 24 * HOUR, "Sensor ", "temperature_c"), (2, 1, T0 + 40 * 24 * HOUR, "sensor", "humidity_percent")],
                                "change_id long, station_id long, changed_at timestamp, kind string, metric string")
    got = maintenance.temperature_shift_periods(stations, log, _frame(spark, rows)).where("station_id = 1").orderBy("period_no").collect()
    first = _local(T0)
    assert [(r.period_no, (r.first_date - first).days, r.days, r.swap_logged) for r in got] == [(1, 0, 20, None), (2, 20, 20, True), (3, 40, 20, False)]
    assert [r.mean_deviation_c - offset for r in got] == pytest.approx([0, 3, -2]) and [got[1].shift_c, got[2].shift_c] == pytest.approx([3, -5])
    assert got[0].shift_c is None
