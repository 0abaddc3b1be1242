"""Plain-Python reference implementations used to check the Spark jobs.

They read the same Parquet tables with pyarrow, parse bodies with the
standard ``json`` module and walk rows in loops or pandas, sharing no code
with the library. They are meant for small tables only.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pandas as pd
import pyarrow.parquet as pq

ZONE = ZoneInfo("America/New_York")
METRICS = [
    "dew_point_c", "temperature_c", "sea_level_pressure_hPa", "wind_speed_kph",
    "wind_direction_degrees", "wind_gust_kph_max", "solar_radiation_watts_per_meter_squared",
    "humidity_percent", "pressure_hPa", "rainfall_in",
]
_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$")
_NUM = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
TOKENS = {"", "na", "nan", "null", "n/a"}


def load(root: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{root}/{name}.parquet").to_pandas()


def instant(text: str):
    t = text.strip()
    if not _ISO.match(t):
        return None
    t = t.replace(" ", "T")
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    frac = re.search(r"\.(\d+)", t)
    if frac and len(frac.group(1)) > 6:
        t = t.replace(frac.group(0), "." + frac.group(1)[:6])
    d = datetime.fromisoformat(t)
    if d.tzinfo is None:
        d = d.replace(tzinfo=timezone.utc)
    return d.astimezone(timezone.utc).replace(tzinfo=None)


def naive_utc(value) -> datetime:
    ts = pd.Timestamp(value)
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return ts.to_pydatetime()


def local_date(ts: datetime):
    return ts.replace(tzinfo=timezone.utc).astimezone(ZONE).date()


def measure(text):
    if text is None:
        return None
    t = text.strip()
    if _NUM.match(t):
        return float(t)
    return None


def entries(payloads: pd.DataFrame, fields: list[str]) -> list[dict]:
    """Every body entry of every stored row, with its position."""
    out = []
    for row in payloads.itertuples(index=False):
        pairs = json.loads(row.body, object_pairs_hook=lambda p: p)
        for pos, (key, value) in enumerate(pairs):
            values = dict(value) if isinstance(value, list) else {}
            rec = {
                "station_id": int(row.station_id), "payload_id": int(row.payload_id),
                "fetched_at": naive_utc(row.fetched_at), "file_path": row.file_path,
                "pos": pos, "ts": instant(key), "names": list(values),
            }
            for f in fields:
                v = values.get(f)
                rec[f] = None if v is None else float(v)
            out.append(rec)
    return out


def latest(entry_rows: list[dict], fields: list[str]) -> pd.DataFrame:
    best = {}
    for e in entry_rows:
        k = (e["station_id"], e["ts"])
        order = (e["fetched_at"], e["file_path"], e["pos"])
        if k not in best or order >= best[k][0]:
            best[k] = (order, e)
    rows = [{"station_id": k[0], "ts": k[1], **{f: e[f] for f in fields},
             "payload_id": e["payload_id"]} for k, (_, e) in best.items()]
    return pd.DataFrame(rows, columns=["station_id", "ts", *fields, "payload_id"])


def readings(root: str) -> pd.DataFrame:
    return latest(entries(load(root, "reading_payloads"), METRICS), METRICS)


def observations(root: str) -> pd.DataFrame:
    fields = ["temperature", "rainfall"]
    return latest(entries(load(root, "observation_payloads"), fields), fields)


def archive(root: str) -> pd.DataFrame:
    rows = []
    for r in load(root, "archive_rows").itertuples(index=False):
        ts = instant(r.ts_text)
        if ts is None:
            continue
        rows.append({"station_id": int(r.station_id), "ts": ts,
                     "temperature": measure(r.temperature_text),
                     "rainfall": measure(r.rainfall_text), "humidity": measure(r.humidity_text),
                     "archive_file": r.archive_file})
    return pd.DataFrame(rows)


def round_even(x, places):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return round(x, places)


def c_to_f(c):
    return None if c is None or pd.isna(c) else c * 9 / 5 + 32


# Yearly reports -------------------------------------------------------------


def yearly_report(root: str, as_of: datetime, year: int) -> pd.DataFrame:
    hist = archive(root)
    hist["d"] = hist["ts"].map(local_date)
    hist["md"] = hist["d"].map(lambda d: (d.month, d.day))
    obs = observations(root)
    start = datetime(year, 1, 1, tzinfo=ZONE).astimezone(timezone.utc).replace(tzinfo=None)
    cur = obs[(obs.ts >= start) & (obs.ts < as_of)].copy()
    cur["d"] = cur["ts"].map(local_date)
    stations = sorted(set(hist.station_id) | set(cur.station_id))
    h = {}
    for (sid, md), g in hist.groupby(["station_id", "md"]):
        t = g.temperature.dropna()
        r = g.rainfall.dropna()
        h[(sid, md)] = (t.min() if len(t) else None, t.max() if len(t) else None,
                        t.mean() if len(t) else None, r.mean() if len(r) else None)
    c = {}
    for (sid, d), g in cur.groupby(["station_id", "d"]):
        t = g.temperature.dropna()
        rain = g.rainfall.dropna().sum() if g.rainfall.notna().any() else 0.0
        c[(sid, d)] = (t.min() if len(t) else None, t.max() if len(t) else None,
                       t.mean() if len(t) else None, rain)
    rows = []
    for sid in stations:
        total = 0.0
        d = datetime(year, 1, 1).date()
        while d.year == year:
            hv = h.get((sid, (d.month, d.day)), (None,) * 4)
            cv = c.get((sid, d))
            daily = round_even(cv[3] * 0.1, 2) if cv else None
            if daily is not None:
                total = round(total + daily, 10)
            rows.append({
                "station_id": sid, "Date": d,
                "hist_min_temp": c_to_f(hv[0]), "hist_max_temp": c_to_f(hv[1]),
                "hist_avg_temp": c_to_f(hv[2]),
                "cur_min_temp": c_to_f(cv[0]) if cv else None,
                "cur_max_temp": c_to_f(cv[1]) if cv else None,
                "cur_avg_temp": c_to_f(cv[2]) if cv else None,
                "hist_avg_rainfall": hv[3], "daily_rainfall": daily,
                "running_total": total if daily is not None else None,
            })
            d += timedelta(days=1)
    return pd.DataFrame(rows)


# Hourly conditions ----------------------------------------------------------

_POLICY = {
    "dew_point_c": ("mean", lambda v: v * 9 / 5 + 32, 1, "dew_point"),
    "temperature_c": ("mean", lambda v: v * 9 / 5 + 32, 1, "temperature"),
    "sea_level_pressure_hPa": ("mean", lambda v: v * 0.02953, 2, "sea_level_pressure"),
    "wind_speed_kph": ("mean", lambda v: v * 0.621371, 1, "wind_speed"),
    "wind_direction_degrees": ("mean", lambda v: v, 1, "wind_direction"),
    "wind_gust_kph_max": ("max", lambda v: v * 0.621371, 1, "wind_gust"),
    "solar_radiation_watts_per_meter_squared": ("max", lambda v: v, 1, "solar_radiation"),
    "humidity_percent": ("mean", lambda v: v, 1, "humidity"),
    "pressure_hPa": ("mean", lambda v: v * 0.02953, 2, "pressure"),
    "rainfall_in": ("sum", lambda v: v * 0.1, 2, "rainfall"),
}


def hourly_backfill(rd: pd.DataFrame) -> pd.DataFrame:
    """Unrounded converted values; the test rounds and compares."""
    rd = rd.copy()
    rd["hour"] = rd["ts"].map(lambda t: t.replace(minute=0, second=0, microsecond=0))
    rows = []
    for (sid, hour), g in rd.groupby(["station_id", "hour"]):
        rec = {"station_id": sid, "timestamp": hour.strftime("%Y-%m-%dT%H:00:00Z")}
        for f, (red, conv, places, name) in _POLICY.items():
            vals = g[f].dropna().tolist()
            if not vals:
                rec[name] = 0.0 if f == "rainfall_in" else None
                continue
            v = sum(vals) / len(vals) if red == "mean" else max(vals) if red == "max" else sum(vals)
            rec[name] = conv(v)
        rows.append(rec)
    return pd.DataFrame(rows)


# Sequences ------------------------------------------------------------------


def per_station(df: pd.DataFrame):
    for sid, g in df.sort_values(["station_id", "ts"]).groupby("station_id"):
        yield sid, g.reset_index(drop=True)


def stuck_runs(rd: pd.DataFrame, min_len=8) -> pd.DataFrame:
    rows = []
    for sid, g in per_station(rd[rd.temperature_c.notna()]):
        start = 0
        vals = g.temperature_c.tolist()
        for i in range(1, len(vals) + 1):
            if i == len(vals) or vals[i] != vals[start]:
                if i - start >= min_len:
                    rows.append({"station_id": sid, "run_start": g.ts[start], "run_end": g.ts[i - 1],
                                 "readings": i - start, "temperature_c": vals[start]})
                start = i
    return pd.DataFrame(rows, columns=["station_id", "run_start", "run_end", "readings",
                                       "temperature_c"])


def spikes(rd: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for sid, g in per_station(rd[rd.temperature_c.notna()]):
        for i in range(1, len(g)):
            gap = (g.ts[i] - g.ts[i - 1]).total_seconds() / 60
            delta = g.temperature_c[i] - g.temperature_c[i - 1]
            if gap <= 30 and abs(delta) > 10:
                rows.append({"station_id": sid, "ts": g.ts[i], "prev_ts": g.ts[i - 1],
                             "prev_temp_c": g.temperature_c[i - 1], "temp_c": g.temperature_c[i],
                             "delta_c": delta})
    return pd.DataFrame(rows, columns=["station_id", "ts", "prev_ts", "prev_temp_c", "temp_c",
                                       "delta_c"])


def gaps(rd: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for sid, g in per_station(rd):
        for i in range(1, len(g)):
            m = (g.ts[i] - g.ts[i - 1]).total_seconds() / 60
            if m > 60:
                rows.append({"station_id": sid, "gap_start": g.ts[i - 1], "gap_end": g.ts[i],
                             "gap_minutes": m})
    return pd.DataFrame(rows, columns=["station_id", "gap_start", "gap_end", "gap_minutes"])


def rain_events(rd: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for sid, g in per_station(rd[rd.rainfall_in > 0]):
        cur = None
        for t, r in zip(g.ts, g.rainfall_in):
            if cur is None or (t - cur["event_end"]) >= timedelta(hours=6):
                if cur:
                    rows.append(cur)
                cur = {"station_id": sid, "event_start": t, "event_end": t, "wet_readings": 0,
                       "sum": 0.0, "peak": 0.0}
            cur["event_end"] = t
            cur["wet_readings"] += 1
            cur["sum"] += r
            cur["peak"] = max(cur["peak"], r)
        if cur:
            rows.append(cur)
    out = pd.DataFrame(rows, columns=["station_id", "event_start", "event_end", "wet_readings",
                                      "sum", "peak"])
    out["total_in"] = out["sum"] * 0.1
    out["peak_in"] = out["peak"] * 0.1
    return out.drop(columns=["sum", "peak"])


def rolling_24h(rd: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for sid, g in per_station(rd):
        ts = g.ts.tolist()
        rain = g.rainfall_in.tolist()
        lo = 0
        for i, t in enumerate(ts):
            while ts[lo] <= t - timedelta(hours=24):
                lo += 1
            vals = [r for r in rain[lo:i + 1] if r is not None and not pd.isna(r)]
            rows.append({"station_id": sid, "ts": t, "rain_24h_in": 0.1 * sum(vals)})
    return pd.DataFrame(rows)


def gap_fill(rd: pd.DataFrame) -> pd.DataFrame:
    rows = []
    q = timedelta(minutes=15)
    for sid, g in per_station(rd[rd.temperature_c.notna()]):
        ts = g.ts.tolist()
        temps = g.temperature_c.tolist()
        first, last = ts[0], ts[-1]
        on_grid = [(t, v) for t, v in zip(ts, temps) if t.minute % 15 == t.second == t.microsecond == 0]
        ts, temps = [t for t, _ in on_grid], [v for _, v in on_grid]
        point = first - timedelta(minutes=first.minute % 15, seconds=first.second,
                                  microseconds=first.microsecond)
        j = 0
        while point <= last:
            while j + 1 < len(ts) and ts[j + 1] <= point:
                j += 1
            if ts and ts[j] == point:
                rows.append({"station_id": sid, "ts": point, "temperature_c": temps[j],
                             "filled": False})
            else:
                b = j if ts and ts[j] < point else None
                a = j + 1 if b is not None and j + 1 < len(ts) else None
                if b is not None and a is not None and ts[a] - ts[b] <= timedelta(minutes=60):
                    frac = (point - ts[b]) / (ts[a] - ts[b])
                    rows.append({"station_id": sid, "ts": point, "filled": True,
                                 "temperature_c": temps[b] + (temps[a] - temps[b]) * frac})
                else:
                    rows.append({"station_id": sid, "ts": point, "temperature_c": None,
                                 "filled": False})
            point += q
    return pd.DataFrame(rows)


def asof(obs: pd.DataFrame, rd: pd.DataFrame) -> pd.DataFrame:
    rows = []
    by_station = {sid: g for sid, g in per_station(rd)}
    for o in obs.itertuples(index=False):
        g = by_station.get(o.station_id)
        hit = None
        if g is not None:
            earlier = g[g.ts <= o.ts]
            if len(earlier):
                last = earlier.iloc[-1]
                if o.ts - last.ts <= timedelta(minutes=30):
                    hit = last
        rows.append({"station_id": o.station_id, "ts": o.ts, "temperature": o.temperature,
                     "rainfall": o.rainfall,
                     "reading_ts": None if hit is None else hit.ts,
                     "reading_temp_c": None if hit is None else hit.temperature_c,
                     "humidity_percent": None if hit is None else hit.humidity_percent})
    return pd.DataFrame(rows)
