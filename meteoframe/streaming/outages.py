"""Outage alerts kept in Spark's own keyed state, with event-time timers.

Each station's state is the moment until which its readings vouch for it. A
timer set to that moment raises the alert as soon as the stream's clock, the
greatest fetch time seen, has reached it, whether or not the station ever
reports again. The next reading in time clears it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from meteoframe.functions.timeparse import parse_instant_strict
from meteoframe.sources.payloads import body_map

_ALERTS = "station_id bigint, alert_at timestamp, cleared_at timestamp"


def _watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alerts raised and cleared for one station, in microseconds."""
    until = state.get[0] if state.exists else None
    rows = []
    if state.hasTimedOut:
        rows.append((until, None))
    else:
        heard = pd.concat(list(frames))
        for fetched, vouched in sorted(zip(heard.fetched.tolist(), heard.vouched.tolist())):
            if until is not None and fetched >= until:
                rows.append((until, fetched))
            until = vouched if until is None else max(until, vouched)
        state.update((until,))
        # Timers go off once the clock is past them, and the clock runs a
        # millisecond behind the greatest fetch time.
        state.setTimeoutTimestamp(max(until // 1000 - 2, state.getCurrentWatermarkMs() + 1))
    if rows:
        alerts = pd.DataFrame(rows, columns=["alert_at", "cleared_at"]).apply(pd.to_datetime, unit="us")
        alerts.insert(0, "station_id", key[0])
        yield alerts


def start_outage_alerts(stream: DataFrame, out: str, checkpoint: str, silent_hours: int = 3) -> StreamingQuery:
    """Append alerts and clearings to ``out`` while payloads stream in by fetch time.

    A body entry vouches for its station from the payload's fetch until
    ``silent_hours`` after the entry's instant; one delivered later than that
    vouches for nothing. A micro-batch holds one row a payload in a station's
    group, so the files read at once bound its memory.
    """
    newest = F.array_max(F.transform(F.map_keys(body_map(T.StringType())), lambda key: parse_instant_strict(key, "instant key")))
    heard = stream.withWatermark("fetched_at", "1 millisecond").select(
        "station_id", "fetched_at", F.unix_micros("fetched_at").alias("fetched"),
        (F.unix_micros(newest) + silent_hours * 3_600_000_000).alias("vouched")).where("vouched > unix_micros(fetched_at)")
    alerts = heard.groupBy("station_id").applyInPandasWithState(_watch, _ALERTS, "until bigint", "append", GroupStateTimeout.EventTimeTimeout)
    return (alerts.writeStream.queryName("outage_alerts").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).format("parquet").start(out))


def read_outage_alerts(spark: SparkSession, out: str, silent_hours: int = 3) -> DataFrame:
    """station_id, alert_at, last_reading, cleared_at: every silence once, with
    its end if the station has reported again. A silence that ended the moment
    it began is none."""
    alerts = spark.read.schema(_ALERTS).parquet(out).groupBy("station_id", "alert_at").agg(F.min("cleared_at").alias("cleared_at"))
    return alerts.where("cleared_at IS NULL OR cleared_at > alert_at").select(
        "station_id", "alert_at", (F.col("alert_at") - F.expr(f"INTERVAL {silent_hours} HOURS")).alias("last_reading"), "cleared_at")
