"""Responses checked before they are ingested.

A failed fetch leaves an error page, half a body or nothing at all. The typed
tables refuse such bodies, so the inbox is split first: bad responses are set
aside with a reason, and good ones go on in a plain form that holds each entry
once and no unknown fields.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.functions.timeparse import parse_instant
from meteoframe.schemas import METRIC_FIELDS, OBSERVATION_VALUE

KNOWN_FIELDS = frozenset((*METRIC_FIELDS, *OBSERVATION_VALUE.fieldNames()))

_CHECKED = "payload_id bigint, feed string, station_id bigint, fetched_at timestamp, file_path string, body string"


def _last_wins(pairs: list) -> dict:
    """An object as a dict in the order of each name's last appearance."""
    out: dict = {}
    for name, value in pairs:
        out.pop(name, None)
        out[name] = value
    return out


def _no_constant(name: str):
    raise ValueError(name)


# Numbers are read as floats whatever their length; NaN and Infinity are no JSON.
_DECODER = json.JSONDecoder(object_pairs_hook=_last_wins, parse_int=float, parse_constant=_no_constant)


def check(body: str | None) -> tuple[str | None, list[str], bool, str | None]:
    """(reason, keys, bad value found, plain body) of a response body.

    ``reason`` covers what is wrong with the body as a whole. Numbers beyond the
    range of a double count as absent in the plain body, and a body nested too
    deeply to be read as ``not_json``.
    """
    if body is None or not body.strip():
        return "empty", [], False, None
    try:
        entries = _DECODER.decode(body)
    except (ValueError, RecursionError):
        return "not_json", [], False, None
    if not isinstance(entries, dict) or not all(isinstance(e, dict) for e in entries.values()):
        return "not_object", [], False, None
    plain = {key: {f: v for f, v in entry.items() if f in KNOWN_FIELDS and v is not None} for key, entry in entries.items()}
    if not all(isinstance(v, float) for entry in plain.values() for v in entry.values()):
        return None, list(entries), True, None
    finite = {key: {f: v for f, v in entry.items() if math.isfinite(v)} for key, entry in plain.items()}
    return None, list(entries), False, json.dumps(finite)


def checked(inbox: DataFrame) -> DataFrame:
    """``inbox`` with a ``reason``, null for good responses, and ``plain``, the
    body to ingest.

    The reason is the first that applies: ``empty``, ``not_json``,
    ``not_object`` (not an object of objects), ``bad_timestamp`` (a key that is
    no date-time), ``bad_value`` (a known field that is neither a number nor
    null). Of a repeated key or field only the last counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*map(check, batch.column("body").to_pylist()))
            columns = [pa.array(c, t) for c, t in zip(found, (pa.string(), pa.list_(pa.string()), pa.bool_(), pa.string()))]
            if columns:
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "reason", "keys", "bad_value", "plain"])

    looked_at = inbox.mapInArrow(run, f"{_CHECKED}, reason string, keys array<string>, bad_value boolean, plain string")
    no_instant = F.exists("keys", lambda key: parse_instant(key).isNull())
    reason = F.coalesce("reason", F.when(no_instant, "bad_timestamp").when(F.col("bad_value"), "bad_value"))
    return looked_at.withColumn("reason", reason).drop("keys", "bad_value")


def malformed(inbox: DataFrame) -> DataFrame:
    """The bad responses with body and reason, each payload once."""
    return checked(inbox).where(F.col("reason").isNotNull()).drop("plain").dropDuplicates(["payload_id"])


def good_payloads(inbox: DataFrame, feed: str) -> DataFrame:
    """The good responses of ``feed`` (``readings`` or ``observations``) as a payload table."""
    good = checked(inbox.where(F.col("feed") == feed)).where(F.col("reason").isNull())
    return good.select("payload_id", "station_id", "fetched_at", "file_path", F.col("plain").alias("body"))
