"""The archive is split into accepted and rejected lines, both stored."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meteoframe.functions.measures import parse_measure
from meteoframe.functions.timeparse import parse_instant, parse_instant_strict
from meteoframe.sinks.writers import write_station_csv


def test_reports_are_written_by_many_tasks(spark, tmp_path):
    report = spark.range(40).selectExpr("id AS station_id", "DATE'2024-01-01' AS Date")
    write_station_csv(report, str(tmp_path / "report"), ["Date"])
    files = [p.name for p in (tmp_path / "report").rglob("part-*.csv")]
    assert len(files) == 40 and len({name[:10] for name in files}) > 4


def test_texts_are_parsed_once(spark):
    texts = spark.createDataFrame([("2024-05-01T10:00:00",)], "t string")
    plan = lambda column: texts.select(column.alias("parsed"))._jdf.queryExecution().analyzed().toString()
    assert plan(parse_instant_strict("t")).count("RLIKE") == 1
    assert plan(parse_measure("t")).count("regexp_extract") == 1


def test_offsets_of_instants(spark):
    ten = datetime(2024, 5, 1, 10)
    texts = {"2024-05-01T10:00:00": ten, "2024-05-01 10:00:00Z": ten, " 2024-05-01T12:00:00+02:00 ": ten, "2024-05-01T06:00:00-0400": ten, "2024-05-01T10:00:00.000001": ten.replace(microsecond=1),
             "2024-05-01T12:00:00.5+0200": ten.replace(microsecond=500000), "2024-05-01": None, "2024-05-01T10:00:00+2": None, "": None}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.date_format(parse_instant("t"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("ts")).collect()
    assert {r.t: r.ts for r in got} == {t: v and v.strftime("%Y-%m-%d %H:%M:%S.%f") for t, v in texts.items()}
