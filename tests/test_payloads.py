"""Flattening and deduplication of saved payloads and typing of the archive."""

from __future__ import annotations

from datetime import datetime

import pytest
from conftest import assert_frames_match
from pyspark.sql import functions as F

import bruteforce as bf
from meteoframe.sources import tables
from meteoframe.sources.archive import archive_quarantine, typed_archive
from meteoframe.sources.payloads import observations, readings

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_readings_match_bruteforce(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    actual = readings(tables.reading_payloads(spark, root)).toPandas()
    assert_frames_match(actual, bf.readings(root), ["station_id", "ts"])


@pytest.mark.parametrize("scale", SCALES)
def test_observations_match_bruteforce(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    actual = observations(tables.observation_payloads(spark, root)).toPandas()
    assert_frames_match(actual, bf.observations(root), ["station_id", "ts"])


@pytest.mark.parametrize("scale", SCALES)
def test_archive_matches_bruteforce(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    actual = typed_archive(tables.archive_rows(spark, root)).toPandas()
    expected = bf.archive(root)
    assert len(actual) == len(expected)
    key = ["station_id", "ts", "archive_file"]
    a = actual.sort_values(key + ["temperature", "rainfall", "humidity"]).reset_index(drop=True)
    e = expected.sort_values(key + ["temperature", "rainfall", "humidity"]).reset_index(drop=True)
    for col in ["temperature", "rainfall", "humidity"]:
        assert ((a[col] == e[col]) | (a[col].isna() & e[col].isna())).all(), col


def _payloads(spark, rows):
    return spark.createDataFrame(
        rows, "payload_id long, station_id long, fetched_at timestamp, file_path string, body string")


def test_latest_copy_wins_and_spellings_merge(spark):
    from datetime import datetime

    t1, t2 = datetime(2024, 6, 1, 12), datetime(2024, 6, 1, 13)
    rows = [
        # Same instant spelled three ways; the repeated key later in the body wins.
        (1, 7, t1, "a/1.json",
         '{"2024-06-01T10:00:00Z": {"temperature_c": 1}, '
         '"2024-06-01T06:00:00-04:00": {"temperature_c": 2, "battery_v": 3.1}, '
         '"2024-06-01 10:15:00.250+00:00": {"temperature_c": null}}'),
        # A later fetch corrects 10:00; the stored duplicate row changes nothing.
        (2, 7, t2, "a/2.json", '{"2024-06-01T10:00:00": {"temperature_c": 5, "rainfall_in": 3}}'),
        (2, 7, t2, "a/2.json", '{"2024-06-01T10:00:00": {"temperature_c": 5, "rainfall_in": 3}}'),
        (3, 8, t1, "b/1.json", "{}"),
    ]
    out = readings(_payloads(spark, rows)).orderBy("ts").toPandas()
    assert len(out) == 2
    first = out.iloc[0]
    assert first.temperature_c == 5.0 and first.rainfall_in == 3.0 and first.payload_id == 2
    second = out.iloc[1]
    assert str(second.ts) == "2024-06-01 10:15:00.250000" and second.temperature_c != second.temperature_c


def test_body_that_is_not_an_object_of_objects_fails(spark):
    from datetime import datetime

    rows = [(1, 7, datetime(2024, 1, 1), "x.json", '{"2024-01-01T00:00:00Z": 5}')]
    with pytest.raises(Exception):
        readings(_payloads(spark, rows)).collect()


def test_malformed_instant_key_fails(spark):
    from datetime import datetime

    rows = [(1, 7, datetime(2024, 1, 1), "x.json", '{"yesterday": {"temperature_c": 1}}')]
    with pytest.raises(Exception):
        readings(_payloads(spark, rows)).collect()


def test_archive_tokens_and_quarantine(spark):
    rows = [
        ("f.csv", 7, "2024-01-01T00:00:00Z", " 1.5", "NA", ""),
        ("f.csv", 7, "2024-01-01 00:00:00", "n/a", " null", "NaN"),
        ("f.csv", 7, "2024-01-01 00:00:00", "n/a", " null", "NaN"),
        ("f.csv", 7, "01/02/2024 00:00", "1", "1", "1"),
        ("f.csv", 7, "2024-01-01T00:15:00-05:00", "hot", "1", "1"),
        ("f.csv", 7, "2024-01-01T00:30:00", "1", "1", "wet"),
    ]
    df = spark.createDataFrame(rows, "archive_file string, station_id long, ts_text string, "
                                     "temperature_text string, rainfall_text string, humidity_text string")
    typed = typed_archive(df).orderBy("ts").toPandas()
    assert len(typed) == 5
    assert typed.temperature.iloc[0] == 1.5
    assert typed.iloc[1:3].temperature.isna().all()
    reasons = sorted(archive_quarantine(df).select("reason").toPandas().reason)
    assert reasons == ["bad_humidity", "bad_temperature", "bad_timestamp"]


def test_station_id_stays_a_key(spark, data_dir):
    df = tables.reading_payloads(spark, f"{data_dir}/sf0.001")
    assert dict(df.dtypes)["station_id"] == "bigint"
    assert df.where(F.col("station_id").isNull()).count() == 0


@pytest.mark.parametrize("body", ['{"2024-01-01T00:00:00Z": null}', "", None, "null"])
def test_malformed_bodies_fail_instead_of_erasing_readings(spark, body):
    rows = [(1, 1, datetime(2024, 1, 1, 1), "a", body)]
    payloads = spark.createDataFrame(rows, "payload_id long, station_id long, fetched_at timestamp, file_path string, body string")
    with pytest.raises(Exception, match="payload body|MALFORMED"):
        readings(payloads).collect()


def test_an_empty_object_is_a_valid_body(spark):
    rows = [(1, 1, datetime(2024, 1, 1, 1), "a", "{}")]
    payloads = spark.createDataFrame(rows, "payload_id long, station_id long, fetched_at timestamp, file_path string, body string")
    assert readings(payloads).collect() == []
