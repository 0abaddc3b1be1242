"""Storing shared inputs keeps every row."""

from __future__ import annotations

from meteoframe import session


def test_stored_equals_its_input(spark):
    df = spark.range(0, 1000).selectExpr("id % 7 AS station_id", "id AS ts")
    kept = session.stored(df)
    assert sorted(kept.collect()) == sorted(df.collect())
