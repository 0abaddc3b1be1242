"""Feed audits against their SQL statements run in DuckDB."""

from __future__ import annotations

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from conftest import assert_frames_match

from meteoframe.plans import quality

TABLES = ("stations", "reading_payloads", "observation_payloads", "archive_rows")


def _duckdb(frames: dict[str, pd.DataFrame], sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name, frame in frames.items():
        con.register(name, frame)
    return con.execute(sql).df()


def _spark_frames(spark, frames: dict[str, pd.DataFrame]):
    return {name: spark.createDataFrame(frame) for name, frame in frames.items()}


def test_unregistered_stations_on_built_tables(spark):
    frames = {
        "stations": pd.DataFrame({"station_id": [1, 2]}),
        "reading_payloads": pd.DataFrame({"station_id": [1, 3, 3, 3, 4]}),  # 3 repeated
        "observation_payloads": pd.DataFrame({"station_id": [2, 4, 5]}),
        "archive_rows": pd.DataFrame({"station_id": [1, 1, 6, 6]}),
    }
    s = _spark_frames(spark, frames)
    actual = quality.unregistered_stations(
        s["stations"], {k: v for k, v in s.items() if k != "stations"}).toPandas()
    expected = _duckdb(frames, quality.UNREGISTERED_STATIONS_SQL)
    assert len(expected) == 5
    assert_frames_match(actual, expected, ["station_id", "feed"])


def test_unregistered_stations_on_odd_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    frames = {t: pq.read_table(f"{root}/{t}.parquet", columns=["station_id"]).to_pandas()
              for t in TABLES}
    actual = quality.unregistered_stations_job(spark, root).toPandas()
    expected = _duckdb(frames, quality.UNREGISTERED_STATIONS_SQL)
    assert_frames_match(actual, expected, ["station_id", "feed"])
