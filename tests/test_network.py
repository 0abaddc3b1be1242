"""Nearest neighbours on the sphere and the neighbour temperature check."""

from __future__ import annotations

import random
from datetime import datetime

import duckdb
import pandas as pd
import pytest
from conftest import assert_frames_match

from meteoframe.plans import network
from meteoframe.sources import tables

KEY = ["station_id", "rank"]


def _oracle(stations: pd.DataFrame) -> pd.DataFrame:
    con = duckdb.connect()
    con.register("stations", stations)
    return con.execute(network.NEAREST_NEIGHBOR_STATIONS_SQL).df()


def test_nearest_neighbors_of_clusters_poles_and_shared_sites(spark):
    rng = random.Random(7)
    rows, sid = [], 0
    for _ in range(4):
        clat, clon = rng.uniform(-70, 70), rng.uniform(-180, 180)
        for _ in range(120):
            rows.append((sid, clat + rng.gauss(0, 0.3), clon + rng.gauss(0, 0.3)))
            sid += 1
    for _ in range(25):  # one site shared by many stations
        rows.append((sid, 10.0, 20.0))
        sid += 1
    for lat, lon in [(90.0, 0.0), (-90.0, 45.0), (0.0, 180.0), (0.0, -179.999), (45.0, 7.0)]:
        rows.append((sid, lat, lon))
        sid += 1
    rows += [(sid, None, 5.0), (sid + 1, None, None)]  # unlocated stations are skipped
    pdf = pd.DataFrame(rows, columns=["station_id", "latitude", "longitude"])
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                               "station_id long, latitude double, longitude double")
    actual = network.nearest_neighbor_stations(df).toPandas()
    assert_frames_match(actual, _oracle(pdf), KEY, tol=1e-9)


def test_two_and_one_station(spark):
    two = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0)],
                                "station_id long, latitude double, longitude double")
    got = network.nearest_neighbor_stations(two).toPandas().sort_values("station_id")
    assert got["neighbor_id"].tolist() == [2, 1]
    assert abs(got["distance_km"].iloc[0] - 111.19508) < 1e-3
    one = spark.createDataFrame([(1, 0.0, 0.0)], "station_id long, latitude double, longitude double")
    assert network.nearest_neighbor_stations(one).count() == 0


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_nearest_neighbors_match_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    actual = network.nearest_neighbor_stations_job(spark, root).toPandas()
    stations = tables.stations(spark, root).toPandas()
    assert_frames_match(actual, _oracle(stations), KEY, tol=1e-9)


def test_neighbor_deviation_uses_median_of_reporting_neighbors(spark):
    stations = spark.createDataFrame(
        [(1, 40.0, -75.0), (2, 40.1, -75.0), (3, 40.0, -75.1), (4, 39.9, -75.0), (5, 10.0, 10.0)],
        "station_id long, latitude double, longitude double")
    h = datetime(2024, 5, 1, 12)
    rows = [(1, h, 20.0), (1, h.replace(minute=30), 22.0), (2, h, 15.0), (3, h, 16.0),
            (4, h, -999.0), (4, h.replace(minute=15), 30.0), (5, h, 0.0)]
    readings_df = spark.createDataFrame(rows, "station_id long, ts timestamp, temperature_c double")
    got = (network.neighbor_temperature_deviation(stations, readings_df)
           .toPandas().set_index("station_id"))
    assert got.loc[1, "temperature_c"] == 21.0
    assert got.loc[1, "neighbor_median_c"] == 16.0  # the -999 sentinel is not a reading
    assert got.loc[1, "neighbors_reporting"] == 3
    assert got.loc[1, "deviation_c"] == 5.0
    assert 5 not in got.index  # no neighbour within reach
