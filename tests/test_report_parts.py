"""The parts of the yearly reports, each job run over small stored tables."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from meteoframe import session
from meteoframe.plans import  yearly

PAYLOADS = "payload_id long, station_id long, fetched_at timestamp, file_path string, body string"
ARCHIVE = "archive_file string, station_id long, ts_text string, temperature_text string, rainfall_text string, humidity_text string"
T0 = datetime(2024, 5, 2)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))

    def save(name, schema, *rows):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    # 03:00 UTC is still the day before in New York.
    seen = {"2024-05-01T03:00:00Z": {"temperature": 10, "rainfall": 1}, "2024-05-01T12:00:00Z": {"temperature": 20},
            "2024-05-01T08:15:00-04:00": {"temperature": 25, "rainfall": 4, "battery_v": 3}}
    save("observation_payloads", PAYLOADS, (1, 7, T0, "a", json.dumps(seen)), (2, 7, T0.replace(hour=1), "b", '{"2024-05-01T12:00:00Z": {"temperature": 15}}'))
    reading = {"temperature_c": 10, "pressure_hPa": 1000, "wind_speed_kph": 10, "humidity_percent": 50.25, "rainfall_in": 3}
    save("reading_payloads", PAYLOADS, (3, 7, T0, "a", json.dumps({"2024-05-01T12:00:00": reading})))
    save("archive_rows", ARCHIVE, ("f", 7, "2019-05-01T12:00:00Z", "0", "1", ""), ("f", 7, "2020-05-01 12:00:00Z", " 10", "NA", "50"), ("f", 7, "2020-05-01T13:00:00Z", "20", "4", "x"),
         ("f", 8, "2020-02-29T12:00:00Z", "NaN", "0", ""))
    return root


def rows(df) -> list[tuple]:
    """In the order of their texts."""
    return sorted(map(tuple, df.collect()), key=str)


def test_daily_figures_and_history(spark, root):
    assert rows(yearly.daily_temperature_job(spark, root)) == [(7, date(2024, 4, 30), 50.0, 50.0, 50.0), (7, date(2024, 5, 1), 59.0, 77.0, 68.0)]
    assert rows(yearly.daily_rainfall_job(spark, root)) == [(7, date(2024, 4, 30), 0.1, 0.1), (7, date(2024, 5, 1), 0.4, 0.5)]
    assert rows(yearly.temperature_climatology_job(spark, root)) == [(7, 5, 1, 32.0, 68.0, 50.0), (8, 2, 29, None, None, None)]
    assert rows(yearly.rainfall_climatology_job(spark, root)) == [(7, 5, 1, 2.5), (8, 2, 29, 0.0)]


def test_calendar_covers_the_year_of_every_station(spark, root):
    days = yearly.reporting_calendar_job(spark, root).collect()
    assert len(days) == len({(r.station_id, r.Date) for r in days}) == 2 * 366
    assert {r.station_id for r in days} == {7, 8} and all((r.Date.year, r.Date.month, r.Date.day) == (2024, r.month, r.day) for r in days)


def test_clusters_must_name_a_shared_folder():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Session)
