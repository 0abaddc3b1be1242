"""Yearly reports against a brute-force build and a hand-checked example."""

from __future__ import annotations

from datetime import datetime

import pytest
from conftest import assert_frames_match

import bruteforce as bf
from meteoframe.plans import yearly

AS_OF = "2024-10-15T16:00:00Z"
ROUNDED = {c: 2 for c in ["hist_min_temp", "hist_max_temp", "hist_avg_temp", "cur_min_temp",
                          "cur_max_temp", "cur_avg_temp", "daily_rainfall"]}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_yearly_report_matches_bruteforce(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    actual = yearly.yearly_report_job(spark, root, AS_OF).toPandas()
    expected = bf.yearly_report(root, datetime(2024, 10, 15, 16), 2024)
    assert_frames_match(actual, expected, ["station_id", "Date"], ROUNDED)
    assert (actual.groupby("station_id").size() == 366).all()


def _example(spark):
    """The worked example: one station, as_of 2023-01-05T12:00Z."""
    hist = [
        (1, "2020-02-29 17:00:00", 5.0, 0.0),
        (1, "2021-01-01 17:00:00", 0.0, 0.0),
        (1, "2021-01-02 04:45:00", 10.0, 2.0),
        (1, "2022-01-01 17:00:00", 20.0, None),
        (1, "2022-01-02 17:00:00", -5.0, 4.0),
        (1, "2023-01-01 02:00:00", 8.0, 5.0),
    ]
    cur = [
        (1, "2023-01-01 02:00:00", 8.0, 5.0),
        (1, "2023-01-01 05:00:00", 10.0, 1.0),
        (1, "2023-01-02 04:45:00", 15.0, None),
        (1, "2023-01-02 17:00:00", None, 2.0),
        (1, "2023-01-04 17:00:00", -40.0, None),
    ]
    schema = "station_id long, ts string, temperature double, rainfall double"
    archive = spark.createDataFrame(hist, schema).selectExpr(
        "station_id", "cast(ts as timestamp) ts", "temperature", "rainfall")
    obs = spark.createDataFrame(cur, schema).selectExpr(
        "station_id", "cast(ts as timestamp) ts", "temperature", "rainfall")
    return yearly.yearly_report(archive, obs, "2023-01-05T12:00:00Z").toPandas()


def test_worked_example(spark):
    out = _example(spark).set_index("Date")
    assert len(out) == 365
    d = {str(k): v for k, v in out.iterrows()}
    jan1, jan2, jan3, jan4, dec31 = (d["2023-01-01"], d["2023-01-02"], d["2023-01-03"],
                                     d["2023-01-04"], d["2023-12-31"])
    assert (jan1.hist_min_temp, jan1.hist_max_temp, jan1.hist_avg_temp) == (32.0, 68.0, 50.0)
    assert (jan1.cur_min_temp, jan1.cur_max_temp, jan1.cur_avg_temp) == (50.0, 59.0, 54.5)
    assert (jan1.hist_avg_rainfall, jan1.daily_rainfall, jan1.running_total) == (1.0, 0.1, 0.1)
    assert (jan2.hist_min_temp, jan2.hist_max_temp, jan2.hist_avg_temp) == (23.0, 23.0, 23.0)
    assert jan2.cur_avg_temp != jan2.cur_avg_temp
    assert (jan2.hist_avg_rainfall, jan2.daily_rainfall, jan2.running_total) == (4.0, 0.2, 0.3)
    assert jan3.drop("station_id").isna().all()
    assert (jan4.cur_min_temp, jan4.daily_rainfall, jan4.running_total) == (-40.0, 0.0, 0.3)
    assert (dec31.hist_min_temp, dec31.hist_avg_rainfall) == (46.4, 5.0)
    assert dec31.daily_rainfall != dec31.daily_rainfall
    assert "2023-02-29" not in d


def test_leap_year_has_february_29(spark):
    hist = spark.createDataFrame([(1, "2020-02-29 17:00:00", 5.0, 1.0)],
                                 "station_id long, ts string, temperature double, rainfall double") \
        .selectExpr("station_id", "cast(ts as timestamp) ts", "temperature", "rainfall")
    out = yearly.yearly_report(hist, hist.limit(0), "2024-03-01T00:00:00Z").toPandas()
    assert len(out) == 366
    feb29 = out[out.Date.astype(str) == "2024-02-29"].iloc[0]
    assert feb29.hist_avg_temp == 41.0 and feb29.cur_avg_temp != feb29.cur_avg_temp


def test_daily_rainfall_running_total_is_exact(spark):
    obs = spark.createDataFrame(
        [(1, "2024-01-01 17:00:00", 1.0, 1.0), (1, "2024-01-02 17:00:00", 1.0, 2.0),
         (1, "2024-01-03 17:00:00", 1.0, None), (1, "2025-01-01 17:00:00", 1.0, 4.0)],
        "station_id long, ts string, temperature double, rainfall double",
    ).selectExpr("station_id", "cast(ts as timestamp) ts", "temperature", "rainfall")
    out = yearly.daily_rainfall(obs).orderBy("local_date").toPandas()
    assert out.daily_rainfall.tolist() == [0.1, 0.2, 0.0, 0.4]
    assert out.running_total.tolist() == [0.1, 0.3, 0.3, 0.4]


def test_published_csv_round_trip(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path / "reports")
    published = yearly.yearly_dashboard_refresh_job(spark, root, AS_OF, out=out).toPandas()
    computed = yearly.yearly_report_job(spark, root, AS_OF).toPandas()
    assert_frames_match(published, computed, ["station_id", "Date"])
    station_dirs = list((tmp_path / "reports" / "temperature_summary").glob("station_id=*"))
    assert station_dirs
    lines = next(station_dirs[0].glob("part-*.csv")).read_text().splitlines()
    assert lines[0] == ("Date,hist_min_temp,hist_max_temp,hist_avg_temp,cur_min_temp,"
                        "cur_max_temp,cur_avg_temp")
    dates = [line.split(",")[0] for line in lines[1:]]
    assert dates == sorted(dates) and len(dates) == 366
    # Publishing again replaces the reports rather than appending to them.
    again = yearly.yearly_dashboard_refresh_job(spark, root, AS_OF, out=out).toPandas()
    assert len(again) == len(published)
