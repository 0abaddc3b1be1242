"""The station network in space: nearest neighbours and neighbour checks.

A sensor drifting away from its calibration is hard to see in its own series
but obvious next to the stations around it. These jobs find each located
station's nearest neighbours by great-circle distance and compare its hourly
temperature with theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe import session
from meteoframe.functions.calendar import hour_start
from meteoframe.operators.spatial import k_nearest
from meteoframe.plans.quality import METRIC_RANGES
from meteoframe.sources import tables
from meteoframe.sources.payloads import readings

# The nearest-neighbour query names this SQL as its own check: the same
# ranking by brute force over all located pairs (a small registry only).
NEAREST_NEIGHBOR_STATIONS_SQL = """
WITH located AS (
    SELECT station_id, latitude, longitude FROM stations
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
pairs AS (
    SELECT a.station_id, b.station_id AS neighbor_id,
           2 * 6371.0088 * asin(sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS distance_km
    FROM located a JOIN located b ON a.station_id <> b.station_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id
                                 ORDER BY distance_km, neighbor_id) AS rank
    FROM pairs
)
SELECT station_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance_km
FROM ranked WHERE rank <= 3
"""


def nearest_neighbor_stations(stations: DataFrame, k: int = 3) -> DataFrame:
    """station_id, rank, neighbor_id, distance_km for every located station."""
    located = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    knn = k_nearest(located.select(F.col("station_id").alias("id"),
                                   F.col("latitude").alias("lat"),
                                   F.col("longitude").alias("lon")), k)
    return knn.select(F.col("id").alias("station_id"), "rank", "neighbor_id", "distance_km")


def hourly_temperature(readings_df: DataFrame) -> DataFrame:
    """station_id, hour, temperature_c: mean of the hour's plausible readings."""
    lo, hi = METRIC_RANGES["temperature_c"]
    t = F.col("temperature_c")
    return (readings_df.where(t.between(lo, hi))
            .groupBy("station_id", hour_start("ts").alias("hour"))
            .agg(F.avg(t).alias("temperature_c")))


def neighbor_temperature_deviation(stations: DataFrame, readings_df: DataFrame, k: int = 3,
                                   max_km: float = 150.0) -> DataFrame:
    """Each station's hourly mean temperature against the median of its up to
    ``k`` nearest neighbours within ``max_km`` that reported in the same hour.

    Columns: station_id, hour, temperature_c, neighbor_median_c,
    neighbors_reporting, deviation_c (station minus median). Hours in which
    no neighbour reported are left out. Each (station, hour) group holds at
    most ``k`` values, so the exact median is cheap; the joins shuffle on
    (station, hour) keys, which spread a busy station over many tasks.
    """
    near = (nearest_neighbor_stations(stations, k)
            .where(F.col("distance_km") <= max_km)
            .select("station_id", "neighbor_id"))
    hourly = hourly_temperature(readings_df)
    theirs = (near.join(hourly.withColumnRenamed("station_id", "neighbor_id"), "neighbor_id")
              .groupBy("station_id", "hour")
              .agg(F.median("temperature_c").alias("neighbor_median_c"),
                   F.count("*").cast("int").alias("neighbors_reporting")))
    return (hourly.join(theirs, ["station_id", "hour"])
            .select("station_id", "hour", "temperature_c", "neighbor_median_c",
                    "neighbors_reporting",
                    (F.col("temperature_c") - F.col("neighbor_median_c")).alias("deviation_c")))


# Jobs over a folder of stored feed tables -------------------------------


def nearest_neighbor_stations_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return nearest_neighbor_stations(tables.stations(spark, root))


def neighbor_temperature_deviation_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    # The hourly means are read twice (each station's own and its
    # neighbours'); store the needed columns once rather than parse twice.
    r = readings(tables.reading_payloads(spark, root))
    return neighbor_temperature_deviation(
        tables.stations(spark, root),
        session.stored(r.select("station_id", "ts", "temperature_c")))
