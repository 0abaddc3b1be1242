"""Temperature maps: estimates on a regular grid between the stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe import DEFAULT_ZONE, session
from meteoframe.functions.calendar import local_date
from meteoframe.operators.spatial import EARTH_RADIUS_KM, haversine_km
from meteoframe.plans.quality import METRIC_RANGES
from meteoframe.sources import tables
from meteoframe.sources.payloads import readings

#: Grid points are this many to a degree.
PER_DEGREE = 2


def grid_points_near(stations: DataFrame, max_km: float = 200.0) -> DataFrame:
    """station_id, latitude, longitude, distance_km: the grid points at most
    ``max_km`` from each located station.

    Only the points of a band around the station are generated, across the date
    line where needed; next to a pole the band goes all the way round.
    """
    reach = max_km / EARTH_RADIUS_KM * 1.000001
    lat, lon = F.col("latitude"), F.col("longitude")
    located = stations.where(lat.between(-90, 90) & lon.between(-180, 180))
    steps = F.greatest(F.ceil((lat - F.degrees(F.lit(reach))) * PER_DEGREE), F.lit(-90 * PER_DEGREE)), \
        F.least(F.floor((lat + F.degrees(F.lit(reach))) * PER_DEGREE), F.lit(90 * PER_DEGREE))
    # The widest longitude difference that two points this close can have.
    ratio = F.sin(F.lit(reach)) / F.cos(F.radians(lat))
    round_pole = F.abs(F.radians(lat)) + reach >= F.radians(F.lit(90.0))
    width = F.degrees(F.asin(F.least(ratio, F.lit(1.0))))
    around = F.when(round_pole, F.sequence(F.lit(-180 * PER_DEGREE).cast("bigint"), F.lit(180 * PER_DEGREE - 1).cast("bigint"))).otherwise(
        F.sequence(F.ceil((lon - width) * PER_DEGREE), F.floor((lon + width) * PER_DEGREE)))
    turn = F.lit(360 * PER_DEGREE)
    rows = located.select("station_id", lat.alias("lat"), lon.alias("lon"), around.alias("around"), F.explode(F.sequence(*steps)).alias("y"))
    points = rows.select("station_id", "lat", "lon", (F.col("y") / PER_DEGREE).alias("latitude"), F.explode("around").alias("x")).withColumn(
        "longitude", (F.pmod(F.col("x") + turn / 2, turn) - turn / 2) / PER_DEGREE)
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
    return points.select("station_id", "latitude", "longitude", distance.alias("distance_km")).where(F.col("distance_km") <= max_km)


def temperature_map_daily(stations: DataFrame, readings_df: DataFrame, max_km: float = 200.0, zone: str = DEFAULT_ZONE) -> DataFrame:
    """local_date, latitude, longitude, temperature_c, stations, nearest_km: each
    day's mean temperatures of the stations near a grid point, weighted by the
    inverse square of their distance."""
    t = F.col("temperature_c")
    values = readings_df.where(t.between(*METRIC_RANGES["temperature_c"])).groupBy("station_id", local_date("ts", zone).alias("local_date")).agg(F.avg(t).alias("t"))
    weight = F.pow(F.greatest("distance_km", F.lit(0.001)), F.lit(-2.0))
    mean = F.sum(weight * F.col("t")) / F.sum(weight)
    return values.join(grid_points_near(stations, max_km), "station_id").groupBy("local_date", "latitude", "longitude").agg(
        # Rounding must not carry the mean beyond the values.
        F.greatest(F.min("t"), F.least(F.max("t"), mean)).alias("temperature_c"),
        F.count(F.lit(1)).alias("stations"), F.min("distance_km").alias("nearest_km"))


def temperature_map_daily_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return temperature_map_daily(tables.stations(spark, root), readings(tables.reading_payloads(spark, root)))
