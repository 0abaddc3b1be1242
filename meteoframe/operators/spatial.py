"""Exact k-nearest neighbours on the sphere without a cross join.

Points are placed on the unit sphere as 3D vectors and hashed into a cubic
grid. Great-circle distance grows with chord length, so every point within
chord ``h`` of a query lies in the 27 grid cells around the query's cell of
side ``h``. A query whose k-th nearest candidate in those cells is no
farther than ``h`` is therefore answered exactly; the others retry on a grid
twice as coarse. Grids run from fine to coarse, so dense clusters are
answered on small neighbourhoods and only sparse points ever see coarse
cells; the coarsest grid (side 2) holds the whole sphere and answers the
rest. Each level is one equi-join on the cell key plus a ranking window per
query, and only unanswered queries go on to the next level.

Points with identical coordinates form one site. A site keeps only its k+1
smallest ids as candidates (ties in distance rank by smaller id, so no
other id of the site can ever be chosen), which keeps a crowded site from
producing all pairs within it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoframe import session

# Mean Earth radius in km, the sphere the distances are measured on.
EARTH_RADIUS_KM = 6371.0088

# Finest grid side as a chord of the unit sphere (about 390 m on Earth).
_FINEST_SIDE = 2.0 ** -14


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def _unit_vector(df: DataFrame, lat: str, lon: str) -> DataFrame:
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    return (df.withColumn("_x", F.cos(phi) * F.cos(lam))
              .withColumn("_y", F.cos(phi) * F.sin(lam))
              .withColumn("_z", F.sin(phi)))


def _cell(side: float, prefix: str = "") -> list[Column]:
    return [F.floor(F.col(f"{prefix}_{a}") / F.lit(side)).alias(f"_c{a}") for a in "xyz"]


def _site_candidates(points: DataFrame, k: int) -> DataFrame:
    """The k+1 smallest ids of each site, ranked in two steps so that a site
    holding a large share of all points is ranked by many tasks."""
    site = ["lat", "lon"]
    salted = points.withColumn("_salt", F.pmod(F.xxhash64("id"), F.lit(64)))
    first = Window.partitionBy(*site, "_salt").orderBy("id")
    few = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k + 1)
    second = Window.partitionBy(*site).orderBy("id")
    return (few.drop("_r", "_salt")
               .withColumn("_r", F.row_number().over(second))
               .where(F.col("_r") <= k + 1)
               .drop("_r"))


def _start_side(sites: int) -> float:
    """A grid side a sixteenth of the mean spacing of uniformly spread sites,
    never finer than the finest grid."""
    spacing = math.sqrt(4 * math.pi / max(sites, 1))
    side = _FINEST_SIDE
    while side * 2 <= spacing / 16 and side < 2.0:
        side *= 2
    return side


def k_nearest(points: DataFrame, k: int = 3) -> DataFrame:
    """The k nearest other points of every point.

    ``points`` has columns id (bigint), lat and lon (degrees, non-null).
    Returns id, rank (1 = nearest), neighbor_id and distance_km, with fewer
    than k rows for a point when fewer other points exist. Equal distances
    rank by smaller neighbor_id.
    """
    spark = points.sparkSession
    session.checkpoint_root(spark)
    points = points.select(F.col("id").cast("bigint"), F.col("lat").cast("double"),
                           F.col("lon").cast("double"))
    candidates = _unit_vector(_site_candidates(points, k), "lat", "lon").checkpoint()
    sites = candidates.select("lat", "lon", "_x", "_y", "_z").distinct().checkpoint()
    side = _start_side(sites.count())

    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)])
    by_site = Window.partitionBy("q_lat", "q_lon").orderBy("distance_km", "neighbor_id")
    answered = []
    pending = sites
    while True:
        last = side >= 2.0
        queries = (pending.select(F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon"),
                                  F.col("_x").alias("q_x"), F.col("_y").alias("q_y"),
                                  F.col("_z").alias("q_z"), *_cell(side))
                   .withColumn("_o", F.explode(offsets))
                   .select("q_lat", "q_lon", "q_x", "q_y", "q_z",
                           (F.col("_cx") + F.col("_o.dx")).alias("_cx"),
                           (F.col("_cy") + F.col("_o.dy")).alias("_cy"),
                           (F.col("_cz") + F.col("_o.dz")).alias("_cz")))
        cells = candidates.select("id", "lat", "lon", "_x", "_y", "_z", *_cell(side))
        pairs = (queries.join(cells, ["_cx", "_cy", "_cz"])
                 .where((F.col("lat") != F.col("q_lat")) | (F.col("lon") != F.col("q_lon")))
                 .select("q_lat", "q_lon", F.col("id").alias("neighbor_id"),
                         haversine_km(F.col("q_lat"), F.col("q_lon"), F.col("lat"), F.col("lon"))
                         .alias("distance_km"),
                         F.sqrt(F.pow(F.col("_x") - F.col("q_x"), 2)
                                + F.pow(F.col("_y") - F.col("q_y"), 2)
                                + F.pow(F.col("_z") - F.col("q_z"), 2)).alias("chord")))
        top = pairs.withColumn("rank", F.row_number().over(by_site)).where(F.col("rank") <= k)
        if last:
            answered.append(top)
            break
        # Answered: the k-th candidate lies within the grid side (with a margin
        # for rounding), so nothing outside the 27 cells can be nearer.
        kth = top.where(F.col("rank") == k).where(F.col("chord") <= F.lit(side * (1 - 1e-9)))
        done = kth.select("q_lat", "q_lon").checkpoint()
        answered.append(top.join(done, ["q_lat", "q_lon"], "left_semi"))
        pending = pending.join(done.withColumnRenamed("q_lat", "lat").withColumnRenamed("q_lon", "lon"),
                               ["lat", "lon"], "left_anti").checkpoint()
        if pending.isEmpty():
            break
        side *= 2

    other_sites = answered[0]
    for part in answered[1:]:
        other_sites = other_sites.unionByName(part)
    other_sites = other_sites.select(F.col("q_lat").alias("lat"), F.col("q_lon").alias("lon"),
                                     "neighbor_id", "distance_km")
    same_site = (candidates.select("lat", "lon", F.col("id").alias("neighbor_id"))
                 .withColumn("distance_km", F.lit(0.0)))
    options = (points.join(other_sites.unionByName(same_site), ["lat", "lon"])
               .where(F.col("id") != F.col("neighbor_id")))
    per_point = Window.partitionBy("id").orderBy("distance_km", "neighbor_id")
    return (options.withColumn("rank", F.row_number().over(per_point))
            .where(F.col("rank") <= k)
            .select("id", F.col("rank").cast("int"), "neighbor_id", "distance_km"))
