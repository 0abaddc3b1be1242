"""How much water crops need: reference evapotranspiration against rainfall.

Evapotranspiration of a well-watered grass surface follows the daily
Penman-Monteith method of FAO Irrigation and Drainage Paper 56; comments give
that paper's equation numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe import DEFAULT_ZONE, session
from meteoframe.functions.calendar import local_date
from meteoframe.functions.units import tips_to_inches
from meteoframe.plans.quality import METRIC_RANGES
from meteoframe.sources import tables
from meteoframe.sources.payloads import readings

_SOLAR = "solar_radiation_watts_per_meter_squared"
_MM_PER_INCH = 25.4
# Beyond this latitude some days have no sunrise or no sunset.
MAX_LATITUDE = 66.0


def _vapour_pressure(t: Column) -> Column:
    """Saturation vapour pressure at ``t`` °C, in kPa (11)."""
    return 0.6108 * F.exp(17.27 * t / (t + 237.3))


def clear_sky_inputs(latitude: Column, day_of_year: Column) -> Column:
    """Radiation at the top of the atmosphere in MJ/m² a day (21 to 25)."""
    phi = F.radians(latitude)
    season = 2 * math.pi / 365 * day_of_year
    distance = 1 + 0.033 * F.cos(season)
    declination = 0.409 * F.sin(season - 1.39)
    sunset = F.acos(-F.tan(phi) * F.tan(declination))
    return (24 * 60 / math.pi * 0.0820 * distance
            * (sunset * F.sin(phi) * F.sin(declination) + F.cos(phi) * F.cos(declination) * F.sin(sunset)))


def reference_evapotranspiration(t_min: Column, t_max: Column, dew_point: Column, wind_ms: Column,
                                 solar_mj: Column, latitude: Column, elevation: Column,
                                 day_of_year: Column) -> Column:
    """Millimetres a day, never negative."""
    t = (t_min + t_max) / 2
    psychrometric = 0.665e-3 * 101.3 * F.pow((293 - 0.0065 * elevation) / 293, F.lit(5.26))  # 7, 8
    saturation = (_vapour_pressure(t_max) + _vapour_pressure(t_min)) / 2  # 12
    slope = 4098 * _vapour_pressure(t) / F.pow(t + 237.3, F.lit(2))  # 13
    actual = _vapour_pressure(dew_point)  # 14
    clear_sky = (0.75 + 2e-5 * elevation) * clear_sky_inputs(latitude, day_of_year)  # 37
    shortwave = (1 - 0.23) * solar_mj  # 38
    kelvin4 = (F.pow(t_max + 273.16, F.lit(4)) + F.pow(t_min + 273.16, F.lit(4))) / 2
    longwave = (4.903e-9 * kelvin4 * (0.34 - 0.14 * F.sqrt(actual))
                * (1.35 * F.least(solar_mj / clear_sky, F.lit(1.0)) - 0.35))  # 39
    et0 = ((0.408 * slope * (shortwave - longwave)
            + psychrometric * 900 / (t + 273) * wind_ms * (saturation - actual))
           / (slope + psychrometric * (1 + 0.34 * wind_ms)))  # 6, 40
    return F.greatest(et0, F.lit(0.0))


def irrigation_demand_daily(stations: DataFrame, readings_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """station_id, local_date, et0_mm, rain_mm and both summed since 1 January.

    Implausible values count as missing. A day needs temperature, dew point,
    wind and sun, and a station its elevation and a latitude within
    ``MAX_LATITUDE``; other days and stations give no row.
    """
    fields = ("temperature_c", "dew_point_c", "wind_speed_kph", _SOLAR, "rainfall_in")
    plausible = [F.when(F.col(f).between(*METRIC_RANGES[f]), F.col(f)).alias(f) for f in fields]
    days = (
        readings_df.select("station_id", local_date("ts", zone).alias("local_date"), *plausible)
        .groupBy("station_id", "local_date")
        .agg(F.min("temperature_c").alias("t_min"), F.max("temperature_c").alias("t_max"),
             F.avg("dew_point_c").alias("dew_point"), (F.avg("wind_speed_kph") / 3.6).alias("wind_ms"),
             (0.0864 * F.avg(_SOLAR)).alias("solar_mj"),
             (_MM_PER_INCH * tips_to_inches(F.coalesce(F.sum("rainfall_in"), F.lit(0.0)))).alias("rain_mm"))
        .dropna(subset=["t_min", "dew_point", "wind_ms", "solar_mj"])
    )
    sites = stations.select("station_id", "latitude", "elevation_m").where(
        (F.abs("latitude") <= MAX_LATITUDE) & F.col("elevation_m").isNotNull())
    et0 = reference_evapotranspiration(
        *[F.col(c) for c in ("t_min", "t_max", "dew_point", "wind_ms", "solar_mj", "latitude", "elevation_m")],
        F.dayofyear("local_date"))
    so_far = (Window.partitionBy("station_id", F.year("local_date")).orderBy("local_date")
              .rowsBetween(Window.unboundedPreceding, 0))
    return days.join(sites, "station_id").select("station_id", "local_date", et0.alias("et0_mm"), "rain_mm").select(
        "*", F.sum("et0_mm").over(so_far).alias("et0_ytd_mm"), F.sum("rain_mm").over(so_far).alias("rain_ytd_mm"))


def irrigation_demand_daily_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return irrigation_demand_daily(tables.stations(spark, root), readings(tables.reading_payloads(spark, root)))
