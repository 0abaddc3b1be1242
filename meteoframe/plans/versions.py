"""How daily figures changed as late and corrected responses came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe import DEFAULT_ZONE, session
from meteoframe.functions.calendar import local_date
from meteoframe.operators.daily import fahrenheit_2, inches_2, observation_days
from meteoframe.sources import tables
from meteoframe.sources.payloads import observation_entries


def known_values(observation_payloads: DataFrame) -> DataFrame:
    """station_id, ts, temperature, rainfall, known_from, known_to: each value of
    an instant with the time during which it was the latest fetched. A later copy
    with the same values changes nothing."""
    winner = F.max_by(F.struct("temperature", "rainfall"), F.struct("file_path", "pos")).alias("v")
    fetched = observation_entries(observation_payloads).groupBy("station_id", "ts", "fetched_at").agg(winner)
    in_turn = Window.partitionBy("station_id", "ts").orderBy("fetched_at")
    # The value before is null for a new instant only, as a struct of nulls is not.
    changed = fetched.withColumn("before", F.lag("v").over(in_turn)).where(~F.col("v").eqNullSafe(F.col("before")))
    return changed.select("station_id", "ts", "v.*", F.col("fetched_at").alias("known_from"), F.lead("fetched_at").over(in_turn).alias("known_to"))


def daily_summary_versions(observation_payloads: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """station_id, local_date, version, valid_from, valid_to, cur_min_temp,
    cur_max_temp, cur_avg_temp, daily_rainfall.

    A version begins with every fetch that changed what is known of a station's
    day. Each day's values meet the versions in which they were known, and both
    are few whatever the length of the record.
    """
    values = session.stored(known_values(observation_payloads).withColumn("day", local_date("ts", zone)))
    versions = values.select("station_id", "day", F.col("known_from").alias("valid_from")).distinct()
    during = (F.col("valid_from") >= F.col("known_from")) & (F.col("known_to").isNull() | (F.col("valid_from") < F.col("known_to")))
    known = values.join(versions.withColumnsRenamed({"station_id": "_station", "day": "_day"}),
                        (F.col("station_id") == F.col("_station")) & (F.col("day") == F.col("_day")) & during)
    in_turn = Window.partitionBy("station_id", "local_date").orderBy("valid_from")
    return observation_days(known, zone, "valid_from").select(
        "station_id", "local_date", F.row_number().over(in_turn).alias("version"), "valid_from", F.lead("valid_from").over(in_turn).alias("valid_to"),
        fahrenheit_2("min_c").alias("cur_min_temp"), fahrenheit_2("max_c").alias("cur_max_temp"), fahrenheit_2("avg_c").alias("cur_avg_temp"),
        inches_2("rain_tips").alias("daily_rainfall"))


def daily_summary_versions_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return daily_summary_versions(tables.observation_payloads(spark, root))
