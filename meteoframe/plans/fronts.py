"""Cold fronts: the pressure falls, the air cools quickly, the pressure rises."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe import session
from meteoframe.plans.climate import hourly_temperature_change, pressure_tendency
from meteoframe.sources import tables
from meteoframe.sources.payloads import readings

_PASSAGE = "station_id bigint, cooling_hour timestamp, fall_hour timestamp, rise_hour timestamp, change_c double"


def front_candidates(tendency: DataFrame, change: DataFrame, cooling_c: float = 2.0, hours: int = 6) -> DataFrame:
    """Hours in which a station cooled by ``cooling_c`` or more, with the latest
    hour of falling pressure up to ``hours`` before and the earliest of rising
    pressure up to ``hours`` after. Hours that lack either are left out.

    Each cooling hour looks its neighbouring hours up by key, across midnights
    and month ends, so no station's series is gathered.
    """
    cooling = change.where((F.col("hours_between") == 1) & (F.col("change_c") <= -cooling_c)).select(
        "station_id", F.col("hour").alias("cooling_hour"), "change_c")
    steps = F.explode(F.sequence(F.lit(-hours), F.lit(hours)))
    around = cooling.withColumn("step", steps).withColumn("hour", F.timestamp_seconds(F.unix_seconds("cooling_hour") + F.col("step") * 3600))
    moving = tendency.where(F.col("tendency").isin("falling", "rising")).select("station_id", "hour", "tendency")
    fall = F.max(F.when((F.col("tendency") == "falling") & (F.col("step") < 0), F.col("hour")))
    rise = F.min(F.when((F.col("tendency") == "rising") & (F.col("step") > 0), F.col("hour")))
    return (around.join(moving, ["station_id", "hour"]).groupBy("station_id", "cooling_hour", "change_c")
            .agg(fall.alias("fall_hour"), rise.alias("rise_hour")).where("fall_hour IS NOT NULL AND rise_hour IS NOT NULL"))


def front_passages(candidates: DataFrame) -> DataFrame:
    """The candidates that are fronts of their own: in time order, each whose
    pressure fell only after it had risen behind the front before.

    Which candidates count hangs on those before, so a station's are walked one
    by one. They are few: a small share of the hours on record.
    """
    def walk(found: pd.DataFrame) -> pd.DataFrame:
        found, kept, risen = found.sort_values("cooling_hour"), [], None
        for fall, rise in zip(found.fall_hour, found.rise_hour):
            kept.append(risen is None or fall > risen)
            risen = rise if kept[-1] else risen
        return found[kept]
    columns = [part.split()[0] for part in _PASSAGE.split(", ")]
    return candidates.select(*columns).groupBy("station_id").applyInPandas(walk, _PASSAGE)


def front_passages_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    rows = session.stored(readings(tables.reading_payloads(spark, root)).select("station_id", "ts", "temperature_c", "pressure_hPa"))
    return front_passages(front_candidates(pressure_tendency(rows), hourly_temperature_change(rows)))
