"""How well each firmware version serves its sensors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe import session
from meteoframe.operators.periods import in_force
from meteoframe.plans.quality import METRIC_RANGES
from meteoframe.schemas import METRIC_FIELDS
from meteoframe.sources import tables
from meteoframe.sources.payloads import readings


def _version(text: str) -> Column:
    """A trimmed version; null stands for an unknown one."""
    return F.nullif(F.trim(text), F.lit(""))


def firmware_metric_quality(stations: DataFrame, changes: DataFrame, readings_df: DataFrame) -> DataFrame:
    """firmware, metric, stations, readings, missing_share, violation_share: for
    each version and metric, the share of readings without a value and the share
    of values that are physically implausible.

    A reading belongs to the version last installed at its time, or to the
    registry's before the first logged installation. Readings are counted per
    station and installation first, so only these few counts meet the registry.
    """
    installed = changes.where(F.lower(F.trim("kind")) == "firmware").groupBy("station_id", F.col("changed_at").alias("since")).agg(
        F.max_by(F.struct(_version("detail").alias("version")), "change_id").alias("e")).select("station_id", "since", "e.version")
    present = [F.count(f).alias(f"n{k}") for k, f in enumerate(METRIC_FIELDS)]
    outside = [F.count_if(~F.col(f).between(*METRIC_RANGES[f])).alias(f"bad{k}") for k, f in enumerate(METRIC_FIELDS)]
    counts = in_force(readings_df, installed).groupBy("station_id", "change").agg(F.count(F.lit(1)).alias("readings"), *present, *outside)
    registry = stations.select("station_id", _version("firmware").alias("registered"))
    version = F.when(F.col("change").isNull(), F.col("registered")).otherwise(F.col("change.version"))
    totals = counts.join(registry, "station_id", "left").groupBy(version.alias("firmware")).agg(
        F.count_distinct("station_id").alias("stations"), F.sum("readings").alias("readings"),
        *[F.sum(f"{c}{k}").alias(f"{c}{k}") for c in ("n", "bad") for k in range(len(METRIC_FIELDS))])
    metrics = F.explode(F.array(*[F.struct(F.lit(f).alias("metric"), F.col(f"n{k}").alias("n"), F.col(f"bad{k}").alias("bad"))
                                  for k, f in enumerate(METRIC_FIELDS)]))
    return totals.select("firmware", "stations", "readings", metrics.alias("m")).select(
        "firmware", "m.metric", "stations", "readings", (1 - F.col("m.n") / F.col("readings")).alias("missing_share"),
        F.try_divide("m.bad", "m.n").alias("violation_share"))


def firmware_metric_quality_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    rows = session.stored(readings(tables.reading_payloads(spark, root)).drop("payload_id"))
    return firmware_metric_quality(tables.stations(spark, root), tables.station_changes(spark, root), rows)
