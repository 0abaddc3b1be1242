"""Joining rows with the entry of a log that was in force at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_force(rows: DataFrame, log: DataFrame, key: str = "station_id", at: str = "ts") -> DataFrame:
    """``rows`` with ``change``, a struct of the latest log entry of their key at
    or before their time; null before the first.

    ``log`` has the key, ``since`` and further columns, which make up the struct;
    a key has at most one entry a moment. The log is cut into periods inside the
    months in which a key has rows, each month opening with what is still in
    force. Rows then meet only their own month's few periods, and a key with very
    many rows is spread over its months. ``rows`` is read twice.
    """
    values = [c for c in log.columns if c not in (key, "since")]
    rows = rows.withColumn("_month", F.date_trunc("month", at))
    opening = rows.select(key, "_month").distinct().select(key, "_month", F.col("_month").alias("_since"), F.lit(True).alias("_opens"))
    entries = log.select(key, F.date_trunc("month", "since").alias("_month"), F.col("since").alias("_since"), F.lit(False).alias("_opens"),
                         F.struct(*values).alias("change"))
    so_far = Window.partitionBy(key).orderBy("_since", "_opens")
    in_month = Window.partitionBy(key, "_month").orderBy("_since", "_opens")
    periods = (
        opening.unionByName(entries, allowMissingColumns=True)
        .withColumn("change", F.last("change", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_until", F.lead("_since").over(in_month)).drop("_opens").withColumnRenamed(key, "_key").withColumnRenamed("_month", "_of")
    )
    during = (F.col(at) >= F.col("_since")) & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    met = rows.join(periods, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_month") == F.col("_of")) & during)
    return met.drop("_month", "_of", "_key", "_since", "_until")
