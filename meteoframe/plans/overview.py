"""The whole network over any period, from one stored summary a day.

A summary holds sketches of the day's stations and temperatures. Sketches of any
set of days can be merged, so a new question about a period reads a few rows
instead of the readings. Counts of stations are within 5 % and ranks of
percentiles within 2 %, with room to spare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe import DEFAULT_ZONE, session
from meteoframe.functions.calendar import local_date
from meteoframe.sources import tables
from meteoframe.sources.payloads import readings

#: Sketch sizes: 2 ** 12 registers for stations (1.6 % standard error), and 800
#: for percentiles (ranks off by under 0.5 %).
STATION_BITS, TEMPERATURE_K = 12, 800
PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def daily_summaries(readings_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """local_date, stations and temps (sketches), temperatures (exact count)."""
    return readings_df.groupBy(local_date("ts", zone).alias("local_date")).agg(
        F.hll_sketch_agg("station_id", F.lit(STATION_BITS)).alias("stations"),
        F.kll_sketch_agg_double("temperature_c", F.lit(TEMPERATURE_K)).alias("temps"),
        F.count("temperature_c").alias("temperatures"))


def _merged(summaries: DataFrame, *key: str) -> DataFrame:
    total = summaries.groupBy(*key).agg(
        F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("stations"), F.sum("temperatures").alias("temperatures"),
        F.kll_merge_agg_double("temps", F.lit(TEMPERATURE_K)).alias("temps"))
    at = [F.when(F.col("temperatures") > 0, F.kll_sketch_get_quantile_double("temps", F.lit(q))).alias(name) for name, q in PERCENTILES.items()]
    return total.select(*key, "stations", "temperatures", *at)


def period_overview(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """stations, temperatures, p10, p50, p90 of the dates from ``first`` to ``last``."""
    return _merged(summaries.where(F.col("local_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))))


def trailing_network_overview(summaries: DataFrame, days: int = 30) -> DataFrame:
    """:func:`period_overview` of the ``days`` dates up to each date with readings."""
    later = F.explode(F.sequence("local_date", F.date_add("local_date", days - 1)))
    reach = summaries.select(later.alias("upto"), "stations", "temps", "temperatures")
    dates = summaries.select(F.col("local_date").alias("upto"))
    return _merged(reach.join(dates, "upto", "left_semi"), "upto").withColumnRenamed("upto", "local_date")


def trailing_network_overview_job(spark: SparkSession, root: str, days: int = 30, out: str | None = None) -> DataFrame:
    """Store the daily summaries and answer every trailing period from them."""
    session.prepare(spark)
    out = out or session.fresh_output(spark, "daily_summaries")
    daily_summaries(readings(tables.reading_payloads(spark, root))).write.mode("overwrite").parquet(out)
    return trailing_network_overview(spark.read.parquet(out), days)
