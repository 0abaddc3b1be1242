"""Ordered per-station scans that stay balanced when one station is huge.

A window partitioned by station alone sends all of a station's rows to one
task; a station holding a third of the feed would then stall the job. These
operators partition by (station, time bucket) instead, and stitch buckets
together through a small per-bucket summary (one row per station and
bucket, so bounded by the time span, not by the data volume):

* :func:`with_previous` - the previous row's columns across the whole
  station sequence (``lag`` that crosses bucket boundaries);
* :func:`carry_forward` - the last non-null value at or before each row
  (or, reversed, the first at or after it);
* :func:`with_halo` - copies of each row into the next bucket, so that a
  bounded look-back (say 24 hours) can run inside one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def bucket_of(order: str, unit: str) -> Column:
    return F.date_trunc(unit, F.col(order))


def with_previous(df: DataFrame, cols: list[str], key: str = "station_id", order: str = "ts",
                  unit: str = "day", prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<col>``: the preceding row of the same
    key in ``order`` (NULL for the first row). ``order`` must be unique per key.
    """
    fields = [order, *cols]
    d = df.withColumn(_B, bucket_of(order, unit))
    row = F.struct(*[F.col(c).alias(c) for c in fields])
    inner = Window.partitionBy(key, _B).orderBy(order)
    d = d.withColumn("_prev", F.lag(row).over(inner))
    last = d.groupBy(key, _B).agg(F.max_by(row, F.col(order)).alias("_last"))
    across = Window.partitionBy(key).orderBy(_B)
    carry = last.select(key, _B, F.lag("_last").over(across).alias("_carry"))
    d = d.join(carry, [key, _B], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return d.select(
        *[c for c in df.columns],
        *[prev.getField(c).alias(prefix + c) for c in fields],
    )


def carry_forward(df: DataFrame, value: str, out: str, key: str = "station_id",
                  order: str | list[str] = "ts", unit: str = "day",
                  reverse: bool = False) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row in
    ``order`` (the first at or after it when ``reverse``), across buckets.

    ``order`` may list tie-breaking columns after the time column, which
    also defines the bucket.
    """
    orders = [order] if isinstance(order, str) else list(order)
    time_col = orders[0]
    sort = [F.col(c).desc() for c in orders] if reverse else [F.col(c) for c in orders]
    d = df.withColumn(_B, bucket_of(time_col, unit))
    inner = Window.partitionBy(key, _B).orderBy(*sort).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_within", F.last(value, ignorenulls=True).over(inner))
    rank = F.struct(*[F.col(c) for c in orders])
    pick = F.min_by if reverse else F.max_by
    per_bucket = (
        d.where(F.col(value).isNotNull())
        .groupBy(key, _B).agg(pick(F.col(value), rank).alias("_edge"))
    )
    bucket_sort = F.col(_B).desc() if reverse else F.col(_B)
    across = Window.partitionBy(key).orderBy(bucket_sort).rowsBetween(Window.unboundedPreceding, -1)
    # Buckets with no value of their own still need the carry from earlier ones.
    buckets = d.select(key, _B).distinct()
    carry = (
        buckets.join(per_bucket, [key, _B], "left")
        .select(key, _B, F.last("_edge", ignorenulls=True).over(across).alias("_c"))
    )
    d = d.join(carry, [key, _B], "left")
    return d.select(*df.columns, F.coalesce(F.col("_within"), F.col("_c")).alias(out))


def with_halo(df: DataFrame, order: str = "ts", unit: str = "day",
              bucket_col: str = "bucket", halo_col: str = "is_halo") -> DataFrame:
    """Each row in its own bucket plus a copy in the next bucket.

    A look-back no longer than one bucket then runs inside one bucket
    partition; callers keep only rows with ``is_halo`` false in the result.
    """
    b = bucket_of(order, unit)
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    return df.select(
        "*",
        F.explode(F.array(
            F.struct(b.alias("b"), F.lit(False).alias("h")),
            F.struct((b + step).alias("b"), F.lit(True).alias("h")),
        )).alias("_bh"),
    ).select(*df.columns, F.col("_bh.b").alias(bucket_col), F.col("_bh.h").alias(halo_col))
