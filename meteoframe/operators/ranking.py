"""Exact ranks without gathering a group (or the whole table) in one task.

Both helpers range-partition the rows on (key, value), so a key with a huge
number of rows is cut into many ordered slices. Ranks inside a slice come
from a window over (key, slice), bounded by the slice size; each slice's
offset comes from a tiny table of per-slice counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.session import checkpoint_root


def global_rank(df: DataFrame, key: list[str], value: str, descending: bool = False,
                out: str = "rank") -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``value`` order within
    its key (ties broken arbitrarily). Key columns must be non-null."""
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    # The slice id is stored by a reliable checkpoint, so every consumer below
    # sees the same slices even if adaptive execution re-plans a later read.
    checkpoint_root(df.sparkSession)
    sliced = df.repartitionByRange(*[F.col(k) for k in key], order).withColumn(
        "_slice", F.spark_partition_id()).checkpoint(eager=True)
    counts = sliced.groupBy(*key, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*key, "_slice",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*key, "_slice").orderBy(order)
    ranked = sliced.withColumn("_r", F.row_number().over(inside))
    return ranked.join(offsets, [*key, "_slice"]).select(
        *df.columns, (F.col("_offset") + F.col("_r")).alias(out))


def kth_smallest(df: DataFrame, key: list[str], value: str, k: DataFrame,
                 out: str) -> DataFrame:
    """Per key, the value at 1-based position ``k`` (a column of the ``k``
    DataFrame, keyed like ``df``) among the key's non-null values."""
    ranked = global_rank(df.where(F.col(value).isNotNull()), key, value, out="_pos")
    return (
        ranked.join(k.select(*key, F.col("k").alias("_k")), key)
        .where(F.col("_pos") == F.col("_k"))
        .select(*key, F.col(value).alias(out))
    )


def dense_rank_desc(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """Dense rank by ``value``, highest 1, over the whole table.

    The distinct values are ranked with :func:`global_rank` (no single-task
    window), then joined back on the value.
    """
    distinct = df.select(value).where(F.col(value).isNotNull()).distinct() \
        .withColumn("_all", F.lit(0))
    ranks = global_rank(distinct, ["_all"], value, descending=True, out=out).drop("_all")
    return df.join(ranks, value, "left").select(*df.columns, F.col(out).cast("int").alias(out))
