"""Append-only tables that streams keep their state and results in.

Each micro-batch adds its rows under ``day=<date>/batch=<its id>`` and never
rewrites what an earlier batch stored, so a job killed at any point loses
nothing: the batch is replayed from the stream's checkpoint and replaces only
its own folders with the same rows. A table belongs to one checkpoint, because
batch ids start again at 0 with a new one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.session import on_file_system, path_exists

_PARTITIONS = "day date, batch bigint"


def last_version(spark: SparkSession, path: str) -> int | None:
    """The greatest N for which ``path/batch=N`` was written to its end."""
    pattern, fs = on_file_system(spark, f"{path}/batch=*/_SUCCESS")
    found = [re.search(r"batch=(\d+)/_SUCCESS$", str(s.getPath())) for s in fs.globStatus(pattern) or []]
    return max((int(m.group(1)) for m in found), default=None)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add ``rows``, which carry their ``day``, as the micro-batch ``batch_id``.

    Rows are brought together by day first; else every task would write a file
    for every day.
    """
    (
        rows.withColumn("batch", F.lit(batch_id).cast("bigint")).hint("rebalance", F.col("day"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch").parquet(path)
    )


def read_batches(spark: SparkSession, path: str, columns: str, days: list | None = None) -> DataFrame:
    """The rows of all batches with their ``day`` and ``batch``; of ``days``
    only, if given, without listing the folders of any other day."""
    wanted = [path] if days is None else [f"{path}/day={d}" for d in days]
    found = [p for p in wanted if path_exists(spark, p)]
    schema = f"{columns}, {_PARTITIONS}"
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*found)


def newest(rows: DataFrame, key: list[str], *order: str) -> DataFrame:
    """One row per key: the one that is greatest in ``order``."""
    others = [c for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("w")).select(*key, "w.*")
