"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.session import stored


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links``; root is its component's
    smallest node.

    ``links`` has two bigint columns; direction, repeats and self-links do not
    matter. Each round ties every node's larger neighbours to its smallest one,
    then its smaller neighbours too, until only stars around the roots remain.
    The links never grow in number, a hub's links are reduced by partial
    aggregation, and each round is cut from its lineage in shared storage.
    """
    a, b = links.columns
    star = stored(_tidy(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))))
    before = None
    while (now := _digest(star)) != before:
        before = now
        both = star.union(star.select(F.col("root"), F.col("node")))
        low = both.groupBy("node").agg(F.min("root").alias("m")).select("node", F.least("node", "m").alias("m"))
        tied = _tidy(both.where("root > node").join(low, "node").select(F.col("root").alias("node"), F.col("m").alias("root")))
        low = tied.groupBy("node").agg(F.min("root").alias("m"))
        star = stored(_tidy(tied.join(low, "node").select(F.col("root").alias("node"), F.col("m").alias("root")).union(low)))
    return star.union(star.select(F.col("root"), F.col("root")).distinct())


def _tidy(links: DataFrame) -> DataFrame:
    return links.where("node > root").distinct()


def _digest(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    h = F.xxhash64("node", "root")
    return tuple(links.agg(F.count("*"), F.sum(F.shiftright(h, 20)), F.bit_xor(h)).first())
