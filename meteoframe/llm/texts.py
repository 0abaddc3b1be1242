"""What the text operators share: reading their two columns and running a
Python function over whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """Columns ``doc_id`` and ``text`` (never null) of ``docs``, and no others
    unless ``carry`` adds the whole input row as the struct ``row``."""
    return docs.select(
        docs[id_col].cast("bigint").alias("doc_id"),
        F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"),
        *[F.struct("*").alias("row")] * carry,
    )


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_and_text`` with ``key``, a hash of the text that tells rows of one id apart."""
    return id_and_text(docs, id_col, text_col).select("doc_id", F.xxhash64("text").alias("key"), "text")


def keyed_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Whole input rows as the struct ``row``, and the struct ``at`` of their
    ``doc_id`` and ``key``. Null ids match in a join by ``at``, as they are
    inside a struct."""
    return id_and_text(docs, id_col, text_col, carry=True).select(F.struct("doc_id", F.xxhash64("text").alias("key")).alias("at"), "row")


def map_batches(df: DataFrame, make: Callable[[], Callable], schema: str) -> DataFrame:
    """``df`` through a function of its columns as Python lists.

    ``make()`` runs once in each task and returns the function, which gives
    back one list for each column of ``schema``; they may be longer or shorter
    than the input.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = work(*(c.to_pylist() for c in batch.columns))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    types = [_arrow(part.split(" ", 1)[1]) for part in schema.split(", ")]
    return df.mapInArrow(run, schema)


def fold(id_column: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Rows (text, label) of at most ``per_class`` documents labelled 1 and as
    many labelled 0, chosen by a hash of their ids.

    The choice is made among the labels, so that documents are only matched
    with a list of bounded size and are not shuffled. A document labelled both
    ways counts as 1.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [known.where(F.col("label") == v).orderBy(*order).limit(per_class) for v in (0, 1)]
    return id_and_text(docs).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "label")


def _arrow(kind: str) -> pa.DataType:
    if kind.startswith("array<"):
        return pa.list_(_arrow(kind[6:-1]))
    return {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
            "boolean": pa.bool_(), "binary": pa.binary()}[kind]
