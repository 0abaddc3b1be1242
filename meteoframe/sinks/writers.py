"""Dashboard sinks: per-station CSV reports, JSON snapshots and typed tables.

Every writer partitions by ``station_id`` and overwrites dynamically: a run
replaces the folders of the stations it has rows for and leaves every other
station's earlier output in place. Paths may be any Hadoop file system URI
(``s3a://``, ``abfss://``, ``gs://``, ``file:``), so executors publish straight
to the object store that serves the dashboard.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import dataset, fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.session import on_file_system, remove_own_folder


def _dynamic(writer):
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def by_station(df: DataFrame) -> DataFrame:
    """Each station's rows in one task, and the stations dealt over many tasks.

    Creating a station's file takes longer than writing its few rows. With the
    number of tasks given, Spark does not merge them by the size of their rows.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "station_id")


def write_station_csv(report: DataFrame, path: str, columns: list[str] | tuple[str, ...],
                      order: str = "Date") -> None:
    """One CSV file per station, header first, rows in ``order``, NULL as ''.

    Each station's report is at most a year of days, so hashing by station
    puts one small file per station in one task.
    """
    (
        _dynamic(
            by_station(report.select("station_id", *columns))
            .sortWithinPartitions("station_id", order)
            .write.partitionBy("station_id")
        )
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def json_object(df: DataFrame, columns: list[str] | tuple[str, ...], pretty: bool) -> F.Column:
    options = {"ignoreNullFields": "false"}
    if pretty:
        options["pretty"] = "true"
    return F.to_json(F.struct(*columns), options)


def write_station_json_lines(df: DataFrame, path: str, columns: list[str] | tuple[str, ...],
                             order: str) -> None:
    """JSON Lines per station, nulls written as ``null``, rows in ``order``.

    Rows are range-partitioned on (station_id, order) so that a station with
    a very long history is spread over many writer tasks instead of one.
    """
    body = df.select("station_id", F.col(order).alias("_order"),
                     json_object(df, columns, pretty=False).alias("value"))
    (
        _dynamic(
            body.repartitionByRange("station_id", "_order")
            .sortWithinPartitions("station_id", "_order")
            .select("station_id", "value")
            .write.partitionBy("station_id")
        ).text(path)
    )


def write_station_snapshot(df: DataFrame, path: str, columns: list[str] | tuple[str, ...]) -> None:
    """One indented JSON object per station (one row per station expected)."""
    body = df.select("station_id", json_object(df, columns, pretty=True).alias("value"))
    _dynamic(by_station(body).write.partitionBy("station_id")).text(path)


def write_table(df: DataFrame, path: str, partition_cols: list[str], order: list[str]) -> None:
    """Parquet table partitioned by ``partition_cols``, clustered by ``order``,
    which keeps the rows of a partition together.

    Range partitioning on the clustering columns balances the writer tasks
    even when one station holds a large share of the rows, and sorted files
    give tight min/max statistics for pushed-down time filters. A new table in
    a folder is written by :func:`_write_new_folder`.
    """
    target, storage = on_file_system(df.sparkSession, path)
    if storage.getScheme() == "file" and not storage.exists(target):
        _write_new_folder(df, storage.makeQualified(target).toUri().getPath(), partition_cols, order)
        return
    (
        _dynamic(
            df.repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .write.partitionBy(*partition_cols)
        )
        .option("compression", "zstd")
        .parquet(path)
    )


def _write_new_folder(df: DataFrame, path: str, partition_cols: list[str], order: list[str]) -> None:
    """A new table in a folder that driver and executors share.

    Such a table has a small file for every partition. Where Hadoop's native
    library is missing, its file system starts three processes for each, which
    takes far longer than writing the rows, so tasks write through Arrow. An
    attempt's files stay hidden until all of them are complete, and the table
    appears under its name when all tasks are done.
    """
    parent, name = path.rstrip("/").rsplit("/", 1)
    staging, local = f"{parent}/.{name}-{uuid.uuid4().hex}", fs.LocalFileSystem()

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        rows = pa.RecordBatchReader.from_batches(first.schema, (b for part in ([first], batches) for b in part))
        shown, hidden, files = f"part-{TaskContext.get().partitionId():05d}", f".{uuid.uuid4().hex}", []
        dataset.write_dataset(
            rows, staging, filesystem=fs.LocalFileSystem(), basename_template=hidden + "-{i}.parquet", existing_data_behavior="overwrite_or_ignore",
            format="parquet", file_options=dataset.ParquetFileFormat().make_write_options(compression="zstd"), use_threads=False,
            partitioning=dataset.partitioning(pa.schema([first.schema.field(c) for c in partition_cols]), flavor="hive"),
            max_partitions=2**31 - 1, max_open_files=100, file_visitor=lambda file: files.append(file.path))
        for file in files:
            fs.LocalFileSystem().move(file, file.replace(hidden, shown))
        yield pa.RecordBatch.from_pydict({"files": [len(files)]})

    local.create_dir(staging, recursive=True)
    try:
        df.hint("rebalance", *partition_cols).sortWithinPartitions(*order).mapInArrow(save, "files bigint").agg(F.sum("files")).collect()
        local.open_output_stream(f"{staging}/_SUCCESS").close()
        local.move(staging, path)
    except BaseException:
        remove_own_folder(df.sparkSession, f"file://{staging}")
        raise
