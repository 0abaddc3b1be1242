"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OUTPUT_CONF = "spark.meteoframe.outputDir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs' semantics depend on.

    Local dates are computed with ``from_utc_timestamp``, which is only
    correct when the session zone is UTC; instants themselves are parsed
    zone-independently.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local session names none, a fresh folder is created and registered so
    that ``DataFrame.checkpoint`` works. On a cluster that would be a folder of
    one machine, so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        configured = tempfile.mkdtemp(prefix="meteoframe-ckpt-")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    For plans that read one input in several branches, such as a sequence
    stitched across time buckets, which reads its rows and a per-bucket
    summary of them: every branch then scans the stored rows instead of
    parsing the payloads again, and a lost executor reruns only that scan.
    Callers project to the columns they need first.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Where jobs called without an explicit destination write.

    ``spark.meteoframe.outputDir`` wins; otherwise a folder under the shared
    checkpoint root.
    """
    configured = spark.conf.get(_OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/meteoframe-output"


def fresh_output(spark: SparkSession, name: str) -> str:
    """A not-yet-existing folder for one run of the job ``name``."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def on_file_system(spark: SparkSession, path: str):
    """``path`` and its Hadoop file system (any URI scheme)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = on_file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (a staging area), on any Hadoop file
    system. Never call it with a path that came from a caller or a setting."""
    target, fs = on_file_system(spark, path)
    fs.delete(target, True)
