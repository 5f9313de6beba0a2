"""Folders the pipeline writes: the message log, the audit store, telemetry,
quarantine and evidence tables, plus the shared work area for runs.

All of them are Parquet folders.  The work area lives under the cluster's
``spark.checkpoint.dir`` so that every executor sees it and a lost executor
does not lose it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names.

    Only a local session without one gets a private folder, as in tests.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:") :], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def append_messages(messages: DataFrame, log_dir: str | None, log_format: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Append ``(key, value)`` messages to a log.

    The log is a folder, or whatever ``log_format`` and its ``options`` name, such as
    ``kafka`` with its servers and topic; ``log_dir`` is then None.
    """
    writer = messages.select("key", "value").write.mode("append").format(log_format).options(**(options or {}))
    writer.save(**({"path": log_dir} if log_dir else {}))


def read_messages(spark: SparkSession, log_dir: str | None, log_format: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """The messages of a log in the format in which they were appended."""
    reader = spark.read.format(log_format).options(**(options or {}))
    if not log_dir:
        return reader.load()
    return reader.schema("key string, value string").load(log_dir)


def append_ordered(messages: DataFrame, log_dir: str) -> None:
    """Append messages to the log partitions they were placed in, by position."""
    at = ["log_partition", "position"]
    messages.repartitionByRange(*at).sortWithinPartitions(*at).write.mode("append").partitionBy("log_partition").parquet(log_dir)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folder_has_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and len(fs.listStatus(hpath)) > 0


def write_capture(df: DataFrame, folder: str, partition_by: tuple[str, ...] = ("commit_date", "capture_id")) -> None:
    """Write rows of one capture so that a retry of the same capture replaces
    only what that capture wrote before (dynamic partition overwrite).

    Every row must carry its ``capture_id``; other captures' files are never
    touched, so stored paths are never rewritten.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(folder)
    )


def read_store(spark: SparkSession, folder: str, schema) -> DataFrame:
    """A folder written by ``write_capture``; empty when nothing was written yet."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage, in the shared checkpoint folder.

    Used where one expensive projection (body decoding) feeds several
    branches of a plan, so it is not recomputed per branch.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[Callable[..., DataFrame]]:
    """Like ``materialize``, for steps that repeat for as long as a stream runs.

    Gives a function that stores a frame in the shared checkpoint folder and reads it
    back.  All it stored is deleted at the end, so nothing piles up between steps.
    Columns named after the frame part its files, so that a filter on them reads only its own.
    """
    folder = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"

    def keep(df: DataFrame, *partition_by: str) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)

    try:
        yield keep
    finally:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
