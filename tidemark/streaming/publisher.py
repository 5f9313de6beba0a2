"""The publisher as a Structured Streaming query.

The change feed is read incrementally as Parquet files with the declared
schema, encoded row by row with no state (filter and projection only, so the
plan has no shuffle and no watermark: late files are published when they
arrive), and appended to the log folder.  Progress lives in the query's own
checkpoint, separate from the receiver's, so a restart publishes only files
not yet committed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.text import is_null_or_empty
from tidemark.operators.publish import message_encode
from tidemark.sources.versions import VersionedTables
from tidemark.spec import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, INSERT, TableSpec

SERVICE_TRIGGER = {"processingTime": "5 seconds"}


def publish_stream(
    spark: SparkSession,
    feed_path: str,
    spec: TableSpec,
    log_dir: str | None,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str = "publisher",
    max_files_per_trigger: int | None = None,
    log_format: str = "parquet",
    log_options: dict[str, str] | None = None,
    after_version: int | None = None,
) -> StreamingQuery:
    """Start the publisher; ``trigger`` defaults to ``availableNow`` (run once).

    A service passes ``SERVICE_TRIGGER``.  ``log_format`` and ``log_options``
    name another sink for the ``key`` and ``value`` columns, such as ``kafka``
    with its servers and topic; ``log_dir`` is then None.  Changes up to
    ``after_version`` are left out.
    """
    reader = spark.readStream.schema(spec.change_feed_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = reader.parquet(feed_path)
    if after_version is not None:
        changes = changes.where(F.col(COMMIT_VERSION) > after_version)
    messages = message_encode(changes, spec)
    writer = (
        messages.writeStream.queryName(query_name)
        .format(log_format)
        .options(**({"path": log_dir} if log_dir else {}), **(log_options or {}))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def onboard_table(
    spark: SparkSession, state: DataFrame, feed_path: str, spec: TableSpec, version: int, written_at: Column, folder: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start publishing a table that already has rows: these as inserts, then every change after ``version``.

    ``state`` is the table as of ``version``, committed at ``written_at``.  Its messages become
    visible in one step, before the first change is read; once they are, a restart goes on with
    the changes.  Rows whose key is missing, empty or repeated can't have an event of their own;
    they are kept in ``held`` instead.  ``published`` reads the log.
    """
    snapshot = VersionedTables(spark, f"{folder}/snapshot")
    if not snapshot.current():
        counts = state.groupBy(spec.key).agg(F.count("*").alias("_rows"))
        bad = counts.where(is_null_or_empty(F.col(spec.key)) | (F.col("_rows") > 1)).select(F.col(spec.key).alias("_key"))
        is_bad = F.col(spec.key).eqNullSafe(F.col("_key"))
        rows = state.select(*spec.payload_names).join(bad, is_bad, "left_anti")
        commit = {CHANGE_TYPE: F.lit(INSERT), COMMIT_VERSION: F.lit(version).cast("long"), COMMIT_TIMESTAMP: written_at.cast("timestamp")}
        written = snapshot.write("messages", message_encode(rows.withColumns(commit), spec), F.lit(0), [0])
        written |= snapshot.write("held", state.select(*spec.payload_names).join(bad, is_bad, "left_semi"), F.lit(0), [0])
        snapshot.switch(written | {"done/0": f"{folder}/snapshot"})
    return publish_stream(spark, feed_path, spec, f"{folder}/changes", f"{folder}/checkpoint", trigger, "onboarding", after_version=version)


def published(spark: SparkSession, folder: str) -> DataFrame:
    """The log of an onboarded table: ``phase``, snapshot or change, with ``key`` and ``value``."""
    schema = "key string, value string"
    rows = VersionedTables(spark, f"{folder}/snapshot").read("messages", schema)
    changes = spark.read.schema(schema).parquet(f"{folder}/changes")
    return rows.select(F.lit("snapshot").alias("phase"), "*").unionByName(changes.select(F.lit("change").alias("phase"), "*"))
