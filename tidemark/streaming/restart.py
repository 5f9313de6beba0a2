"""Restart of the chained publisher and receiver from their checkpoints.

The publisher streams feed files into a folder log; the receiver streams that
log into the audit store.  Both keep their own checkpoint.  After a stop they
restart from the same checkpoints: with no new feed files nothing is
published or stored; new files are published once and each new change is
stored once, while messages read again count as duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.replay import messages_as_deliveries
from tidemark.sources.store import read_store, scratch
from tidemark.sources.tables import AUDIT_RECORDS
from tidemark.spec import TableSpec
from tidemark.streaming.publisher import publish_stream
from tidemark.streaming.receiver import ReceiverFolders, checkpoint_query_id, process_deliveries


class Pipeline:
    """Publisher and receiver chained through a folder log under ``run_dir``."""

    def __init__(self, spark: SparkSession, spec: TableSpec, run_dir: str):
        self.spark = spark
        self.spec = spec
        self.run = run_dir.rstrip("/")
        self.feed = f"{self.run}/feed"
        self.log = f"{self.run}/log"
        self.folders = ReceiverFolders.under(self.run)
        self.publisher_checkpoint = f"{self.run}/checkpoints/publisher"
        self.receiver_checkpoint = f"{self.run}/checkpoints/receiver"

    def add_feed_rows(self, rows: DataFrame) -> None:
        rows.select(*self.spec.change_feed_schema.fieldNames()).write.mode("append").parquet(self.feed)

    def run_once(self) -> None:
        """Run both queries from their checkpoints until all input is consumed."""
        publish_stream(self.spark, self.feed, self.spec, self.log, self.publisher_checkpoint).awaitTermination()
        self._receive()

    def _receive(self) -> None:
        spark = self.spark
        stream = spark.readStream.schema("key string, value string").parquet(self.log)
        stream = messages_as_deliveries(stream)
        checkpoint = self.receiver_checkpoint
        spec, folders = self.spec, self.folders

        def step(batch: DataFrame, batch_id: int) -> None:
            capture_id = f"receiver-{checkpoint_query_id(spark, checkpoint)}-{batch_id}"
            with scratch(spark, "receiver-step") as keep:
                process_deliveries(batch, spec, folders, capture_id, keep=keep)

        (
            stream.writeStream.queryName("receiver")
            .option("checkpointLocation", self.receiver_checkpoint)
            .foreachBatch(step)
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    def stored(self) -> DataFrame:
        return read_store(self.spark, self.folders.audit, AUDIT_RECORDS)


def resume_after_restart(spark: SparkSession, first: DataFrame, later: DataFrame, spec: TableSpec, run_dir: str) -> DataFrame:
    """Run on ``first``, stop, restart with no change, then add ``later`` and run.

    Returns the audit records first stored after the restart.
    """
    p = Pipeline(spark, spec, run_dir)
    p.add_feed_rows(first)
    p.run_once()
    stored_before = p.stored().select("audit_path").distinct()
    stored_before = stored_before.checkpoint(eager=True)
    p.run_once()
    p.add_feed_rows(later)
    p.run_once()
    return p.stored().join(stored_before, "audit_path", "left_anti").select("audit_path", "event_id", "commit_date")
