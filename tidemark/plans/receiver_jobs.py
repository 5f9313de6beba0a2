"""Named receiver-side jobs over the consumed log: decoding and validation."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import receive, replay, validate
from tidemark.session import tolerant_session
from tidemark.sources.store import append_messages, materialize, new_run_dir, read_messages, read_store, write_capture
from tidemark.sources.tables import AUDIT_RECORDS, read_deliveries, read_table
from tidemark.sources.versions import VersionedTables
from tidemark.spec import vehicle_signals_spec
from tidemark.streaming.receiver import ReceiverFolders, StoreWriteError, process_deliveries

SPEC = vehicle_signals_spec()

TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("partition", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("sequence_number", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("catalog", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("primary_key", T.StringType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("commit_version", T.LongType()),
        T.StructField("commit_timestamp", T.TimestampType()),
        T.StructField("enqueued_time", T.TimestampType()),
        T.StructField("receiver_latency_ms", T.DoubleType()),
        T.StructField("duplicate", T.BooleanType()),
        T.StructField("failure_type", T.StringType()),
        T.StructField("capture_id", T.StringType()),
    ]
)


def envelope_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict typed decoding of every delivered body."""
    return validate.envelope_parse(read_table(spark, data_dir, "deliveries"), SPEC)


def envelope_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The receiver's first failed rule (or valid) for every delivery."""
    return validate.envelope_validate(read_table(spark, data_dir, "deliveries"), SPEC)


def envelope_validate_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replay profile's first failed rule (or valid) for every stored record."""
    return validate.envelope_validate_replay(read_table(spark, data_dir, "audit_records"), SPEC)


def field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and extra member names of every delivered JSON object.

    Reads through a session that keeps repeated members readable.
    """
    return validate.field_drift(read_table(tolerant_session(spark), data_dir, "deliveries"), SPEC)


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation of the published envelope schema, one row each."""
    return validate.schema_conformance(read_table(spark, data_dir, "deliveries"), SPEC)


def validator_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries on which the three validators disagree."""
    return validate.validator_disagreements(read_table(spark, data_dir, "deliveries"), SPEC)


# ---------------------------------------------------------------------------
# Positions, capture and outcomes


def delivery_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised log position of every delivery."""
    return receive.delivery_positions(read_table(spark, data_dir, "deliveries"))


def receiver_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiver latency of every delivery, clamped at zero."""
    return receive.receiver_latency(read_table(spark, data_dir, "deliveries"))


def audit_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated audit path of every delivered envelope that passes validation."""
    return receive.audit_paths(receive.classify_receipt(read_deliveries(spark, data_dir), SPEC))


def duplicate_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Created-or-duplicate flag of every valid delivery, by audit path and order."""
    receipt = materialize(receive.classify_receipt(read_deliveries(spark, data_dir), SPEC).drop("body", "partition_context", "_e"))
    return receive.duplicate_flags(receive.classify_duplicates(receipt, read_table(spark, data_dir, "audit_records").select("audit_path")))


def _receive_run(spark: SparkSession, data_dir: str, capture_id: str | None, name: str):
    run = new_run_dir(spark, name)
    capture_id = capture_id or f"capture-{run.rsplit('-', 1)[-1]}"
    folders = ReceiverFolders.under(run)
    base = read_table(spark, data_dir, "audit_records")
    received = process_deliveries(read_deliveries(spark, data_dir), SPEC, folders, capture_id, base)
    return received, folders


def audit_capture(spark: SparkSession, data_dir: str, capture_id: str | None = None) -> DataFrame:
    """Store the first body of every new audit path; return the stored records.

    Writes into a fresh audit folder of this run, partitioned by commit day,
    with the existing ``audit_records`` table as the store already holding paths.
    """
    _, folders = _receive_run(spark, data_dir, capture_id, "audit-capture")
    return read_store(spark, folders.audit, AUDIT_RECORDS).select(
        "audit_path", "event_id", "commit_date", "body", "capture_id"
    )


def receive_deliveries_batch(spark: SparkSession, data_dir: str, capture_id: str | None = None) -> DataFrame:
    """Resolve, validate, capture once and report every consumed delivery.

    Appends new audit records, telemetry and rejects under a run folder and
    returns one outcome row per delivery.
    """
    received, _ = _receive_run(spark, data_dir, capture_id, "receive-batch")
    return receive.outcome_columns(received)


def telemetry_events(spark: SparkSession, data_dir: str, capture_id: str | None = None) -> DataFrame:
    """The telemetry rows a receiver run appends, one per non-position-error delivery."""
    _, folders = _receive_run(spark, data_dir, capture_id, "receive-telemetry")
    return read_store(spark, folders.telemetry, TELEMETRY_SCHEMA).drop("capture_id")


def quarantine_rejects(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every delivery the receiver refuses, with its raw body and reason.

    A rerun into the same ``folder`` replaces what it held, also if nothing is refused any more.
    """
    tables = VersionedTables(spark, folder or new_run_dir(spark, "quarantine"))
    receipt = receive.classify_receipt(read_deliveries(spark, data_dir), SPEC)
    rows = receive.quarantine_rows(receipt.where(F.col("outcome") != "valid"))
    tables.switch(tables.write("rejects", rows, F.lit(0), [0]))
    return tables.read("rejects", rows.schema)


def storage_failure_recovery(spark: SparkSession, data_dir: str, refused_days: tuple[str, ...] = ("2026-03-25",)) -> DataFrame:
    """Rehearse an outage of the audit store: receive while it refuses some commit days, then again once it works.

    Returns every delivery whose failure was reported, with its outcome at the second attempt.
    """
    run = new_run_dir(spark, "storage-failure")
    folders, capture_id = ReceiverFolders.under(run), f"capture-{run.rsplit('-', 1)[-1]}"
    base = read_table(spark, data_dir, "audit_records")

    def refuse(records: DataFrame, folder: str) -> None:
        if not records.where(F.col("commit_date").cast("string").isin(*refused_days)).isEmpty():
            raise OSError("the store is not writable")
        write_capture(records, folder)

    with suppress(StoreWriteError):
        process_deliveries(read_deliveries(spark, data_dir), SPEC, folders, capture_id, base, refuse)
    received = process_deliveries(read_deliveries(spark, data_dir), SPEC, folders, capture_id, base)
    reported = read_store(spark, folders.telemetry, TELEMETRY_SCHEMA).where(F.col("name") == "DeltaChangePersistenceFailed")
    outcomes = receive.outcome_columns(received).withColumnRenamed("outcome", "retry_outcome")
    at = ["partition", "offset", "sequence_number", "event_id"]
    return outcomes.join(reported, at, "left_semi").select(*at, "audit_path", "retry_outcome")


def dead_letter_replay(
    spark: SparkSession, data_dir: str, members: tuple[str, ...] = ("trace_id",), payload_members: tuple[str, ...] = ("unit",)
) -> DataFrame:
    """Send refused deliveries again after the contract came to allow more members, and report which pass now.

    Passing messages go to the log as they were and are received from there; the others stay in quarantine.
    """
    run = new_run_dir(spark, "dead-letters")
    spec = replace(SPEC, optional_members=members, optional_payload_members=payload_members)
    base = read_table(spark, data_dir, "audit_records")
    judged = materialize(replay.revalidated(quarantine_rejects(spark, data_dir), spec))
    passes = F.col("outcome") == "valid"
    append_messages(judged.where(passes).select("key", F.col("body").cast("string").alias("value")), f"{run}/log")
    failing = judged.where(~passes).select(
        F.col("old_partition").alias("partition"), F.col("old_offset").alias("offset"), "sequence_number", "enqueued_time", "key", "body", "reason"
    )
    write_capture(failing.withColumn("capture_id", F.lit("dead-letters")), f"{run}/quarantine", ("capture_id",))
    deliveries = replay.messages_as_deliveries(read_messages(spark, f"{run}/log"))
    process_deliveries(deliveries, spec, ReceiverFolders.under(f"{run}/received"), "dead-letters", base)

    stored = base.select("audit_path").distinct().withColumn("_stored", F.lit(True))
    rows = judged.where(passes).join(stored, "audit_path", "left").unionByName(judged.where(~passes), allowMissingColumns=True)
    return rows.select(
        F.col("old_partition").alias("partition"),
        F.col("old_offset").alias("offset"),
        "sequence_number",
        "old_reason",
        F.col("reason").alias("new_reason"),
        passes.alias("passes"),
        F.when(passes, F.col("audit_path")).alias("audit_path"),
        F.when(passes, F.coalesce("_stored", F.lit(False))).alias("stored_before"),
    )
