"""Named verification and reporting jobs: receipts against the audit store,
telemetry and the consumed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changes, history, receive, reconcile, reports, telemetry
from tidemark.operators.validate import decode_members, parsed_envelope
from tidemark.session import tolerant_session
from tidemark.sources.store import materialize, new_run_dir
from tidemark.sources.tables import read_deliveries, read_table
from tidemark.spec import vehicle_signals_spec
from tidemark.streaming import consumers

SPEC = vehicle_signals_spec()

# Start of the observation window of the restart and replay checks.
RESTART_TIME = "2026-03-16T00:00:00Z"
# First day of telemetry selected by the telemetry query.
TELEMETRY_FROM = "2026-03-09T00:00:00Z"


def replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on which a copy of the table built from the whole log differs from the source."""
    source = changes.table_snapshot(read_table(spark, data_dir, "signal_changes"), SPEC)
    images = consumers.valid_envelopes(read_table(spark, data_dir, "deliveries"), SPEC).select("payload.*", F.col("commit_version").alias("version"))
    return history.replica_drift(materialize(source), materialize(consumers.newest_rows(images, SPEC)), SPEC)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _instant(text: str):
    return F.lit(text).cast("timestamp")


def audit_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each expected event is missing, multiple, misplaced or ok in the audit store."""
    return reconcile.audit_reconcile(_t(spark, data_dir, "receipts"), _t(spark, data_dir, "audit_records"), SPEC)


def envelope_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed comparison of each stored envelope with its receipt and written row."""
    return reconcile.envelope_assertions(
        _t(spark, data_dir, "audit_records"), _t(spark, data_dir, "receipts"), _t(spark, data_dir, "signal_changes"), SPEC
    )


def preimage_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit records stored under an update's pre-image event ID."""
    return reconcile.preimage_leaks(_t(spark, data_dir, "receipts"), _t(spark, data_dir, "audit_records"), SPEC)


def end_to_end_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """First processing observation minus commit time per committed change."""
    return reconcile.end_to_end_latency(_t(spark, data_dir, "receipts"), _t(spark, data_dir, "telemetry")).drop("_change_type")


def first_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest processing observation of each event, and its earliest duplicate one."""
    return reconcile.first_observation(_t(spark, data_dir, "telemetry")).drop("_receiver_latency_ms")


def restart_redelivery_check(spark: SparkSession, data_dir: str, since: str = RESTART_TIME) -> DataFrame:
    """After a restart, every later observation of a captured event must be a duplicate."""
    return reconcile.restart_redelivery_check(_t(spark, data_dir, "audit_records"), _t(spark, data_dir, "telemetry"), _instant(since))


def replay_redelivery_check(spark: SparkSession, data_dir: str, since: str = RESTART_TIME) -> DataFrame:
    """After a replay of every stored event: observed as duplicate, still one record."""
    audit = _t(spark, data_dir, "audit_records")
    return reconcile.replay_redelivery_check(audit, _t(spark, data_dir, "telemetry"), audit.select("event_id"), _instant(since))


def audit_set_diff(spark: SparkSession, data_dir: str, before_time: str = RESTART_TIME) -> DataFrame:
    """Paths stored before a time against all stored paths, symmetric difference."""
    audit = _t(spark, data_dir, "audit_records")
    before = audit.where(F.col("stored_at") < _instant(before_time)).select("audit_path")
    return reconcile.audit_set_diff(before, audit.select("audit_path"))


def audit_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records of every receipt's event, on any date, with parsed envelope fields."""
    ids = _t(spark, data_dir, "receipts").select(F.col("expected_event_id").alias("event_id"))
    return reconcile.audit_lookup(_t(spark, data_dir, "audit_records"), ids, SPEC)


def version_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes whose version does not rise above the key's previous write."""
    return reconcile.version_order(_t(spark, data_dir, "receipts")).select(
        "signal_id", "commit_version", "previous_version", "recorded_at", "change_type"
    )


def verify_delivery_run(spark: SparkSession, data_dir: str, evidence_dir: str | None = None) -> DataFrame:
    """Per committed change: stored once, correctly, on time and in version order.

    Writes the evidence rows, the per-type totals and the verdict on the whole
    run to an evidence folder.
    """
    evidence = _evidence(spark, data_dir)
    out = evidence_dir or new_run_dir(spark, "evidence")
    evidence.write.parquet(f"{out}/changes")
    summary = reconcile.evidence_summary(evidence, _t(spark, data_dir, "audit_records"), _t(spark, data_dir, "telemetry"))
    summary.write.parquet(f"{out}/summary")
    reconcile.run_verdict(evidence).write.parquet(f"{out}/verdict")
    return spark.read.parquet(f"{out}/changes")


def _evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        reconcile.verify_delivery_run(
            _t(spark, data_dir, "receipts"), _t(spark, data_dir, "audit_records"), _t(spark, data_dir, "telemetry"),
            _t(spark, data_dir, "signal_changes"), SPEC,
        )
    )


def evidence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the verification run per change type, with pass or fail."""
    return reconcile.evidence_summary(_evidence(spark, data_dir), _t(spark, data_dir, "audit_records"), _t(spark, data_dir, "telemetry"))


def telemetry_query(spark: SparkSession, data_dir: str, not_before: str = TELEMETRY_FROM) -> DataFrame:
    """Processing telemetry from a start time with typed properties, ordered by time."""
    return telemetry.telemetry_query(_t(spark, data_dir, "telemetry"), _instant(not_before))


def telemetry_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing telemetry rows with missing, blank or non-boolean fields."""
    return telemetry.telemetry_completeness(_t(spark, data_dir, "telemetry"))


def telemetry_audit_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events processed but not stored, and stored but never reported processed."""
    return telemetry.telemetry_audit_mismatch(_t(spark, data_dir, "telemetry"), _t(spark, data_dir, "audit_records"))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank end-to-end latency percentiles per change type."""
    lat = reconcile.end_to_end_latency(_t(spark, data_dir, "receipts"), _t(spark, data_dir, "telemetry"))
    return reports.latency_percentiles(lat)


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily end-to-end and receiver latency quantiles."""
    lat = reconcile.end_to_end_latency(_t(spark, data_dir, "receipts"), _t(spark, data_dir, "telemetry"))
    return reports.latency_quantiles_approx(lat)


def _received(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(receive.classify_receipt(read_deliveries(spark, data_dir), SPEC).drop("body", "partition_context", "_e"))


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: newest reported position and the deliveries beyond it."""
    positions = receive.with_positions(_t(spark, data_dir, "deliveries"))
    return reports.consumer_backlog(positions, _t(spark, data_dir, "telemetry"))


def delivery_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: volume, re-reads, verdicts, enqueue range and worst latency."""
    return reports.delivery_partition_stats(_received(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily refused deliveries by reason."""
    return reports.reject_reason_counts(_received(spark, data_dir))


def log_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed changes that reached the log never, once or several times."""
    body_ids = materialize(reports.body_event_ids(_t(tolerant_session(spark), data_dir, "deliveries")))
    return reports.log_gap_report(_t(spark, data_dir, "receipts"), _received(spark, data_dir), body_ids)


def top_keys_by_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most delivered message keys and their share of the log."""
    return reports.top_keys_by_deliveries(_t(spark, data_dir, "deliveries"), 20)


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys in the log and vehicles in the feed per UTC day."""
    return reports.approx_key_cardinality(_t(spark, data_dir, "deliveries"), _t(spark, data_dir, "signal_changes"))


def daily_capture_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commit day of the store: records, events, bytes, misdated records."""
    audit = _t(spark, data_dir, "audit_records")
    parsed, env = parsed_envelope(SPEC)
    d = decode_members(audit, SPEC).select("commit_date", "event_id", "body", parsed.alias("_parsed"), env["commit_timestamp"].alias("_commit_timestamp"))
    return reports.daily_capture_counts(d)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings whose serialised value carries a credential marker, by label."""
    from tidemark.operators.secrets import secret_scan as scan

    return scan(_t(spark, data_dir, "app_settings"), "value", "setting_id", "resource", "name")


# Reference SQL (DuckDB dialect) over the raw tables, for testing the jobs above.
PREIMAGE_LEAKS_SQL = """
with forbidden as (
  select distinct 'vehicle_signals-' || signal_id || '-v' || commit_version || '-update_preimage' as event_id,
         signal_id, commit_version
  from receipts where change_type = 'update_postimage')
select a.audit_path, a.event_id, f.signal_id, f.commit_version
from audit_records a join forbidden f on a.event_id = f.event_id
"""

TELEMETRY_AUDIT_MISMATCH_SQL = """
with t as (select Properties['event_id'] as event_id, count(*) as n from telemetry
           where Name = 'DeltaChangeProcessed' and Properties['event_id'] is not null group by 1),
     a as (select event_id, count(*) as n from audit_records group by 1)
select coalesce(t.event_id, a.event_id) as event_id,
       case when a.event_id is null then 'telemetry_only' else 'audit_only' end as side,
       coalesce(t.n, a.n) as rows
from t full outer join a on t.event_id = a.event_id
where t.event_id is null or a.event_id is null
"""

AUDIT_SET_DIFF_SQL = """
with b as (select distinct audit_path from audit_records where stored_at < timestamptz '2026-03-16 00:00:00+00'),
     a as (select distinct audit_path from audit_records)
select coalesce(a.audit_path, b.audit_path) as audit_path,
       case when a.audit_path is null then 'before_only' else 'after_only' end as side
from a full outer join b on a.audit_path = b.audit_path
where a.audit_path is null or b.audit_path is null
"""
