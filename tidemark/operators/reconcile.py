"""Verification of a delivery run: write receipts against the audit store and
receiver telemetry.

Each check reduces one side to one row per event ID with a partial
aggregation (so a hot event or key is combined map-side), then joins on the
ID.  Receipts drive every check, so events without a commit, such as
connectivity probes, never enter the evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import json as J
from tidemark.functions.text import differs
from tidemark.functions.times import millis_between, parse_offset_time, utc_day
from tidemark.operators.ranking import rank_within
from tidemark.operators.receive import audit_path_expr
from tidemark.operators.telemetry import prop, typed_processed
from tidemark.operators.validate import _OBJ, _POBJ, decode_bodies, decode_members, parsed_envelope
from tidemark.sources.store import materialize
from tidemark.spec import CHANGE_TYPE, COMMIT_VERSION, TableSpec


def distinct_receipts(receipts: DataFrame) -> DataFrame:
    """One receipt per expected event ID; the earliest recorded one supplies the columns."""
    first = F.min(
        F.struct("recorded_at", "signal_id", "commit_version", "commit_timestamp", "change_type")
    ).alias("_r")
    return receipts.groupBy("expected_event_id").agg(first).select(
        "expected_event_id",
        F.col("_r.signal_id").alias("signal_id"),
        F.col("_r.commit_version").alias("commit_version"),
        F.col("_r.commit_timestamp").alias("commit_timestamp"),
        F.col("_r.change_type").alias("change_type"),
        F.col("_r.recorded_at").alias("recorded_at"),
    )


def audit_reconcile(receipts: DataFrame, audit: DataFrame, spec: TableSpec) -> DataFrame:
    """Each expected event is missing, multiple, misplaced or ok in the audit store."""
    per_event = audit.groupBy("event_id").agg(F.count(F.lit(1)).alias("_n"), F.max("audit_path").alias("_path"))
    r = distinct_receipts(receipts)
    day = utc_day(parse_offset_time(F.col("commit_timestamp")))
    expected_path = audit_path_expr(
        F.lit(spec.catalog), F.lit(spec.schema), F.lit(spec.table), day, F.col("expected_event_id")
    )
    j = r.join(per_event, r["expected_event_id"] == per_event["event_id"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    status = (
        F.when(n == 0, F.lit("missing"))
        .when(n >= 2, F.lit("multiple"))
        .when(differs(F.col("_path"), expected_path), F.lit("misplaced"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "expected_event_id", "signal_id", "commit_version", "change_type",
        n.alias("record_count"), status.alias("status"), F.when(n == 1, F.col("_path")).alias("audit_path"),
    )


def _str(v: Column) -> Column:
    return J.variant_string(v)


def envelope_assertions(audit: DataFrame, receipts: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Every failed comparison of a stored envelope with its receipt and the written row."""
    r = distinct_receipts(receipts).select(
        F.col("expected_event_id").alias("event_id"),
        F.col("signal_id").alias("_r_key"),
        F.col("commit_version").alias("_r_version"),
        F.col("commit_timestamp").alias("_r_ts"),
        F.col("change_type").alias("_r_type"),
    )
    row = F.struct(*[F.col(c) for c in spec.payload_names])
    inputs = changes.groupBy(
        F.col(spec.key).alias("_r_key"), F.col(COMMIT_VERSION).alias("_r_version"), F.col(CHANGE_TYPE).alias("_r_type")
    ).agg(F.max(row).alias("_in"))
    records = decode_bodies(audit.join(r, "event_id", "inner"))
    d = records.join(inputs, ["_r_key", "_r_version", "_r_type"], "left")

    def m(name: str) -> Column:
        return J.member(F.col(_OBJ), name)

    def p(name: str) -> Column:
        return J.member(F.col(_POBJ), name)

    names_ok = F.coalesce(J.object_names(F.col(_OBJ)) == F.array(*[F.lit(n) for n in sorted(spec.envelope_names)]), F.lit(False))
    pnames_ok = F.coalesce(J.object_names(F.col(_POBJ)) == F.array(*[F.lit(n) for n in sorted(spec.payload_names)]), F.lit(False))
    location = F.concat_ws(".", _str(m("catalog")), _str(m("schema")), _str(m("table")))
    body_version = F.when(J.is_integral_number(J.kind(m("commit_version")), m("commit_version")), F.try_variant_get(m("commit_version"), "$", "bigint"))
    body_ts = F.date_trunc("millisecond", parse_offset_time(_str(m("commit_timestamp"))))
    receipt_ts = F.date_trunc("millisecond", parse_offset_time(F.col("_r_ts")))
    has_input = F.col("_in").isNotNull()
    inp = F.col("_in")
    value = spec.value_column
    body_value = F.when(J.is_json_number(J.kind(p(value))), F.try_variant_get(p(value), "$", "double"))
    times = [c for c in spec.payload_names if isinstance(spec.field_type(c), T.TimestampType)]
    times_ok = F.lit(True)
    for c in times:
        times_ok = times_ok & parse_offset_time(_str(p(c))).isNotNull()
    checks = [
        ("exact_fields", ~names_ok),
        ("payload_fields", ~pnames_ok),
        ("event_id", differs(_str(m("event_id")), F.col("event_id"))),
        ("source", differs(_str(m("source")), F.lit(spec.source))),
        ("location", differs(location, F.lit(spec.qualified_name))),
        ("no_input", ~has_input),
        ("primary_key", has_input & differs(_str(m("primary_key")), inp[spec.key])),
        ("change_type", differs(_str(m("change_type")), F.col("_r_type"))),
        ("commit_version", differs(body_version, F.col("_r_version"))),
        ("commit_timestamp", differs(body_ts, receipt_ts) | body_ts.isNull()),
    ]
    for c in spec.payload_names:
        if c == value:
            checks.append((f"payload_{c}", has_input & ~F.coalesce(body_value == inp[c], F.lit(False))))
        elif isinstance(spec.field_type(c), T.StringType):
            checks.append((f"payload_{c}", has_input & differs(_str(p(c)), inp[c])))
    checks.append(("payload_time", ~times_ok))
    labels = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(label)) for label, cond in checks]))
    failures = F.when(F.col(_OBJ).isNull(), F.array(F.lit("malformed"))).otherwise(labels)
    return d.select("audit_path", "event_id", failures.alias("failures"))


def preimage_leaks(receipts: DataFrame, audit: DataFrame, spec: TableSpec) -> DataFrame:
    """Audit records stored under the pre-image event ID of an update."""
    forbidden = (
        receipts.where(F.col("change_type") == "update_postimage")
        .select(
            F.concat(F.lit(f"{spec.table}-"), F.col("signal_id"), F.lit("-v"), F.col("commit_version").cast("string"), F.lit("-update_preimage")).alias("event_id"),
            "signal_id",
            "commit_version",
        )
        .distinct()
    )
    return audit.select("audit_path", "event_id").join(forbidden, "event_id", "inner").select(
        "audit_path", "event_id", "signal_id", "commit_version"
    )


def first_observation(telemetry: DataFrame) -> DataFrame:
    """Earliest processing observation of each event, and its earliest duplicate one."""
    rows = typed_processed(telemetry).where(F.col("event_id").isNotNull())
    first = F.min(F.struct("TimeGenerated", "partition", "_offset_num", "offset", "duplicate", "receiver_latency_ms")).alias("_f")
    agg = rows.groupBy("event_id").agg(
        first, F.min(F.when(F.col("_dup_true"), F.col("TimeGenerated"))).alias("first_duplicate_time")
    )
    return agg.select(
        "event_id",
        F.col("_f.TimeGenerated").alias("first_time"),
        F.col("_f.partition").alias("partition"),
        F.col("_f.offset").alias("offset"),
        F.col("_f.duplicate").alias("duplicate"),
        "first_duplicate_time",
        F.col("_f.receiver_latency_ms").alias("_receiver_latency_ms"),
    )


def end_to_end_latency(receipts: DataFrame, telemetry: DataFrame) -> DataFrame:
    """First processing observation minus commit time per committed change."""
    r = distinct_receipts(receipts)
    obs = first_observation(telemetry)
    j = r.join(obs, r["expected_event_id"] == obs["event_id"], "left")
    e2e = F.round(millis_between(F.col("first_time"), parse_offset_time(F.col("commit_timestamp"))), 3)
    status = F.when(F.col("first_time").isNull(), F.lit("unobserved")).when(e2e < 0, F.lit("negative")).otherwise(F.lit("ok"))
    return j.select(
        "expected_event_id",
        F.col("first_time").alias("first_seen"),
        e2e.alias("e2e_latency_ms"),
        F.col("_receiver_latency_ms").alias("receiver_latency_ms"),
        status.alias("status"),
        F.col("change_type").alias("_change_type"),
    )


def restart_redelivery_check(audit: DataFrame, telemetry: DataFrame, since: Column) -> DataFrame:
    """Later observations of events captured before ``since`` that are not marked duplicate."""
    captured = audit.where(F.col("stored_at") < since).select("event_id").distinct()
    later = typed_processed(telemetry).where(F.col("TimeGenerated") >= since).join(captured, "event_id", "left_semi")
    agg = later.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("observations"), F.count_if(~F.col("_dup_true")).alias("not_marked")
    )
    return agg.select(
        "event_id", "observations", "not_marked",
        F.when(F.col("not_marked") == 0, F.lit("ok")).otherwise(F.lit("not_marked")).alias("status"),
    )


def replay_redelivery_check(audit: DataFrame, telemetry: DataFrame, replayed: DataFrame, since: Column) -> DataFrame:
    """Replayed events must be observed as duplicates and keep exactly one audit record."""
    ids = replayed.select("event_id").distinct()
    obs = (
        typed_processed(telemetry)
        .where(F.col("TimeGenerated") >= since)
        .join(ids, "event_id", "left_semi")
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("observations"), F.count_if(F.col("_dup_true")).alias("duplicates"))
    )
    records = audit.groupBy("event_id").agg(F.count(F.lit(1)).alias("records"))
    j = obs.join(records, "event_id", "left").withColumn("records", F.coalesce(F.col("records"), F.lit(0)).cast("long"))
    status = (
        F.when(F.col("duplicates") == 0, F.lit("no_duplicate"))
        .when(F.col("records") != 1, F.lit("record_count"))
        .otherwise(F.lit("ok"))
    )
    return j.select("event_id", "observations", "duplicates", "records", status.alias("status"))


def audit_set_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Paths in exactly one of two path sets, labelled by side (one shuffle)."""
    sides = before.select("audit_path", F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select("audit_path", F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    per_path = sides.groupBy("audit_path").agg(F.max("_b").alias("_b"), F.max("_a").alias("_a"))
    return per_path.where(F.col("_b") != F.col("_a")).select(
        "audit_path", F.when(F.col("_b") == 1, F.lit("before_only")).otherwise(F.lit("after_only")).alias("side")
    )


def audit_lookup(audit: DataFrame, event_ids: DataFrame, spec: TableSpec) -> DataFrame:
    """Records of the requested events under the table's prefix, on any date,
    with the raw body and the envelope fields a verifier reads."""
    ids = event_ids.select("event_id").distinct()
    rows = audit.where(F.col("audit_path").startswith(spec.audit_prefix)).join(ids, "event_id", "left_semi")
    parsed, env = parsed_envelope(spec)
    d = decode_members(rows, spec).select("event_id", "audit_path", "commit_date", "body", env.alias("_e"))
    return d.select(
        "event_id", "audit_path", "commit_date", "body",
        F.col("_e.primary_key").alias("primary_key"),
        F.col("_e.change_type").alias("change_type"),
        F.col("_e.commit_version").alias("commit_version"),
        F.col("_e.commit_timestamp").alias("commit_timestamp"),
        F.col("_e.payload")[spec.value_column].alias(spec.value_column),
    )


def version_order(receipts: DataFrame) -> DataFrame:
    """Receipts whose version is not above the key's previous write, in write order.

    Writes are ranked across tasks and joined to the rank before, so a key with
    a large share of the receipts is never sorted in one task.
    """
    r = receipts.select("signal_id", "commit_version", "recorded_at", "change_type", "commit_timestamp", "expected_event_id").distinct()
    r = materialize(rank_within(r, ["signal_id"], ["recorded_at", "commit_version"], name="_write"))
    before = r.select(F.col("signal_id").alias("_key"), (F.col("_write") + 1).alias("_next"), F.col("commit_version").alias("previous_version"))
    j = r.join(before, r["signal_id"].eqNullSafe(before["_key"]) & (r["_write"] == before["_next"]))
    return j.where(F.col("commit_version") <= F.col("previous_version")).select(
        "signal_id", "commit_version", "previous_version", "recorded_at", "change_type", "expected_event_id"
    )


def verify_delivery_run(receipts: DataFrame, audit: DataFrame, telemetry: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Per committed change: stored once, correctly, observed on time, in version order."""
    rec = audit_reconcile(receipts, audit, spec)
    asserts = (
        envelope_assertions(audit, receipts, changes, spec)
        .groupBy(F.col("event_id").alias("expected_event_id"))
        .agg(F.count(F.lit(1)).alias("_na"), F.first("failures").alias("failures"))
    )
    lat = end_to_end_latency(receipts, telemetry).select("expected_event_id", "e2e_latency_ms", F.col("status").alias("latency_status"))
    violations = version_order(receipts).select("expected_event_id").distinct().withColumn("_violates", F.lit(True))
    j = (
        rec.join(asserts, "expected_event_id", "left")
        .join(lat, "expected_event_id", "left")
        .join(violations, "expected_event_id", "left")
    )
    single = (F.col("record_count") == 1) & (F.col("_na") == 1)
    failures = F.when(single, F.col("failures"))
    version_ok = ~F.coalesce(F.col("_violates"), F.lit(False))
    passed = (
        (F.col("status") == "ok")
        & F.coalesce(F.size(failures) == 0, F.lit(False))
        & (F.col("latency_status") == "ok")
        & version_ok
    )
    return j.select(
        "expected_event_id", "signal_id", "commit_version", "change_type",
        F.col("status").alias("audit_status"), failures.alias("failures"),
        "e2e_latency_ms", "latency_status", version_ok.alias("version_ok"), passed.alias("passed"),
    )


def run_verdict(evidence: DataFrame) -> DataFrame:
    """One row for a whole verification run: it passes only if every change does."""
    failed = F.count_if(~F.coalesce(F.col("passed"), F.lit(False)))
    return evidence.agg(F.count(F.lit(1)).alias("changes"), failed.alias("failed_changes"), (failed == 0).alias("passed"))


def evidence_summary(evidence: DataFrame, audit: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Totals of a verification run per change type, with pass or fail."""
    ids = evidence.select(F.col("expected_event_id").alias("event_id"), F.col("change_type").alias("_ct"))
    dup_obs = (
        typed_processed(telemetry).where(F.col("_dup_true")).select("event_id").join(ids, "event_id", "inner")
        .groupBy(F.col("_ct").alias("change_type")).agg(F.count(F.lit(1)).alias("duplicate_observations"))
    )
    records = (
        audit.select("event_id").join(ids, "event_id", "inner")
        .groupBy(F.col("_ct").alias("change_type")).agg(F.count(F.lit(1)).alias("audit_records"))
    )
    s = F.col("audit_status")
    totals = evidence.groupBy("change_type").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(s == "ok").alias("ok"),
        F.count_if(s == "missing").alias("missing"),
        F.count_if(s == "multiple").alias("multiple"),
        F.count_if(s == "misplaced").alias("misplaced"),
        F.count_if(F.coalesce(F.size("failures") > 0, F.lit(False))).alias("assertion_failures"),
        F.count_if(F.col("latency_status") != "unobserved").alias("observed"),
        F.count_if(F.col("latency_status") == "negative").alias("negative_latency"),
        F.max(F.when(F.col("latency_status") != "unobserved", F.col("e2e_latency_ms"))).alias("max_e2e_latency_ms"),
        F.bool_and("passed").alias("passed"),
    )
    j = totals.join(dup_obs, "change_type", "left").join(records, "change_type", "left")
    return j.select(
        "change_type", "changes", "ok", "missing", "multiple", "misplaced", "assertion_failures", "observed",
        "negative_latency", "max_e2e_latency_ms",
        F.coalesce(F.col("duplicate_observations"), F.lit(0)).cast("long").alias("duplicate_observations"),
        F.coalesce(F.col("audit_records"), F.lit(0)).cast("long").alias("audit_records"),
        "passed",
    )
