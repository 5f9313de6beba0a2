"""What the verifier says of stored records, telemetry and settings, on rows made up for the tests."""

import datetime as dt

from tests.fixtures import CHANGE_SCHEMA, DELIVERY_SCHEMA, UTC, change_row, delivery, encoded, valid_envelope
from tidemark.operators import receive, reconcile
from tidemark.operators.secrets import secret_scan
from tidemark.sources.tables import AUDIT_RECORDS, RECEIPTS, TELEMETRY
from tidemark.spec import vehicle_signals_spec

SPEC = vehicle_signals_spec()
DAY = dt.date(2026, 3, 11)
NOON = dt.datetime(2026, 3, 11, 12, tzinfo=UTC)
FOLDER = "events/fleet_ops/main/vehicle_signals"


def _id(version, change="insert"):
    return f"vehicle_signals-tram88.axle_load-v{version}-{change}"


def _receipt(version, change="insert", event=None, second=0):
    return "tram88.axle_load", version, "2026-03-11T07:05:09Z", change, event or _id(version, change), NOON + dt.timedelta(seconds=second)


def _record(event, path=None, body=b""):
    return path or f"{FOLDER}/2026/03/11/{event}.json", event, DAY, bytearray(body), "c", NOON


def _seen(event, second=0, **properties):
    return NOON + dt.timedelta(seconds=second), "DeltaChangeProcessed", {"event_id": event} | properties


def test_expected_events_are_missing_multiple_misplaced_or_ok(spark):
    receipts = spark.createDataFrame([_receipt(v) for v in (1, 2, 3, 4, 4)], RECEIPTS)
    late = f"{FOLDER}/2026/03/12/{_id(3)}.json"
    audit = spark.createDataFrame([_record(_id(2)), _record(_id(2), late), _record(_id(3), late), _record(_id(4)), _record("other")], AUDIT_RECORDS)
    out = reconcile.audit_reconcile(receipts, audit, SPEC)
    assert sorted((r.commit_version, r.record_count, r.status, r.audit_path) for r in out.collect()) == [
        (1, 0, "missing", None), (2, 2, "multiple", None), (3, 1, "misplaced", late), (4, 1, "ok", f"{FOLDER}/2026/03/11/{_id(4)}.json"),
    ]


def test_every_difference_of_a_stored_envelope_is_named(spark):
    payload = valid_envelope()["payload"]
    part = lambda **other: valid_envelope(payload=payload | other)
    cases = {
        "as written": (encoded(valid_envelope()), []),
        "not json": (b"{", ["malformed"]),
        "more members": (encoded(valid_envelope(note=1)), ["exact_fields"]),
        "fewer in payload": (encoded(valid_envelope(payload={k: v for k, v in payload.items() if k != "vehicle_id"})), ["payload_fields", "payload_vehicle_id"]),
        "id": (encoded(valid_envelope(event_id=_id(1))), ["event_id"]),
        "source": (encoded(valid_envelope(source="depot")), ["source"]),
        "table": (encoded(valid_envelope(table="trips")), ["location"]),
        "key": (encoded(valid_envelope(primary_key="tram88.doors")), ["primary_key"]),
        "type": (encoded(valid_envelope(change_type="delete")), ["change_type"]),
        "version": (encoded(valid_envelope(commit_version=7311)), ["commit_version"]),
        "version as text": (encoded(valid_envelope(commit_version="7310")), ["commit_version"]),
        "time": (encoded(valid_envelope(commit_timestamp="2026-03-11T07:05:09.001Z")), ["commit_timestamp"]),
        "same time elsewhere": (encoded(valid_envelope(commit_timestamp="2026-03-11T09:05:09+02:00")), []),
        "payload key": (encoded(part(signal_id="x")), ["payload_signal_id"]),
        "payload type": (encoded(part(signal_type="x")), ["payload_signal_type"]),
        "value": (encoded(part(signal_value=3.5)), ["payload_signal_value"]),
        "payload time": (encoded(part(updated_at="soon")), ["payload_time"]),
    }
    rows = [_record(_id(7310), name, body) for name, (body, _) in cases.items()]
    unwritten = encoded(valid_envelope(commit_version=9, event_id=_id(9)))
    audit = spark.createDataFrame([*rows, _record(_id(9), "unwritten", unwritten), _record("nobody expects this")], AUDIT_RECORDS)
    receipts = spark.createDataFrame([_receipt(7310), _receipt(7310, second=1), _receipt(9)], RECEIPTS)
    out = reconcile.envelope_assertions(audit, receipts, spark.createDataFrame([change_row(), change_row("delete")], CHANGE_SCHEMA), SPEC)
    found = {r.audit_path: r.failures for r in out.collect()}
    assert found == {name: labels for name, (_, labels) in cases.items()} | {"unwritten": ["no_input"]}


def test_only_preimages_of_written_updates_are_leaks(spark):
    receipts = spark.createDataFrame([_receipt(1), _receipt(2, "update_postimage"), _receipt(2, "update_postimage", second=1)], RECEIPTS)
    stored = [_id(1, "update_preimage"), _id(2, "update_preimage"), _id(2, "update_postimage"), _id(3, "update_preimage")]
    out = reconcile.preimage_leaks(receipts, spark.createDataFrame([_record(e) for e in stored], AUDIT_RECORDS), SPEC)
    assert [(r.event_id, r.signal_id, r.commit_version) for r in out.collect()] == [(_id(2, "update_preimage"), "tram88.axle_load", 2)]


def test_lookup_reads_the_tables_own_prefix_on_any_day(spark):
    body = encoded(valid_envelope())
    elsewhere = f"{FOLDER}/2031/01/01/x.json"
    rows = [_record(_id(7310), None, body), _record(_id(7310), elsewhere, b"{"), _record(_id(7310), "events/other/main/t/x.json", body), _record("unasked")]
    ids = spark.createDataFrame([(_id(7310),), (_id(7310),), ("absent",)], "event_id string")
    out = {r.audit_path: r for r in reconcile.audit_lookup(spark.createDataFrame(rows, AUDIT_RECORDS), ids, SPEC).collect()}
    assert set(out) == {rows[0][0], elsewhere}
    whole = out[rows[0][0]]
    assert (bytes(whole.body), whole.primary_key, whole.commit_version, whole.signal_value) == (body, "tram88.axle_load", 7310, 3.75)
    assert (bytes(out[elsewhere].body), out[elsewhere].primary_key) == (b"{", None)


def test_summary_counts_each_kind_of_failure(spark):
    rows = [
        ("a", "insert", "ok", [], 5.0, "ok", True), ("b", "insert", "missing", None, None, "unobserved", False),
        ("c", "insert", "multiple", None, -2.0, "negative", False), ("d", "insert", "misplaced", ["source"], 9.0, "ok", False),
        ("e", "update_postimage", "ok", [], 1.0, "ok", True),
    ]
    schema = "expected_event_id string, change_type string, audit_status string, failures array<string>, e2e_latency_ms double, latency_status string, passed boolean"
    audit = spark.createDataFrame([_record(e) for e in ("a", "c", "c", "d", "e", "other")], AUDIT_RECORDS)
    seen = spark.createDataFrame([_seen("a", duplicate="True"), _seen("a", duplicate="false"), _seen("c", duplicate="true"), _seen("other", duplicate="true")], TELEMETRY)
    out = {r.change_type: tuple(r)[1:] for r in reconcile.evidence_summary(spark.createDataFrame(rows, schema), audit, seen).collect()}
    assert out == {"insert": (4, 1, 1, 1, 1, 1, 3, 1, 9.0, 2, 4, False), "update_postimage": (1, 1, 0, 0, 0, 0, 1, 0, 1.0, 0, 1, True)}


def test_latency_below_zero_is_clamped_and_said_so(spark):
    rows = [delivery(b"", 1, received_ms=5), delivery(b"", 2, enqueued_ms=9, received_ms=5), delivery(b"", 3, received_ms=0), (*delivery(b"", 4)[:8], None)]
    out = receive.receiver_latency(spark.createDataFrame(rows, DELIVERY_SCHEMA)).collect()
    assert [(r.offset, r.receiver_latency_ms, r.clamped) for r in out] == [(1, 5.0, False), (2, 0.0, True), (3, 0.0, False), (4, None, False)]


def test_settings_are_labelled_without_their_text(spark):
    # None of these credentials is real.
    values = {
        "Endpoint=sb://depot.example/;SharedAccessKeyName=x;sharedaccesskey = abc": ["sb_endpoint", "shared_access_key"],
        "SharedAccessSignature sr=x": ["shared_access_signature"],
        "AccountKey=abc": ["account_key"],
        'kafka.sasl.jaas.config: "x"': ["kafka_sasl", "sasl_jaas_config"],
        "CLIENT-SECRET clientsecret": ["client_secret"],
        "sas_token": ["sas_token"],
        "kafkaXsasl, client secret, AccountKeys": None,
        None: None,
    }
    out = secret_scan(spark.createDataFrame(list(enumerate(values)), "id int, value string"), "value", "id")
    assert out.columns == ["id", "labels"]
    assert {r.id: r.labels for r in out.collect()} == {i: labels for i, labels in enumerate(values.values()) if labels}
