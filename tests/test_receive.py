from tests.fixtures import DELIVERY_SCHEMA, delivery, encoded, valid_envelope
from tidemark.operators import receive
from tidemark.spec import vehicle_signals_spec

SPEC = vehicle_signals_spec()
PATH = "events/fleet_ops/main/vehicle_signals/2026/03/11/vehicle_signals-tram88.axle_load-v7310-insert.json"


def _received(spark, rows, stored=()):
    df = spark.createDataFrame(rows, DELIVERY_SCHEMA)
    store = spark.createDataFrame([(p,) for p in stored], "audit_path string")
    return receive.receive_batch(df, store, SPEC)


def test_first_delivery_created_repeats_duplicate(spark):
    body = encoded(valid_envelope())
    rows = [delivery(body, offset=5, enqueued_ms=10), delivery(body, offset=3, enqueued_ms=10), delivery(body, offset=3, enqueued_ms=10)]
    out = receive.outcome_columns(_received(spark, rows)).collect()
    assert sorted(r.outcome for r in out) == ["created", "duplicate", "duplicate"]
    created = [r for r in out if r.outcome == "created"][0]
    assert created.offset == 3 and created.audit_path == PATH


def test_stored_path_makes_every_delivery_duplicate(spark):
    out = receive.outcome_columns(_received(spark, [delivery(encoded(valid_envelope()))], stored=[PATH])).collect()
    assert [r.outcome for r in out] == ["duplicate"]


def test_offset_moves_commit_day(spark):
    body = encoded(valid_envelope(commit_timestamp="2026-03-05T00:30:00+02:00"))
    row = receive.audit_paths(receive.classify_receipt(spark.createDataFrame([delivery(body)], DELIVERY_SCHEMA), SPEC)).first()
    assert str(row.commit_date) == "2026-03-04"
    assert "/2026/03/04/" in row.audit_path


def test_positions_from_context_and_errors(spark):
    body = encoded(valid_envelope())
    rows = [
        delivery(body, partition="  ", context='{"consumerGroup":"$Default","partitionId":"7"}'),
        delivery(body, partition=None, context='{"PARTITIONID":3}', offset=2),
        delivery(body, partition=None, context=None, offset=3),
        delivery(body, partition="", context="{'partitionId':'1'}", offset=4),
    ]
    df = spark.createDataFrame(rows, DELIVERY_SCHEMA)
    out = receive.delivery_positions(df).orderBy("sequence_number").collect()
    assert [(r.partition, r.error) for r in out] == [("3", None), (None, "missing_partition"), (None, "missing_partition"), ("7", None)]


def test_latency_clamped_and_rejects_quarantined(spark):
    rows = [delivery(encoded(valid_envelope()), enqueued_ms=10, received_ms=4), delivery(b"{}", offset=2)]
    received = _received(spark, rows)
    lat = {r.sequence_number: r.receiver_latency_ms for r in receive.outcome_columns(received).collect()}
    assert lat == {605: 0.0, 2: None}
    q = receive.quarantine_rows(received).collect()
    assert [(r.reason, bytes(r.body)) for r in q] == [("malformed", b"{}")]
    names = sorted(r.name for r in receive.telemetry_rows(received).collect())
    assert names == ["DeltaChangeProcessed", "DeltaChangeValidationFailed"]
