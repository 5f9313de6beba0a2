"""Publishing with checks, other log formats, failures of the store, refused deliveries and tables that already have rows."""

import datetime as dt
import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.fixtures import CHANGE_SCHEMA, DELIVERY_SCHEMA, UTC, change_row, delivery, encoded, valid_envelope
from tidemark.operators import receive, replay
from tidemark.operators.history import signal_history
from tidemark.operators.publish import message_encode
from tidemark.plans import receiver_jobs
from tidemark.sources.store import append_messages, read_messages
from tidemark.spec import vehicle_signals_spec
from tidemark.streaming import publisher

SPEC = vehicle_signals_spec()


@pytest.mark.parametrize("log_format", ["parquet", "json", "orc"])
def test_messages_survive_every_log_format(spark, tmp_path, log_format):
    rows = [(None, 'quote " \\ back'), ("", "line\nbreak\r "), ("é", "{}"), ("é", "{}"), ("x", encoded(valid_envelope()).decode())]
    log = str(tmp_path / "log")
    append_messages(spark.createDataFrame(rows, "key string, value string"), log, log_format, {"compression": "none"})
    read = read_messages(spark, log, log_format)
    assert sorted(map(repr, map(tuple, read.collect()))) == sorted(map(repr, rows))
    received = receive.classify_receipt(replay.messages_as_deliveries(read, row_index=log_format == "parquet"), SPEC)
    assert received.where("outcome = 'valid'").count() == 1 and received.where(F.col("_position_error").isNotNull()).isEmpty()


def _delivered(version, day, **where):
    event_id = f"vehicle_signals-tram88.axle_load-v{version}-insert"
    return delivery(encoded(valid_envelope(commit_version=version, event_id=event_id, commit_timestamp=f"2026-03-{day}T07:05:09.000Z")), **where)


def test_members_allowed_since_let_refused_deliveries_pass(spark):
    # Envelopes with members that their contract didn't have, made up for the test.
    payload = valid_envelope()["payload"]
    bodies = {
        "both": valid_envelope(trace_id="t-1", payload=payload | {"unit": None}),
        "number": valid_envelope(trace_id=7),
        "case": valid_envelope(Trace_id="t-1"),
        "misplaced": valid_envelope(unit="kg"),
        "missing": {k: v for k, v in valid_envelope(trace_id="t-1").items() if k != "table"},
        "plain": valid_envelope(),
    }
    rows = [(name, None, None, encoded(body), "malformed") for name, body in bodies.items()]
    rows.append(("repeated", None, None, encoded(bodies["both"]).replace(b'"trace_id"', b'"trace_id":"x","trace_id"'), "malformed"))
    rows.append(("wrong", None, None, encoded(valid_envelope(trace_id="t", source="x")), "malformed"))
    held = spark.createDataFrame(rows, "key string, partition string, offset bigint, body binary, reason string")
    verdicts = lambda spec: {r.key: r.reason for r in replay.revalidated(held, spec).collect()}
    fixed = verdicts(replace(SPEC, optional_members=("trace_id",), optional_payload_members=("unit",)))
    assert fixed == dict.fromkeys(["number", "case", "misplaced", "missing", "repeated"], "malformed") | {"both": None, "plain": None, "wrong": "source"}
    assert [k for k, reason in verdicts(SPEC).items() if reason is None] == ["plain"]


def test_existing_rows_are_published_once_before_later_changes(spark, tmp_path):
    feed, folder = str(tmp_path / "feed"), str(tmp_path / "out")
    changes = [change_row(version=5), change_row("update_postimage", version=11), change_row("delete", version=12), change_row(key="twice", version=13)]
    spark.createDataFrame(changes, CHANGE_SCHEMA).write.parquet(feed)
    keys = ["tram88.axle_load", "a b", None, "", "twice", "twice"]
    state = spark.createDataFrame([change_row(key=k) for k in keys], CHANGE_SCHEMA).select(*SPEC.payload_names)
    written_at = F.lit(dt.datetime(2026, 3, 16, tzinfo=UTC))
    for run in range(2):
        publisher.onboard_table(spark, state, feed, SPEC, 10, written_at, folder).awaitTermination()
        log = [(r.phase, r.key, json.loads(r.value)["commit_version"]) for r in publisher.published(spark, folder).collect()]
        expected = [("change", "tram88.axle_load", 11), ("change", "twice", 13), ("snapshot", "a b", 10), ("snapshot", "tram88.axle_load", 10)]
        assert sorted(log) == sorted(expected + [("change", "new", 14)] * run)
        if not run:
            spark.createDataFrame([change_row(key="new", version=14)], CHANGE_SCHEMA).write.mode("append").parquet(feed)


def test_history_has_every_state_of_a_key(spark):
    rows = [
        change_row(version=3), change_row(version=3), change_row("update_preimage", 3.75, version=5), change_row("update_postimage", 3.75, version=5),
        change_row("update_postimage", 9.0, version=5), change_row("delete", 9.0, version=8), change_row("insert", None, version=9),
        change_row(key=None, version=4), change_row(key="other", version=4), change_row("INSERT", key="other", version=6),
    ]
    states = signal_history(spark.createDataFrame(rows, CHANGE_SCHEMA), SPEC).collect()
    assert sorted((r.signal_id, r.version, r.signal_value, r.next_version, r.ended_by, r.valid_to is None) for r in states) == [
        ("other", 4, 3.75, None, None, True),
        ("tram88.axle_load", 3, 3.75, 5, "update_postimage", False),
        ("tram88.axle_load", 5, 9.0, 8, "delete", False),
        ("tram88.axle_load", 9, None, None, None, True),
    ]


def test_quarantine_holds_what_the_last_run_refused(spark, tmp_path):
    folder = str(tmp_path / "quarantine")
    for run, bodies in enumerate([[b"{", b"{", encoded(valid_envelope())], [b"[]"], [encoded(valid_envelope())]]):
        data = tmp_path / str(run)
        spark.createDataFrame([delivery(body, offset=i) for i, body in enumerate(bodies)], DELIVERY_SCHEMA).write.parquet(str(data / "deliveries.parquet"))
        held = receiver_jobs.quarantine_rejects(spark, str(data), folder).collect()
        assert sorted((r.offset, bytes(r.body)) for r in held) == [(i, body) for i, body in enumerate(bodies) if body in (b"{", b"[]")]
