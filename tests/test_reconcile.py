"""Checks of a delivery run on rows made up for the tests."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidemark.operators import reconcile
from tidemark.sources.store import append_ordered
from tidemark.sources.tables import RECEIPTS, TELEMETRY

START = datetime(2026, 5, 4, 6)


def _receipt(key, version, second, event=None):
    return key, version, "2026-05-04T06:00:00Z", "insert", event or f"{key}-{version}", START + timedelta(seconds=second)


def _seen(event, second, duplicate="false", name="DeltaChangeProcessed"):
    return START + timedelta(seconds=second), name, {"event_id": event, "duplicate": duplicate, "partition": "0", "offset": str(second)}


def test_version_order_with_a_dominant_key_matches_a_plain_sort(spark):
    rng = random.Random(8)
    keys = ["ferry1"] * 300 + ["ferry2"] * 20 + [None] * 5 + ["ferry3"]
    rows = [_receipt(key, rng.randrange(1000), second) for second, key in enumerate(keys)]
    expected, last = [], {}
    for key, version, *_, recorded in rows:
        if key in last and version <= last[key]:
            expected.append((str(key), version, last[key], recorded))
        last[key] = version
    out = reconcile.version_order(spark.createDataFrame(rows + rows[:9], RECEIPTS).repartition(5))
    found = [(str(r.signal_id), r.commit_version, r.previous_version, r.recorded_at) for r in out.collect()]
    assert expected and sorted(found) == sorted(expected)


def test_latency_is_ok_negative_or_unobserved(spark):
    receipts = spark.createDataFrame([_receipt("a", 1, 0, e) for e in ("on time", "early", "never", "failed")], RECEIPTS)
    seen = [_seen("on time", 9, "true"), _seen("on time", 2), _seen("early", -1), _seen("failed", 1, name="DeltaChangeValidationFailed")]
    out = reconcile.end_to_end_latency(receipts, spark.createDataFrame(seen, TELEMETRY))
    assert {r.expected_event_id: (r.e2e_latency_ms, r.status) for r in out.collect()} == {
        "on time": (2000.0, "ok"), "early": (-1000.0, "negative"), "never": (None, "unobserved"), "failed": (None, "unobserved"),
    }


def test_first_observation_keeps_the_earliest_and_the_first_duplicate(spark):
    seen = [_seen("x", 5, "TRUE"), _seen("x", 3), _seen("x", 8, "true"), _seen("y", 4)]
    out = {r.event_id: r for r in reconcile.first_observation(spark.createDataFrame(seen, TELEMETRY)).collect()}
    assert (out["x"].first_time, out["x"].first_duplicate_time, out["x"].duplicate) == (START + timedelta(seconds=3), START + timedelta(seconds=5), False)
    assert out["y"].first_duplicate_time is None


def test_redelivered_events_must_be_marked_and_stored_once(spark):
    audit = spark.createDataFrame([(e, START) for e in ("good", "bad", "twice", "twice")], "event_id string, stored_at timestamp")
    seen = [_seen("good", 1, "true"), _seen("bad", 1), _seen("bad", 2, "true"), _seen("twice", 1, "true"), _seen("new", 1), _seen("good", -1)]
    telemetry, since = spark.createDataFrame(seen, TELEMETRY), F.lit(START + timedelta(seconds=1))
    restart = reconcile.restart_redelivery_check(audit, telemetry, since)
    assert {r.event_id: (r.observations, r.status) for r in restart.collect()} == {"good": (1, "ok"), "bad": (2, "not_marked"), "twice": (1, "ok")}
    replay = reconcile.replay_redelivery_check(audit, telemetry, spark.createDataFrame([("good",), ("twice",), ("new",)], "event_id string"), since)
    assert {r.event_id: r.status for r in replay.collect()} == {"good": "ok", "twice": "record_count", "new": "no_duplicate"}


def test_paths_on_one_side_only(spark):
    side = lambda *paths: spark.createDataFrame([(p,) for p in paths], "audit_path string")
    out = reconcile.audit_set_diff(side("a", "b", "b"), side("b", "c", "c"))
    assert sorted(map(tuple, out.collect())) == [("a", "before_only"), ("c", "after_only")]


def test_one_failed_change_fails_the_run(spark):
    verdict = lambda *passed: tuple(reconcile.run_verdict(spark.createDataFrame([(p,) for p in passed], "passed boolean")).first())
    assert verdict(True, True) == (2, 0, True)
    assert verdict(True, False, None) == (3, 2, False)


def test_ordered_log_keeps_each_message_in_its_partition(spark, tmp_path):
    rows = [(f"k{i}", f"v{i}", i % 2, i // 2 + 1) for i in range(40)]
    placed = spark.createDataFrame(rows, "key string, value string, log_partition int, position bigint")
    append_ordered(placed.repartition(3), str(tmp_path / "log"))
    back = spark.read.parquet(str(tmp_path / "log")).select(*placed.columns)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
