import datetime as dt
import random

from pyspark.sql import functions as F

from tests.fixtures import CHANGE_SCHEMA, change_row
from tidemark.operators import changes as C
from tidemark.spec import vehicle_signals_spec

SPEC = vehicle_signals_spec()
ROW_SCHEMA = "signal_id string, vehicle_id string, signal_type string, signal_value double, event_timestamp timestamp, updated_at timestamp"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _row(key, value, vehicle="v1"):
    return (key, vehicle, "speed", value, T0, T0)


def test_snapshot_newest_image_and_deletes(spark):
    rows = [
        change_row("insert", 1.0, "a", 1),
        change_row("update_postimage", 2.0, "a", 5),
        change_row("update_preimage", 1.0, "a", 5),
        change_row("insert", 3.0, "b", 2),
        change_row("delete", 3.0, "b", 7),
        change_row("insert", 4.0, "c", 3),
        change_row("insert", 4.0, "c", 3),
    ]
    snap = C.table_snapshot(spark.createDataFrame(rows, CHANGE_SCHEMA), SPEC).collect()
    assert sorted((r.signal_id, r.signal_value, r.version) for r in snap) == [("a", 2.0, 5), ("c", 4.0, 3)]
    as_of = C.table_snapshot(spark.createDataFrame(rows, CHANGE_SCHEMA), SPEC, as_of=2).collect()
    assert sorted(r.signal_id for r in as_of) == ["a", "b"]


def test_change_feed_round_trip(spark):
    rnd = random.Random(7)
    before = {f"k{i}": rnd.choice([1.0, 2.0, float("nan"), None]) for i in range(40)}
    after = {k: (rnd.choice([1.0, 2.0, float("nan"), None]) if rnd.random() < 0.5 else v) for k, v in before.items() if rnd.random() < 0.8}
    after.update({f"n{i}": float(i) for i in range(5)})
    b = spark.createDataFrame([_row(k, v) for k, v in before.items()] + [_row("dup", 1.0), _row("dup", 2.0)], ROW_SCHEMA)
    a = spark.createDataFrame([_row(k, v) for k, v in after.items()], ROW_SCHEMA)
    feed = C.change_feed(b, a, SPEC, 9, F.lit(T0)).collect()
    state = dict(before)
    for r in feed:
        if r._change_type in ("insert", "update_postimage"):
            state[r.signal_id] = r.signal_value
        elif r._change_type == "delete":
            del state[r.signal_id]

    def same(x, y):
        return (x is None and y is None) or (x == y) or (x != x and y != y)

    assert set(state) == set(after)
    assert all(same(state[k], after[k]) for k in after)
    assert all(r._commit_version == 9 for r in feed)
    assert "dup" not in {r.signal_id for r in feed}


def test_guarded_writes_reasons(spark):
    table = spark.createDataFrame([_row("a", 1.0), _row("b", float("nan")), _row("d", 1.0), _row("d", 2.0)], ROW_SCHEMA)
    req = "request_id bigint, signal_id string, vehicle_id string, signal_type string, signal_value double"
    inserts = spark.createDataFrame(
        [(1, "a", "v", "t", 1.0), (2, "new", "v", "t", 5.0), (3, "x/y", "v", "t", 1.0), (4, "r", "v", "t", 1.0), (5, "r", "v", "t", 2.0), (6, "z", None, "t", 1.0)],
        req,
    )
    ins = {r.request_id: r.reason for r in C.guarded_insert(table, inserts, SPEC, 100, F.lit(T0)).collect()}
    assert ins == {1: "exists", 2: None, 3: "bad_key", 4: "repeated_key", 5: "repeated_key", 6: "null_field"}
    updates = spark.createDataFrame(
        [(1, "a", None, None, 2.0), (2, "b", None, None, float("nan")), (3, "d", None, None, 3.0), (4, "zz", None, None, 1.0), (5, "a ", None, None, 1.0)],
        req,
    )
    out = C.guarded_update(table, updates, SPEC, 100, F.lit(T0)).collect()
    by = {}
    for r in out:
        by.setdefault(r.request_id, []).append(r)
    assert [r._change_type for r in by[1]] == ["update_preimage", "update_postimage"]
    assert by[1][1].signal_value == 2.0 and by[1][0].signal_value == 1.0
    assert {k: v[0].reason for k, v in by.items() if k != 1} == {2: "unchanged", 3: "not_one_match", 4: "not_one_match", 5: "bad_key"}


def test_contract_timestamps(spark):
    df = spark.createDataFrame([("2026-03-02T00:00:30.1239Z",), ("2026-03-02T02:00:30+02:00",), ("2026-03-02T00:00:30",), ("soon",), (None,)], "t string")
    out = C.contract_timestamps(df, "t").collect()
    assert [(r.normalized, r.error) for r in out] == [
        ("2026-03-02T00:00:30.123Z", None),
        ("2026-03-02T00:00:30.000Z", None),
        (None, "no_offset"),
        (None, "not_a_time"),
        (None, "not_a_time"),
    ]


def test_lookup_counts_rows_of_each_requested_key(spark):
    table = spark.createDataFrame([_row("one", 1.5), _row("two", 1.0), _row("two", 2.0), _row("unset", None), _row(None, 3.0)], ROW_SCHEMA)
    keys = spark.createDataFrame([(k,) for k in ("one", "one", "two", "unset", "none", "", None)], "signal_id string")
    out = C.key_lookup(table, keys, SPEC).collect()
    assert sorted((r.signal_id, r.match_count, r.current_value) for r in out) == [("", 0, None), ("none", 0, None), ("one", 1, 1.5), ("two", 2, None), ("unset", 1, None)]


def test_receipts_are_promised_for_publishable_changes_with_an_id(spark):
    rows = [change_row(), change_row(), change_row("update_preimage"), change_row("update_postimage", version=7400), change_row("delete", version=7500)]
    rows += [change_row(key="a b"), change_row(key=None), change_row(version=None), change_row(version=-1)]
    feed = spark.createDataFrame(rows, CHANGE_SCHEMA)
    first = ("tram88.axle_load", 7310, "2026-03-11T07:05:09.000Z", "insert", "vehicle_signals-tram88.axle_load-v7310-insert")
    last = ("tram88.axle_load", 7400, "2026-03-11T07:05:09.000Z", "update_postimage", "vehicle_signals-tram88.axle_load-v7400-update_postimage")
    assert sorted(map(tuple, C.write_receipts(feed, SPEC).collect())) == [first, last]
    assert list(map(tuple, C.write_receipts(feed, SPEC, latest_only=True).collect())) == [last]


def test_every_violated_constraint_of_a_row_is_listed(spark):
    rows = [_row("fine", 1.0), _row("a/b", None), (None, None, "speed", 1.0, None, T0), _row("", 1.0)]
    out = {r.signal_id: r.violations for r in C.row_constraints(spark.createDataFrame(rows, ROW_SCHEMA), SPEC).collect()}
    assert out == {"a/b": ["key_pattern", "null_signal_value"], None: ["null_event_timestamp", "null_signal_id", "null_vehicle_id"], "": ["key_pattern"]}


def test_invalid_keys_are_judged_before_repeated_ones(spark):
    states = {"fine": ["a", "b"], "repeated": ["a", "a", "b"], "both": ["a", "a", "", None, None]}
    rows = spark.createDataFrame([(state, *_row(key, 1.0)) for state, keys in states.items() for key in keys], f"state string, {ROW_SCHEMA}")
    out = {r.state: tuple(r)[1:] for r in C.key_integrity(rows, SPEC, "state").collect()}
    assert out == {"fine": (2, 0, 2, "ok"), "repeated": (3, 0, 2, "duplicate_keys"), "both": (5, 3, 2, "invalid_keys")}
    named = {(r.state, r.signal_id): (r.problem, r.occurrences) for r in C.duplicate_keys(rows, SPEC, "state").collect()}
    assert named == {("repeated", "a"): ("repeated", 2), ("both", "a"): ("repeated", 2), ("both", ""): ("empty", 1), ("both", None): ("null", 2)}
