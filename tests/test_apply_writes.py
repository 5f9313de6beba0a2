import datetime as dt
import math
import random

from tidemark.operators import changes as C
from tidemark.spec import vehicle_signals_spec

SPEC = vehicle_signals_spec()
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
ROW_SCHEMA = "signal_id string, vehicle_id string, signal_type string, signal_value double, event_timestamp timestamp, updated_at timestamp"
REQ_SCHEMA = (
    "request_id bigint, batch_id bigint, op string, signal_id string, vehicle_id string, signal_type string, "
    "signal_value double, requested_at timestamp"
)


def _same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


def _brute_force(table, requests):
    """Apply batches one at a time, in batch order, the slow obvious way."""
    rows = {}
    for r in table:
        rows.setdefault(r[0], []).append(r[3])
    out = {}
    for batch in sorted({q[1] for q in requests}):
        reqs = [q for q in requests if q[1] == batch]
        named = {}
        for q in reqs:
            if q[3] is not None:
                named[q[3]] = named.get(q[3], 0) + 1
        changes = {}
        for q in reqs:
            rid, _, op, key, veh, typ, val, _ = q
            low = op.lower() if op is not None else None
            if low not in ("insert", "update"):
                out[rid] = "bad_op"
            elif key is None or not key or any(c not in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._-" for c in key):
                out[rid] = "bad_key"
            elif veh is None or typ is None or val is None:
                out[rid] = "null_field"
            elif named.get(key, 0) > 1:
                out[rid] = "repeated_key"
            elif low == "insert":
                if rows.get(key):
                    out[rid] = "exists"
                else:
                    out[rid] = None
                    changes[key] = [val]
            else:
                cur = rows.get(key, [])
                if len(cur) != 1:
                    out[rid] = "not_one_match"
                elif _same(cur[0], val):
                    out[rid] = "unchanged"
                else:
                    out[rid] = None
                    changes[key] = [val]
        rows.update(changes)
    return out


def test_matches_sequential_application(spark):
    rnd = random.Random(11)
    keys = ["a", "b", "c", "d", "e", "f", "bad key", None]
    table = [(k, "v", "t", rnd.choice([1.0, 2.0]), T0, T0) for k in ["a", "b", "c"]] + [("d", "v", "t", 1.0, T0, T0)] * 2
    requests = []
    for i in range(300):
        batch = rnd.randint(0, 12)
        op = rnd.choice(["insert", "update", "Update", "INSERT ", "upsert", None])
        value = rnd.choice([1.0, 2.0, 3.0, float("nan"), None] if rnd.random() < 0.2 else [1.0, 2.0, 3.0])
        requests.append((i, batch, op, rnd.choice(keys), "v", rnd.choice(["t", None]) if rnd.random() < 0.05 else "t", value, T0 + dt.timedelta(minutes=i)))
    applied = C.apply_write_requests(
        spark.createDataFrame(table, ROW_SCHEMA), spark.createDataFrame(requests, REQ_SCHEMA), SPEC, 1000
    ).collect()
    want = _brute_force(table, requests)
    got = {r.request_id: r.reason for r in applied}
    assert got == want
    for r in applied:
        if r.status == "accepted":
            assert r.expected_event_id.endswith(f"-v{r.commit_version}-{r.change_type}")


def test_only_accepted_requests_leave_traces(spark):
    minute = [T0 + dt.timedelta(minutes=i) for i in range(9)]
    requests = [
        (1, 0, "insert", "k", None, "t", 1.0, minute[1]),  # rejected: a null field
        (2, 1, "insert", "k", "v2", "t2", 2.0, minute[2]),
        (3, 2, "insert", "k", "v3", "t3", 3.0, minute[3]),  # rejected: exists
        (4, 3, "update", "k", "v4", "t4", 2.0, minute[4]),  # rejected: unchanged
        (5, 4, "update", "k", "v5", "t5", 5.0, minute[5]),
        (6, 5, "insert", None, "v6", "t6", 6.0, minute[6]),  # rejected: no key
    ]
    applied = C.apply_write_requests(spark.createDataFrame([], ROW_SCHEMA), spark.createDataFrame(requests, REQ_SCHEMA), SPEC, 1000)
    assert [r.reason for r in applied.orderBy("request_id").collect()] == ["null_field", None, "exists", "unchanged", None, "bad_key"]
    rows = C.applied_change_rows(applied, SPEC).orderBy("_commit_version", "signal_value").collect()
    at = [m.replace(tzinfo=None) for m in minute]
    got = [(r._change_type, r.vehicle_id, r.signal_type, r.signal_value, r.event_timestamp, r.updated_at) for r in rows]
    assert got == [
        ("insert", "v2", "t2", 2.0, at[2], at[2]),
        ("update_preimage", "v2", "t2", 2.0, at[2], at[2]),
        ("update_postimage", "v2", "t2", 5.0, at[2], at[5]),
    ]
