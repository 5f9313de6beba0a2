import json

from pyspark.sql import functions as F

from tests.fixtures import CHANGE_SCHEMA, change_row
from tidemark.operators import publish
from tidemark.spec import UnsafeIdentifierError, TableSpec, vehicle_signals_spec

SPEC = vehicle_signals_spec()


def test_each_published_row_has_its_own_message(spark):
    """Repeats count each; rows without a type, in another spelling or without a key don't get lost or mixed up."""
    feed = [("insert", "tram88.door", 1)] * 3 + [("update_postimage", "tram88.door", 2), ("update_postimage", "bus7.door", 2), ("insert", None, 3)]
    ignored = [(None, "tram88.door", 4), ("Insert", "tram88.door", 5), ("update_postimage ", "bus7.door", 6), ("delete", "bus7.door", 7)]
    rows = [change_row(kind, key=key, version=version) for kind, key, version in feed + ignored]
    messages = publish.message_encode(spark.createDataFrame(rows, CHANGE_SCHEMA), SPEC).collect()
    found = [(json.loads(m.value)["change_type"], m.key, json.loads(m.value)["commit_version"]) for m in messages]
    assert sorted(found, key=str) == sorted(feed, key=str)
    assert [json.loads(m.value)["event_id"] for m in messages if m.key is None] == [None]


def test_encoded_value_is_compact_in_contract_order(spark):
    df = spark.createDataFrame([change_row()], CHANGE_SCHEMA)
    value = publish.message_encode(df, SPEC).first().value
    assert value == (
        '{"event_id":"vehicle_signals-tram88.axle_load-v7310-insert","source":"lakehouse-cdc","catalog":"fleet_ops",'
        '"schema":"main","table":"vehicle_signals","primary_key":"tram88.axle_load","change_type":"insert",'
        '"commit_version":7310,"commit_timestamp":"2026-03-11T07:05:09.000Z","payload":{"signal_id":"tram88.axle_load",'
        '"vehicle_id":"tram-88","signal_type":"axle_load","signal_value":3.75,'
        '"event_timestamp":"2026-03-11T06:58:00.000Z","updated_at":"2026-03-11T07:05:08.000Z"}}'
    )


def test_number_spelling_nulls_and_non_finite(spark):
    rows = [change_row(value=1e7), change_row(value=4e-4, version=7311), change_row(value=float("nan"), version=7312)]
    rows.append(change_row(version=7313)[:1] + (None,) + change_row(version=7313)[2:])
    df = spark.createDataFrame(rows, CHANGE_SCHEMA)
    values = {json.loads(r.value)["commit_version"]: r.value for r in publish.message_encode(df, SPEC).collect()}
    assert '"signal_value":1.0E7' in values[7310]
    assert '"signal_value":4.0E-4' in values[7311]
    assert '"signal_value":"NaN"' in values[7312]
    assert '"vehicle_id":null' in values[7313]
    canon = publish.canonical_json(publish.envelope_build(df, SPEC), SPEC).collect()
    errors = sorted([r.error for r in canon], key=str)
    assert errors.count("non_finite") == 1
    assert sum(r.json is None for r in canon) == 1


def test_event_ids_refuse_bad_rows(spark):
    rows = [
        change_row(),
        change_row(key="tram88/axle_load"),
        change_row(key="tram88.axle_load\n"),
        change_row(version=-1),
        change_row("update_preimage"),
        change_row("INSERT"),
    ]
    out = publish.event_ids(spark.createDataFrame(rows, CHANGE_SCHEMA), SPEC).collect()
    assert [r.error for r in out] == [None, "bad_key", "bad_key", "bad_version", "unsupported_type", "unsupported_type"]
    assert out[0].event_id == "vehicle_signals-tram88.axle_load-v7310-insert"


def test_spec_refuses_unsafe_identifiers():
    import pytest

    for bad in ("fleet ops", "x;drop", ""):
        with pytest.raises(UnsafeIdentifierError):
            TableSpec("s", bad, "main", "t", "signal_id", SPEC.payload)


def test_publisher_plan_has_no_shuffle_and_no_python(spark, data_root):
    from tidemark.sources.tables import read_table

    df = publish.message_encode(read_table(spark, f"{data_root}/sf0.001", "signal_changes"), SPEC)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [In(_change_type" in plan


def test_change_row_checks_first_rule(spark):
    rows = [change_row(), change_row(value=None), change_row(value=float("inf")), change_row(key="a b"), change_row(version=-3)]
    rows.append(("", *change_row()[1:]))
    out = publish.change_row_checks(spark.createDataFrame(rows, CHANGE_SCHEMA), SPEC).collect()
    assert sorted(r.reason for r in out) == sorted(
        ["value_not_numeric", "value_not_finite", "key_pattern", "negative_version", "empty_string"]
    )
    assert F is not None
