import json

import pytest

from tests.fixtures import DELIVERY_SCHEMA, delivery, encoded, valid_envelope
from tidemark.operators import validate
from tidemark.session import tolerant_session
from tidemark.spec import vehicle_signals_spec

SPEC = vehicle_signals_spec()


def _verdicts(spark, bodies):
    rows = [delivery(b, offset=i) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, DELIVERY_SCHEMA)
    out = validate.envelope_validate(df, SPEC).orderBy("sequence_number").collect()
    return [r.reason for r in out]


def _changed(old: str, new: str) -> bytes:
    """The valid body with one piece of its text replaced."""
    text = encoded(valid_envelope()).decode()
    assert old in text
    return text.replace(old, new, 1).encode()


def _payload(**changes) -> bytes:
    return encoded(valid_envelope(payload=valid_envelope()["payload"] | changes))


def _cases():
    """For each rule of the receiver, made-up bodies that break it and no rule before it."""
    whole = valid_envelope()
    for member in whole:  # every member is required, once, with its type
        yield encoded({k: v for k, v in whole.items() if k != member}), "malformed"
        yield _changed(f'"{member}":', f'"{member}":null,"{member}":'), "malformed"
        yield encoded(whole | {member: [whole[member]]}), "malformed"
    for member in whole["payload"]:
        yield encoded(whole | {"payload": {k: v for k, v in whole["payload"].items() if k != member}}), "malformed"
    yield _payload(colour="red"), "malformed"
    for text in (b"", b"[]", b"7", encoded(whole)[:-1], encoded(whole) + b",", b"\xff" + encoded(whole)):
        yield text, "malformed"
    yield _changed("7310,", "7.31e3,"), "malformed"
    yield _changed("07:05:09.000Z", "07:05:09.000"), "malformed"
    yield encoded(whole | {"event_id": "\t"}), "event_id_blank"
    for member in ("source", "catalog", "schema", "table"):
        yield encoded(whole | {member: whole[member].upper()}), member
    yield encoded(whole | {"change_type": "update_preimage"}), "change_type"
    yield encoded(whole | {"commit_version": -5}), "commit_version"
    yield encoded(whole | {"payload": None}), "payload"
    yield _payload(vehicle_id="\u3000"), "payload.vehicle_id"
    yield _payload(signal_id="tram88.brake_heat"), "key_mismatch"
    yield encoded(whole | {"event_id": whole["event_id"] + "2"}), "event_id_mismatch"
    yield encoded(whole) + b"\n\n", None
    yield _changed("3.75", "4"), None
    yield _changed("07:05:09.000Z", "09:05:09+02:00"), None


def test_receiver_rules(spark):
    cases = list(_cases())
    got = _verdicts(spark, [body for body, _ in cases])
    assert [(body, reason) for (body, _), reason in zip(cases, got)] == cases


def test_indented_body_is_valid(spark):
    body = json.dumps(valid_envelope(), indent=2).encode()
    assert _verdicts(spark, [body]) == [None]


def test_profiles_disagree_on_blank_vehicle(spark):
    # Whitespace-only strings pass the replay profile and the schema but not the receiver.
    body = encoded(valid_envelope(payload={**valid_envelope()["payload"], "vehicle_id": "   "}))
    df = spark.createDataFrame([delivery(body)], DELIVERY_SCHEMA)
    row = validate.validator_disagreements(df, SPEC).first()
    assert (row.receiver_valid, row.replay_valid, row.schema_valid) == (False, True, True)


def test_schema_counts_decimal_version_as_integer(spark):
    body = encoded(valid_envelope()).replace(b'"commit_version":7310', b'"commit_version":7310.0')
    df = spark.createDataFrame([delivery(body)], DELIVERY_SCHEMA)
    assert validate.schema_conformance(df, SPEC).count() == 0
    row = validate.validator_disagreements(df, SPEC).first()
    assert (row.receiver_valid, row.replay_valid, row.schema_valid) == (False, False, True)


def test_schema_violation_paths(spark):
    body = valid_envelope(source="x", primary_key="")
    del body["table"]
    body["payload"] = {**body["payload"], "extra": 1}
    df = spark.createDataFrame([delivery(encoded(body)), delivery(b"[1]", offset=2), delivery(b"nope", offset=3)], DELIVERY_SCHEMA)
    got = {(r.sequence_number, r.path, r.keyword) for r in validate.schema_conformance(df, SPEC).collect()}
    assert (605, "/table", "required") in got
    assert (605, "/source", "const") in got
    assert (605, "/primary_key", "minLength") in got
    assert (605, "/payload/extra", "additionalProperties") in got
    assert (2, "", "type") in got
    assert (3, "", "parse") in got


def test_field_drift_counts_repeated_member_once(spark):
    tolerant = tolerant_session(spark)
    body = encoded(valid_envelope()).replace(b'"source":"lakehouse-cdc"', b'"source":"a","source":"b","zz":1')
    df = tolerant.createDataFrame([delivery(body), delivery(b"{'a':1}", offset=2)], DELIVERY_SCHEMA)
    rows = validate.field_drift(df, SPEC).collect()
    assert len(rows) == 1
    assert rows[0].extra == ["zz"] and rows[0].missing == [] and rows[0].payload_missing == []


@pytest.mark.parametrize("version", [7310, 0])
def test_replay_profile_accepts_valid(spark, version):
    body = encoded(valid_envelope(commit_version=version, event_id=f"vehicle_signals-tram88.axle_load-v{version}-insert"))
    df = spark.createDataFrame([("p", "vehicle_signals-tram88.axle_load-v7310-insert", bytearray(body))], "audit_path string, event_id string, body binary")
    assert validate.envelope_validate_replay(df, SPEC).first().reason is None


def test_validation_plan_parses_once(spark):
    df = spark.createDataFrame([delivery(encoded(valid_envelope()))], DELIVERY_SCHEMA)
    plan = validate.envelope_validate(df, SPEC)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("md5(") <= 3
    assert "Exchange" not in validate.envelope_validate(df, SPEC)._jdf.queryExecution().executedPlan().toString()


def test_rules_refer_to_members_decoded_once(spark):
    parsed, envelope = validate.parsed_envelope(SPEC)
    rules = [parsed, envelope, validate.schema_violations(SPEC), *(broken for _, broken in validate.replay_rules(SPEC))]
    assert not [rule for rule in rules if "schema_of_variant" in str(rule)]
