"""Receiver side: strict decoding and the three validators of a delivered body.

Every body is decoded once (UTF-8 check, single-document variant parse, object
view of the envelope and of its payload); the typed envelope, the receiver
rules, the replay rules and the published-schema keywords are all projections
of that one decoded row and its members.  Nothing here shuffles, so the validators run in the
scan's stage and scale with the number of input files.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import json as J
from tidemark.functions.once import with_computed
from tidemark.functions.text import KEY_CHARS, differs, first_failure, is_blank, is_valid_key, whole_match
from tidemark.functions.times import has_offset_shape, parse_offset_time
from tidemark.spec import ENVELOPE_HEAD, TableSpec

_TEXT, _DOC, _OBJ, _POBJ = "_text", "_doc", "_obj", "_pobj"


def decode_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Add the decoded views of ``body``: text, document, envelope and payload objects.

    The variant parse is strict about repeated members unless the DataFrame's
    session sets ``spark.sql.variant.allowDuplicateKeys``.
    """
    step1 = with_computed(df, {_TEXT: J.utf8_text(F.col(body))})
    step2 = with_computed(step1, {_DOC: J.single_document(F.col(_TEXT))})
    step3 = with_computed(step2, {_OBJ: J.as_object(F.col(_DOC))})
    return with_computed(step3, {_POBJ: J.as_object(J.member(F.col(_OBJ), "payload"))})


class Member(NamedTuple):
    """Views of one contract member, each a column that ``decode_members`` computed."""

    value: Column
    kind: Column
    text: Column  # of a string token, else null
    time: Column  # of a text with an offset, else null; only where the contract has a time


def _views(prefix: str, name: str) -> Member:
    return Member(*[F.col(f"{prefix}{view}_{name}") for view in Member._fields])


def _m(name: str) -> Member:
    return _views("_e_", name)


def _p(name: str) -> Member:
    return _views("_p_", name)


def decode_members(df: DataFrame, spec: TableSpec, body: str = "body") -> DataFrame:
    """``decode_bodies`` and the views of every contract member.

    The validators' rules refer to most members several times, and looking one up,
    naming its kind or reading its time costs more than the rules themselves.
    """
    d = decode_bodies(df, body)
    types = {f.name: f.dataType for f in spec.envelope_schema.fields}
    members = [("_e_", _OBJ, name, types[name]) for name in ENVELOPE_HEAD]
    members += [("_p_", _POBJ, f.name, f.dataType) for f in spec.payload.fields]
    values = {f"{prefix}value_{name}": J.member(F.col(obj), name) for prefix, obj, name, _ in [*members, ("_e_", _OBJ, "payload", None)]}
    d = with_computed(d, values)
    d = with_computed(d, {f"{prefix}kind_{name}": J.kind(_views(prefix, name).value) for prefix, _, name, _ in members})
    texts = {}
    for prefix, _, name, _ in members:
        v = _views(prefix, name)
        texts[f"{prefix}text_{name}"] = F.when(J.is_json_string(v.kind), F.try_variant_get(v.value, "$", "string"))
    d = with_computed(d, texts)
    times = [(prefix, name) for prefix, _, name, dtype in members if isinstance(dtype, T.TimestampType)]
    return with_computed(d, {f"{prefix}time_{name}": parse_offset_time(_views(prefix, name).text) for prefix, name in times})


def _decode_value(v: Member, dtype: T.DataType) -> tuple[Column, Column]:
    """(ok, typed value) of one member under the strict typing rules."""
    k = v.kind
    if isinstance(dtype, T.StringType):
        return J.is_json_string(k) | J.is_json_null(k), v.text
    if isinstance(dtype, T.LongType):
        return J.is_json_integer_token(k), F.try_variant_get(v.value, "$", "bigint")
    if isinstance(dtype, T.DoubleType):
        return J.is_json_number(k), F.try_variant_get(v.value, "$", "double")
    if isinstance(dtype, T.TimestampType):
        return v.time.isNotNull(), v.time
    raise TypeError(f"unsupported contract type {dtype}")


def _names_equal(obj: Column, names: list[str]) -> Column:
    return F.coalesce(J.object_names(obj) == F.array(*[F.lit(n) for n in sorted(names)]), F.lit(False))


def _fields_accepted(obj: Column, names: list[str], optional: tuple[str, ...]) -> Column:
    """Whether an object has all ``names`` and besides these only ``optional`` ones, which hold strings or nulls."""
    if not optional:
        return _names_equal(obj, names)
    required = F.array_except(J.object_names(obj), F.array(*[F.lit(n) for n in optional]))
    ok = F.coalesce(required == F.array(*[F.lit(n) for n in sorted(names)]), F.lit(False))
    for name in optional:
        value = J.member(obj, name)
        ok = ok & (value.isNull() | J.is_json_string(J.kind(value)) | J.is_json_null(J.kind(value)))
    return ok


def parsed_envelope(spec: TableSpec) -> tuple[Column, Column]:
    """(parsed, envelope struct) over a decoded frame; the struct is null unless parsed."""
    top_types = {f.name: f.dataType for f in spec.envelope_schema.fields}
    ok = F.col(_OBJ).isNotNull() & _fields_accepted(F.col(_OBJ), spec.envelope_names, spec.optional_members)
    values = []
    for name in ENVELOPE_HEAD:
        f_ok, f_val = _decode_value(_m(name), top_types[name])
        ok = ok & f_ok
        values.append(f_val.alias(name))
    payload_member = _m("payload").value
    p_ok = F.col(_POBJ).isNotNull() & _fields_accepted(F.col(_POBJ), spec.payload_names, spec.optional_payload_members)
    p_values = []
    for f in spec.payload.fields:
        f_ok, f_val = _decode_value(_p(f.name), f.dataType)
        p_ok = p_ok & f_ok
        p_values.append(f_val.alias(f.name))
    payload_is_null = F.coalesce(F.is_variant_null(payload_member), F.lit(False))
    ok = ok & (payload_is_null | p_ok)
    parsed = F.coalesce(ok, F.lit(False))
    payload = F.when(~payload_is_null, F.struct(*p_values))
    envelope = F.when(parsed, F.struct(*values, payload.alias("payload")))
    return parsed, envelope


def _payload_key_text(spec: TableSpec, payload: Column) -> Column:
    k = payload[spec.key]
    return k if isinstance(spec.field_type(spec.key), T.StringType) else k.cast("string")


def receiver_rules(spec: TableSpec, parsed: Column, e: Column) -> list[tuple[str, Column]]:
    """The receiver's ordered rules over a parsed envelope; the first failure wins."""
    payload = e["payload"]
    pk = e["primary_key"]
    rules: list[tuple[str, Column]] = [
        ("malformed", ~parsed),
        ("event_id_blank", is_blank(e["event_id"])),
        ("source", differs(e["source"], F.lit(spec.source))),
        ("catalog", differs(e["catalog"], F.lit(spec.catalog))),
        ("schema", differs(e["schema"], F.lit(spec.schema))),
        ("table", differs(e["table"], F.lit(spec.table))),
        ("primary_key", is_blank(pk) | ~is_valid_key(pk)),
        ("change_type", ~F.coalesce(e["change_type"].isin(*spec.publishable), F.lit(False))),
        ("commit_version", e["commit_version"] < 0),
        ("payload", payload.isNull()),
    ]
    for f in spec.payload.fields:
        c = payload[f.name]
        if f.name == spec.key and isinstance(f.dataType, T.StringType):
            rules.append((f"payload.{f.name}", is_blank(c) | ~is_valid_key(c)))
        elif isinstance(f.dataType, T.StringType):
            rules.append((f"payload.{f.name}", is_blank(c)))
        elif isinstance(f.dataType, T.DoubleType):
            rules.append((f"payload.{f.name}", F.isnan(c) | (F.abs(c) == F.lit(float("inf")))))
    payload_key = _payload_key_text(spec, payload)
    expected_id = F.concat(
        F.lit(f"{spec.table}-"), payload_key, F.lit("-v"), e["commit_version"].cast("string"), F.lit("-"), e["change_type"]
    )
    types = "|".join(spec.publishable)
    rules += [
        ("key_mismatch", differs(pk, payload_key)),
        ("event_id_mismatch", differs(e["event_id"], expected_id)),
        ("event_id_pattern", ~whole_match(e["event_id"], rf"{spec.table}-[{KEY_CHARS}]+-v[0-9]+-({types})")),
    ]
    return rules


def _nonempty_string(v: Member) -> Column:
    return F.coalesce(v.text.isNotNull() & (v.text != F.lit("")), F.lit(False))


def replay_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    """The replay profile's ordered rules over a decoded body."""
    version = _m("commit_version")
    version_ok = J.is_json_integer_token(version.kind) & F.coalesce(
        F.try_variant_get(version.value, "$", "bigint") >= 0, F.lit(False)
    )
    pk = _m("primary_key").text
    ctype = _m("change_type").text
    expected_id = F.concat(
        F.lit(f"{spec.table}-"), pk, F.lit("-v"), F.try_variant_get(version.value, "$", "bigint").cast("string"), F.lit("-"), ctype
    )
    location = F.concat_ws(".", _m("catalog").text, _m("schema").text, _m("table").text)
    rules: list[tuple[str, Column]] = [
        ("malformed", F.col(_OBJ).isNull()),
        ("exact_fields", ~_names_equal(F.col(_OBJ), spec.envelope_names)),
        (
            "required_string",
            ~(
                _nonempty_string(_m("source"))
                & _nonempty_string(_m("catalog"))
                & _nonempty_string(_m("schema"))
                & _nonempty_string(_m("table"))
                & _nonempty_string(_m("primary_key"))
            ),
        ),
        ("primary_key", ~is_valid_key(pk)),
        ("required_string", ~_nonempty_string(_m("change_type"))),
        ("location", differs(location, F.lit(spec.qualified_name))),
        ("source", differs(_m("source").text, F.lit(spec.source))),
        ("commit_version", ~version_ok),
        ("change_type", ~F.coalesce(ctype.isin(*spec.publishable), F.lit(False))),
        ("event_id", differs(_m("event_id").text, expected_id)),
        ("commit_timestamp", _m("commit_timestamp").time.isNull()),
        ("payload", F.col(_POBJ).isNull()),
        ("payload_fields", ~_names_equal(F.col(_POBJ), spec.payload_names)),
    ]
    strings_ok = F.lit(True)
    times_ok = F.lit(True)
    value_rules = []
    for f in spec.payload.fields:
        v = _p(f.name)
        if f.name == spec.key:
            rules.append((f"payload.{f.name}", ~(_nonempty_string(v) & is_valid_key(v.text))))
        elif isinstance(f.dataType, T.StringType):
            strings_ok = strings_ok & _nonempty_string(v)
        elif isinstance(f.dataType, T.DoubleType):
            d = F.try_variant_get(v.value, "$", "double")
            finite = J.is_json_number(v.kind) & F.coalesce(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), F.lit(False))
            value_rules.append((f"payload.{f.name}", ~finite))
        elif isinstance(f.dataType, T.TimestampType):
            times_ok = times_ok & v.time.isNotNull()
    rules.append(("payload_string", ~strings_ok))
    rules.append(("key_mismatch", differs(_p(spec.key).text, pk)))
    rules += value_rules
    rules.append(("payload_time", ~times_ok))
    return rules


def _pointer(name: Column) -> Column:
    """JSON-pointer escaping of a member name."""
    return F.replace(F.replace(name, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))


def _schema_member(prefix: str, name: str, v: Member, dtype: T.DataType, *, key: bool, const: str | None,
                   enum: tuple[str, ...] | None) -> list[Column]:
    """Keyword violations of one present member (type failures suppress the rest)."""
    path = F.lit(f"{prefix}/{name}")
    k = v.kind
    present = v.value.isNotNull()
    out: list[Column] = []

    def hit(cond: Column, keyword: str) -> None:
        out.append(F.when(present & F.coalesce(cond, F.lit(True)), F.struct(path.alias("path"), F.lit(keyword).alias("keyword"))))

    if const is not None:
        hit(differs(v.text, F.lit(const)), "const")
        return out
    if enum is not None:
        hit(~F.coalesce(v.text.isin(*enum), F.lit(False)), "enum")
        return out
    if isinstance(dtype, T.StringType) or isinstance(dtype, T.TimestampType):
        is_str = J.is_json_string(k)
        hit(~is_str, "type")
        text = v.text
        if isinstance(dtype, T.TimestampType):
            hit(is_str & ~(has_offset_shape(text) & v.time.isNotNull()), "format")
        else:
            hit(is_str & (F.length(text) < 1), "minLength")
            if key:
                hit(is_str & ~is_valid_key(text), "pattern")
        return out
    if isinstance(dtype, T.LongType):
        integral = J.is_integral_number(k, v.value)
        hit(~integral, "type")
        hit(integral & (F.try_variant_get(v.value, "$", "double") < 0), "minimum")
        return out
    if isinstance(dtype, T.DoubleType):
        hit(~J.is_json_number(k), "type")
        return out
    return out


def schema_violations(spec: TableSpec) -> Column:
    """Array of (path, keyword) violations of the published envelope schema."""
    parse_fail = F.array(F.struct(F.lit("").alias("path"), F.lit("parse").alias("keyword")))
    type_fail = F.array(F.struct(F.lit("").alias("path"), F.lit("type").alias("keyword")))
    top = spec.envelope_names
    pay = spec.payload_names

    def missing_extra(obj: Column, expected: list[str], prefix: str) -> Column:
        keys = F.map_keys(obj)
        exp = F.array(*[F.lit(n) for n in expected])
        missing = F.transform(
            F.array_except(exp, keys),
            lambda n: F.struct(F.concat(F.lit(prefix + "/"), _pointer(n)).alias("path"), F.lit("required").alias("keyword")),
        )
        extra = F.transform(
            F.array_except(keys, exp),
            lambda n: F.struct(
                F.concat(F.lit(prefix + "/"), _pointer(n)).alias("path"), F.lit("additionalProperties").alias("keyword")
            ),
        )
        return F.concat(missing, extra)

    consts = {"source": spec.source, "catalog": spec.catalog, "schema": spec.schema, "table": spec.table}
    top_types = {f.name: f.dataType for f in spec.envelope_schema.fields}
    singles: list[Column] = []
    types = "|".join(spec.publishable)
    eid = _m("event_id")
    eid_is_str = J.is_json_string(eid.kind)
    singles.append(F.when(eid.value.isNotNull() & ~eid_is_str, F.struct(F.lit("/event_id").alias("path"), F.lit("type").alias("keyword"))))
    singles.append(
        F.when(
            eid.value.isNotNull() & eid_is_str & ~whole_match(eid.text, rf"{spec.table}-[{KEY_CHARS}]+-v[0-9]+-({types})"),
            F.struct(F.lit("/event_id").alias("path"), F.lit("pattern").alias("keyword")),
        )
    )
    for name in ENVELOPE_HEAD[1:]:
        singles += _schema_member(
            "", name, _m(name), top_types[name], key=(name == "primary_key"), const=consts.get(name),
            enum=spec.publishable if name == "change_type" else None,
        )
    payload_v = _m("payload").value
    payload_obj = F.col(_POBJ)
    singles.append(
        F.when(payload_v.isNotNull() & payload_obj.isNull(), F.struct(F.lit("/payload").alias("path"), F.lit("type").alias("keyword")))
    )
    for f in spec.payload.fields:
        singles += [
            F.when(payload_obj.isNotNull(), c)
            for c in _schema_member("/payload", f.name, _p(f.name), f.dataType, key=(f.name == spec.key), const=None, enum=None)
        ]
    # Cross-field rules, checked only when both sides are present with usable types.
    pk = _m("primary_key").text
    pkey = _p(spec.key).text
    singles.append(
        F.when(pk.isNotNull() & pkey.isNotNull() & (pk != pkey), F.struct(F.lit("/primary_key").alias("path"), F.lit("key_equal").alias("keyword")))
    )
    version = _m("commit_version")
    version_text = F.when(J.is_integral_number(version.kind, version.value), F.try_variant_get(version.value, "$", "decimal(38,0)").cast("string"))
    built = F.concat(F.lit(f"{spec.table}-"), pkey, F.lit("-v"), version_text, F.lit("-"), _m("change_type").text)
    eid_text = eid.text
    singles.append(
        F.when(eid_text.isNotNull() & built.isNotNull() & (eid_text != built), F.struct(F.lit("/event_id").alias("path"), F.lit("id_equal").alias("keyword")))
    )
    body_rows = F.concat(
        missing_extra(F.col(_OBJ), top, ""),
        F.when(payload_obj.isNotNull(), missing_extra(payload_obj, pay, "/payload")).otherwise(F.array().cast("array<struct<path:string,keyword:string>>")),
        F.array_compact(F.array(*singles)),
    )
    return (
        F.when(F.col(_DOC).isNull(), parse_fail)
        .when(F.col(_OBJ).isNull(), type_fail)
        .otherwise(body_rows)
    )


# ---------------------------------------------------------------------------
# Operators


def envelope_parse(deliveries: DataFrame, spec: TableSpec) -> DataFrame:
    """Strictly decode each delivered body into the typed envelope."""
    parsed, env = parsed_envelope(spec)
    d = decode_members(deliveries, spec).select("partition", "sequence_number", parsed.alias("parsed"), env.alias("_e"))
    return d.select("partition", "sequence_number", "parsed", *[F.col("_e")[n].alias(n) for n in spec.envelope_names])


def with_receiver_verdict(deliveries: DataFrame, spec: TableSpec, keep_envelope: bool = True) -> DataFrame:
    """Deliveries plus ``_e`` (typed envelope or null) and ``reason`` (first failed receiver rule)."""
    parsed, env = parsed_envelope(spec)
    d = decode_members(deliveries, spec)
    cols = [c for c in deliveries.columns]
    d = with_computed(d, {"_parsed": parsed, "_e": env}, keep=cols)
    reason = first_failure(receiver_rules(spec, F.col("_parsed"), F.col("_e")))
    out = with_computed(d, {"reason": reason}, keep=[*cols, "_e"])
    return out if keep_envelope else out.drop("_e")


def envelope_validate(deliveries: DataFrame, spec: TableSpec) -> DataFrame:
    """The receiver's verdict for each delivered envelope."""
    v = with_receiver_verdict(deliveries, spec)
    return v.select(
        "partition",
        "sequence_number",
        F.col("_e")["event_id"].alias("event_id"),
        "reason",
        F.col("reason").isNull().alias("valid"),
    )


def envelope_validate_replay(records: DataFrame, spec: TableSpec) -> DataFrame:
    """The replay profile's verdict for each stored audit record."""
    d = decode_members(records, spec)
    d = with_computed(d, {"reason": first_failure(replay_rules(spec))}, keep=["audit_path", "event_id"])
    return d.withColumn("valid", F.col("reason").isNull())


def field_drift(deliveries: DataFrame, spec: TableSpec) -> DataFrame:
    """Missing and extra member names per delivered envelope, at both levels.

    Pass deliveries read in a session that allows repeated members (see
    ``tidemark.session.tolerant_session``) so that a repeated member counts
    once instead of making the body unreadable.
    """
    d = decode_bodies(deliveries).where(F.col(_OBJ).isNotNull())
    top = F.array(*[F.lit(n) for n in spec.envelope_names])
    pay = F.array(*[F.lit(n) for n in spec.payload_names])
    keys = F.map_keys(F.col(_OBJ))
    pkeys = F.map_keys(F.col(_POBJ))
    empty = F.array().cast("array<string>")
    return d.select(
        "partition",
        "sequence_number",
        F.array_sort(F.array_except(top, keys)).alias("missing"),
        F.array_sort(F.array_except(keys, top)).alias("extra"),
        F.when(F.col(_POBJ).isNotNull(), F.array_sort(F.array_except(pay, pkeys))).otherwise(empty).alias("payload_missing"),
        F.when(F.col(_POBJ).isNotNull(), F.array_sort(F.array_except(pkeys, pay))).otherwise(empty).alias("payload_extra"),
    )


def schema_conformance(deliveries: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per violation of the published envelope schema."""
    d = decode_members(deliveries, spec)
    return d.select("partition", "sequence_number", F.explode(schema_violations(spec)).alias("v")).select(
        "partition", "sequence_number", F.col("v.path").alias("path"), F.col("v.keyword").alias("keyword")
    )


def validator_disagreements(deliveries: DataFrame, spec: TableSpec) -> DataFrame:
    """Bodies on which the receiver, replay and schema validators disagree.

    All three verdicts come from one decoding of each body, in one projection.
    """
    parsed, env = parsed_envelope(spec)
    d = decode_members(deliveries, spec)
    d = with_computed(
        d,
        {
            "_parsed": parsed,
            "_e": env,
            "replay_reason": first_failure(replay_rules(spec)),
            "schema_valid": F.size(schema_violations(spec)) == 0,
        },
        keep=["partition", "sequence_number"],
    )
    d = with_computed(
        d,
        {"receiver_reason": first_failure(receiver_rules(spec, F.col("_parsed"), F.col("_e")))},
        keep=["partition", "sequence_number", "replay_reason", "schema_valid"],
    )
    out = d.select(
        "partition",
        "sequence_number",
        F.col("receiver_reason").isNull().alias("receiver_valid"),
        F.col("replay_reason").isNull().alias("replay_valid"),
        "schema_valid",
        "receiver_reason",
        "replay_reason",
    )
    return out.where(
        (F.col("receiver_valid") != F.col("replay_valid")) | (F.col("receiver_valid") != F.col("schema_valid"))
    )
