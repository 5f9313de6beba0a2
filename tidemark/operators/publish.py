"""Publisher side: from change-feed rows to contract envelopes and log messages.

The whole publisher is one filter and one projection, so Catalyst fuses it
into a single whole-stage-codegen stage with the Parquet scan: the change-type
filter is pushed into the scan, only the feed columns are read, and no shuffle
happens.  Rows are deliberately not validated here (a publisher that refused
rows would hide producer defects from the receiver); ``change_row_checks``
is the opt-in pre-flight check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import to_compact_json
from tidemark.functions.once import with_computed
from tidemark.functions.text import first_failure, is_null_or_empty, is_valid_key
from tidemark.spec import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, TableSpec


def publishable_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose change type is exactly one of the published types."""
    return changes.where(F.col(CHANGE_TYPE).isin(*spec.publishable))


def key_text(spec: TableSpec, key: Column | None = None) -> Column:
    """The row key as message-key text (decimal text for numeric keys)."""
    k = F.col(spec.key) if key is None else key
    return k if isinstance(spec.field_type(spec.key), T.StringType) else k.cast("string")


def event_id_expr(spec: TableSpec, key: Column, version: Column, change_type: Column) -> Column:
    """``{table}-{key}-v{version}-{change_type}``; null when any part is null."""
    return F.concat(
        F.lit(f"{spec.table}-"), key, F.lit("-v"), version.cast("string"), F.lit("-"), change_type
    )


def event_ids(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """The checked event ID of every change row, or the reason it has none."""
    key = F.col(spec.key)
    version = F.col(COMMIT_VERSION)
    ctype = F.col(CHANGE_TYPE)
    error = first_failure(
        [
            ("bad_key", ~is_valid_key(key)),
            ("bad_version", version.isNull() | (version < 0)),
            ("unsupported_type", ~F.coalesce(ctype.isin(*spec.publishable), F.lit(False))),
        ]
    )
    return changes.select(
        key.alias(spec.key),
        version.alias(COMMIT_VERSION),
        ctype.alias(CHANGE_TYPE),
        F.when(error.isNull(), event_id_expr(spec, key_text(spec), version, ctype)).alias("event_id"),
        error.alias("error"),
    )


def _payload_field(spec: TableSpec, name: str) -> Column:
    return F.col(name).cast(spec.field_type(name)).alias(name)


def envelope_columns(spec: TableSpec) -> list[Column]:
    """The ten envelope members, in contract order, from change-feed columns."""
    k = key_text(spec)
    return [
        event_id_expr(spec, k, F.col(COMMIT_VERSION), F.col(CHANGE_TYPE)).alias("event_id"),
        F.lit(spec.source).alias("source"),
        F.lit(spec.catalog).alias("catalog"),
        F.lit(spec.schema).alias("schema"),
        F.lit(spec.table).alias("table"),
        k.alias("primary_key"),
        F.col(CHANGE_TYPE).alias("change_type"),
        F.col(COMMIT_VERSION).cast("long").alias("commit_version"),
        F.col(COMMIT_TIMESTAMP).cast("timestamp").alias("commit_timestamp"),
        F.struct(*[_payload_field(spec, n) for n in spec.payload_names]).alias("payload"),
    ]


def envelope_build(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """The structured envelope of each publishable change row."""
    return publishable_changes(changes, spec).select(*envelope_columns(spec))


def message_encode(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """The publisher transform: publishable rows to ``(key, value)`` messages.

    ``value`` is compact JSON in contract order with nulls written; the key is
    the row key.  No row is validated.
    """
    return publishable_changes(changes, spec).select(
        key_text(spec).alias("key"), to_compact_json(F.struct(*envelope_columns(spec))).alias("value")
    )


def message_encode_with(changes: DataFrame, spec: TableSpec, *extra: str) -> DataFrame:
    """``message_encode`` keeping some feed columns beside the message."""
    return publishable_changes(changes, spec).select(
        key_text(spec).alias("key"),
        to_compact_json(F.struct(*envelope_columns(spec))).alias("value"),
        *[F.col(c) for c in extra],
    )


def _non_finite(c: Column) -> Column:
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def canonical_json(envelopes: DataFrame, spec: TableSpec) -> DataFrame:
    """Serialise built envelopes, refusing non-finite payload doubles."""
    doubles = [n for n in spec.payload_names if isinstance(spec.field_type(n), T.DoubleType)]
    bad = F.lit(False)
    for n in doubles:
        bad = bad | F.coalesce(_non_finite(F.col("payload")[n]), F.lit(False))
    envelope = F.struct(*[F.col(n) for n in spec.envelope_names])
    return envelopes.select(
        F.col("event_id"),
        F.when(~bad, to_compact_json(envelope)).alias("json"),
        F.when(bad, F.lit("non_finite")).alias("error"),
    )


def change_row_reason(spec: TableSpec) -> Column:
    """The first pre-envelope rule that a publishable change row breaks, or null."""
    strings = [n for n in spec.payload_names if isinstance(spec.field_type(n), T.StringType)]
    times = [n for n in spec.payload_names if isinstance(spec.field_type(n), T.TimestampType)]
    value = F.col(spec.value_column) if spec.value_column else F.lit(0.0)
    empty = F.lit(False)
    for n in [*strings, CHANGE_TYPE]:
        empty = empty | is_null_or_empty(F.col(n))
    time_missing = F.col(COMMIT_TIMESTAMP).isNull()
    for n in times:
        time_missing = time_missing | F.col(n).isNull()
    key_ok = is_valid_key(F.col(spec.key)) if isinstance(spec.field_type(spec.key), T.StringType) else F.lit(True)
    return first_failure(
        [
            ("empty_string", empty),
            ("value_not_numeric", value.isNull()),
            ("value_not_finite", _non_finite(value)),
            ("key_pattern", ~key_ok),
            ("negative_version", F.col(COMMIT_VERSION).isNull() | (F.col(COMMIT_VERSION) < 0)),
            ("change_type", ~F.col(CHANGE_TYPE).isin(*spec.publishable)),
            ("timestamp_missing", time_missing),
        ]
    )


def change_row_checks(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Publishable rows that break a pre-envelope rule, with the first rule broken."""
    return (
        publishable_changes(changes, spec)
        .select(F.col(spec.key), F.col(COMMIT_VERSION), F.col(CHANGE_TYPE), change_row_reason(spec).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def checked_messages(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Every publishable row, either ``sent`` with its message ``value`` or ``held`` with the ``reason``."""
    rows = with_computed(publishable_changes(changes, spec), {"reason": change_row_reason(spec)})
    ok = F.col("reason").isNull()
    return rows.select(
        F.col(spec.key),
        F.col(COMMIT_VERSION),
        F.col(CHANGE_TYPE),
        F.when(ok, F.lit("sent")).otherwise(F.lit("held")).alias("status"),
        "reason",
        F.when(ok, to_compact_json(F.struct(*envelope_columns(spec)))).alias("value"),
    )


def table_diff_messages(before: DataFrame, after: DataFrame, spec: TableSpec, version: int, ts: Column) -> DataFrame:
    """Diff two states of any keyed table and encode the publishable changes.

    Zone-less time columns are read as UTC, so they are written like every
    other instant.
    """
    from tidemark.functions.times import ntz_as_utc
    from tidemark.operators.changes import change_feed

    def typed(df: DataFrame) -> DataFrame:
        cols = []
        for f in spec.payload.fields:
            c = F.col(f.name)
            if isinstance(f.dataType, T.TimestampType) and isinstance(df.schema[f.name].dataType, T.TimestampNTZType):
                c = ntz_as_utc(c)
            cols.append(c.cast(f.dataType).alias(f.name))
        return df.select(*cols)

    return message_encode(change_feed(typed(before), typed(after), spec, version, ts), spec)
