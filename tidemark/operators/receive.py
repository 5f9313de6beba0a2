"""Receiver processing of consumed deliveries, set-based.

A delivery is resolved to a log position, validated, given its audit path and
classified as the path's first delivery (``created``) or a ``duplicate``.

Classification avoids a window over each audit path: one group of copies (a
replay storm, a hot key) may hold a large share of all rows, and a window
would sort that whole group in one task.  Instead the earliest delivery of
each path is found with a partial (map-side) ``min`` aggregation over the
deliveries unioned with the stored paths, and joined back on the path; AQE can
split a skewed join partition, and rows that carry no path get a unique,
never-matching join key so they do not pile onto one task either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.once import with_computed
from tidemark.functions.text import is_blank
from tidemark.functions.times import millis_between, utc_day
from tidemark.operators.validate import with_receiver_verdict
from tidemark.spec import TableSpec

OFFSET_REGEX = r"\A[+-]?[0-9]+\z"


def ensure_row_identity(df: DataFrame) -> DataFrame:
    """Make sure every row carries ``_row_file``/``_row_index``.

    File reads get them from the file metadata (see ``read_deliveries``);
    other frames fall back to a generated id, stable for a fixed plan.
    """
    if "_row_index" in df.columns and "_row_file" in df.columns:
        return df
    return df.withColumn("_row_file", F.lit("")).withColumn("_row_index", F.monotonically_increasing_id())


def context_partition(obj: Column, names: Column) -> Column:
    """The first ``partitionid`` member (any letter case, in text order) of a JSON
    context whose value is a non-blank string or an integer, as text.

    ``obj`` is the strictly decoded context object and ``names`` its member
    names in text order; both should be computed in an earlier projection so
    that the lambda below refers to them instead of re-parsing the context.
    """

    def usable(n: Column) -> Column:
        v = F.try_element_at(obj, n)
        k = J.kind(v)
        s = F.try_variant_get(v, "$", "string")
        return (F.lower(n) == F.lit("partitionid")) & (
            (J.is_json_string(k) & ~is_blank(s)) | J.is_json_integer_token(k)
        )

    first = F.try_element_at(F.filter(names, usable), F.lit(1))
    v = F.try_element_at(obj, first)
    return F.when(
        obj.isNotNull() & first.isNotNull(),
        F.when(J.is_json_string(J.kind(v)), F.try_variant_get(v, "$", "string")).otherwise(
            F.try_variant_get(v, "$", "bigint").cast("string")
        ),
    )


def parsed_offset(offset: Column) -> Column:
    return F.when(F.coalesce(offset.rlike(OFFSET_REGEX), F.lit(False)), offset.try_cast("long"))


def with_positions(deliveries: DataFrame) -> DataFrame:
    """Add ``_partition``, ``_offset`` and ``_position_error`` to deliveries."""
    blank = is_blank(F.col("partition"))
    ctx = F.col("partition_context")
    d = with_computed(
        deliveries,
        {"_ctx_obj": F.when(blank, J.as_object(J.single_document(ctx))), "_ctx_names": F.when(blank, F.json_object_keys(ctx))},
    )
    part = F.when(~blank, F.col("partition")).otherwise(context_partition(F.col("_ctx_obj"), F.col("_ctx_names")))
    d = with_computed(d, {"_partition": part, "_offset": parsed_offset(F.col("offset"))}).drop("_ctx_obj", "_ctx_names")
    error = (
        F.when(F.col("_partition").isNull(), F.lit("missing_partition"))
        .when(F.col("_offset").isNull(), F.lit("bad_offset"))
    )
    return d.withColumn("_position_error", error)


def delivery_positions(deliveries: DataFrame) -> DataFrame:
    """The normalised log position of every delivery."""
    d = with_positions(deliveries)
    return d.select(
        F.col("_partition").alias("partition"),
        F.col("_offset").alias("offset"),
        "sequence_number",
        "enqueued_time",
        "partition_key",
        F.col("_position_error").alias("error"),
    )


def latency_ms(received: Column, enqueued: Column) -> Column:
    raw = millis_between(received, enqueued)
    return F.when(raw < 0, F.lit(0.0)).otherwise(raw)


def receiver_latency(deliveries: DataFrame) -> DataFrame:
    """Processing time minus enqueue time per delivery, clamped at zero."""
    raw = millis_between(F.col("received_at"), F.col("enqueued_time"))
    return deliveries.select(
        parsed_offset(F.col("offset")).alias("offset"),
        "sequence_number",
        F.when(raw < 0, F.lit(0.0)).otherwise(raw).alias("receiver_latency_ms"),
        F.coalesce(raw < 0, F.lit(False)).alias("clamped"),
    )


def audit_path_expr(catalog: Column, schema: Column, table: Column, commit_date: Column, event_id: Column) -> Column:
    """``events/{catalog}/{schema}/{table}/{yyyy/MM/dd}/{event_id}.json``."""
    return F.concat(
        F.lit("events/"), catalog, F.lit("/"), schema, F.lit("/"), table, F.lit("/"),
        F.date_format(commit_date, "yyyy/MM/dd"), F.lit("/"), event_id, F.lit(".json"),
    )


def classify_receipt(deliveries: DataFrame, spec: TableSpec) -> DataFrame:
    """Positions, verdict and audit path of every delivery (no classification yet).

    Adds ``_partition``, ``_offset``, ``_position_error``, ``_e`` (typed envelope),
    ``_invalid`` (first failed receiver rule), ``reason``, ``outcome``
    (position_error, rejected or valid), and for envelopes that pass validation
    ``event_id``, ``commit_date`` and ``audit_path``.
    """
    d = with_positions(ensure_row_identity(deliveries))
    d = with_receiver_verdict(d, spec).withColumnRenamed("reason", "_invalid")
    e = F.col("_e")
    commit_date = utc_day(e["commit_timestamp"])
    passes = F.col("_invalid").isNull()
    outcome = (
        F.when(F.col("_position_error").isNotNull(), F.lit("position_error"))
        .when(~passes, F.lit("rejected"))
        .otherwise(F.lit("valid"))
    )
    return with_computed(
        d,
        {
            "outcome": outcome,
            "reason": F.coalesce(F.col("_position_error"), F.col("_invalid")),
            "event_id": F.when(passes, e["event_id"]),
            "commit_date": F.when(passes, commit_date),
            "audit_path": F.when(
                passes, audit_path_expr(e["catalog"], e["schema"], e["table"], commit_date, e["event_id"])
            ),
        },
    )


def _order_key() -> Column:
    """Delivery order within a path: enqueue time, partition, offset, then physical row."""
    return F.struct(
        F.col("enqueued_time").alias("t"),
        F.col("_partition").alias("p"),
        F.col("_offset").alias("o"),
        F.col("_row_file").alias("f"),
        F.col("_row_index").alias("i"),
    )


def classify_duplicates(received: DataFrame, stored_paths: DataFrame) -> DataFrame:
    """Set ``outcome`` of valid rows to created or duplicate.

    ``received`` comes from ``classify_receipt``; ``stored_paths`` has an
    ``audit_path`` column with the paths already in the store.
    """
    valid = received.where(F.col("outcome") == "valid")
    candidates = valid.select("audit_path", _order_key().alias("_first"), F.lit(False).alias("_stored"))
    stored = stored_paths.select(
        "audit_path", F.lit(None).cast(candidates.schema["_first"].dataType).alias("_first"), F.lit(True).alias("_stored")
    )
    per_path = (
        candidates.unionByName(stored)
        .groupBy("audit_path")
        .agg(F.min("_first").alias("_first"), F.max("_stored").alias("_stored"))
        .where(F.col("_first").isNotNull())
    )
    # Rows without a path get a unique key that matches nothing.
    join_key = F.coalesce(
        F.col("audit_path"), F.concat(F.lit("\u0000"), F.col("_row_file"), F.lit("#"), F.col("_row_index").cast("string"))
    )
    joined = received.withColumn("_jk", join_key).join(
        per_path.withColumnRenamed("audit_path", "_jk"), on="_jk", how="left"
    )
    is_first = (_order_key() == F.col("_first")) & ~F.col("_stored")
    outcome = F.when(F.col("outcome") != "valid", F.col("outcome")).when(is_first, F.lit("created")).otherwise(
        F.lit("duplicate")
    )
    return joined.withColumn("outcome", outcome).drop("_jk", "_first", "_stored")


def receive_batch(deliveries: DataFrame, stored_paths: DataFrame, spec: TableSpec) -> DataFrame:
    """Wide per-delivery outcome rows: contract columns plus the envelope and body."""
    received = classify_duplicates(classify_receipt(deliveries, spec), stored_paths)
    accepted = F.col("outcome").isin("created", "duplicate")
    return received.withColumn(
        "receiver_latency_ms", F.when(accepted, latency_ms(F.col("received_at"), F.col("enqueued_time")))
    )


def outcome_columns(received: DataFrame) -> DataFrame:
    """Contract view of ``receive_batch`` rows."""
    accepted = F.col("outcome").isin("created", "duplicate")
    return received.select(
        F.col("_partition").alias("partition"),
        F.col("_offset").alias("offset"),
        "sequence_number",
        "outcome",
        "reason",
        F.when(accepted, F.col("event_id")).alias("event_id"),
        F.when(accepted, F.col("audit_path")).alias("audit_path"),
        "receiver_latency_ms",
    )


def duplicate_flags(received: DataFrame) -> DataFrame:
    """Valid deliveries with their duplicate flag."""
    return received.where(F.col("outcome").isin("created", "duplicate")).select(
        F.col("_partition").alias("partition"),
        F.col("_offset").alias("offset"),
        "sequence_number",
        "audit_path",
        (F.col("outcome") == "duplicate").alias("duplicate"),
    )


def audit_paths(received: DataFrame) -> DataFrame:
    """Audit path of every delivery whose envelope passes validation."""
    return received.where(F.col("_invalid").isNull()).select(
        "partition", "sequence_number", "event_id", "commit_date", "audit_path"
    )


def new_audit_records(received: DataFrame, capture_id: str) -> DataFrame:
    """Records to store: the raw body of the first delivery of each new path."""
    return received.where(F.col("outcome") == "created").select(
        "audit_path",
        "event_id",
        "commit_date",
        "body",
        F.lit(capture_id).alias("capture_id"),
        F.current_timestamp().alias("stored_at"),
    )


def telemetry_rows(received: DataFrame) -> DataFrame:
    """One structured telemetry row per outcome (position errors give none)."""
    e = F.col("_e")
    processed = F.col("outcome").isin("created", "duplicate")
    name = F.when(processed, F.lit("DeltaChangeProcessed")).otherwise(F.lit("DeltaChangeValidationFailed"))

    def env(field: str) -> Column:
        return F.when(processed, e[field]).alias(field)

    return received.where(F.col("outcome") != "position_error").select(
        name.alias("name"),
        F.col("_partition").alias("partition"),
        F.col("_offset").alias("offset"),
        "sequence_number",
        F.when(processed, F.col("event_id")).alias("event_id"),
        env("catalog"),
        env("schema"),
        env("table"),
        env("primary_key"),
        env("change_type"),
        env("commit_version"),
        env("commit_timestamp"),
        F.when(processed, F.col("enqueued_time")).alias("enqueued_time"),
        "receiver_latency_ms",
        F.when(processed, F.col("outcome") == "duplicate").alias("duplicate"),
        F.when(~processed, F.col("reason")).alias("failure_type"),
    )


def persistence_failed_rows(failed: DataFrame) -> DataFrame:
    """Telemetry for deliveries whose audit write failed (never on cancellation)."""
    e = F.col("_e")
    return failed.select(
        F.lit("DeltaChangePersistenceFailed").alias("name"),
        F.col("_partition").alias("partition"),
        F.col("_offset").alias("offset"),
        "sequence_number",
        "event_id",
        e["catalog"].alias("catalog"),
        e["schema"].alias("schema"),
        e["table"].alias("table"),
        F.lit(None).cast("string").alias("primary_key"),
        F.lit(None).cast("string").alias("change_type"),
        F.lit(None).cast("long").alias("commit_version"),
        F.lit(None).cast("timestamp").alias("commit_timestamp"),
        F.lit(None).cast("timestamp").alias("enqueued_time"),
        F.lit(None).cast("double").alias("receiver_latency_ms"),
        F.lit(None).cast("boolean").alias("duplicate"),
        F.col("failure_type"),
    )


def quarantine_rows(received: DataFrame) -> DataFrame:
    """Every delivery the receiver could not accept, with raw body and reason."""
    return received.where(F.col("outcome").isin("rejected", "position_error")).select(
        "partition",
        F.col("_offset").alias("offset"),
        "sequence_number",
        "enqueued_time",
        "key",
        "body",
        "reason",
    )
