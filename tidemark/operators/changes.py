"""The keyed table as a change feed: snapshots, diffs, guarded writes, receipts
and key checks.

Parquet tables cannot be updated in place, so a write never mutates the table:
guarded writes return the change rows to append, and the current state is
derived from the feed.  Per-key decisions use partial aggregations (``max`` of
an ordering struct, ``count``) rather than windows, so a hot key that holds a
large share of the feed is combined map-side instead of being sorted in a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import first_failure, is_null_or_empty, is_valid_key
from tidemark.functions.times import contract_time_text, parse_offset_time
from tidemark.operators.publish import event_id_expr, key_text
from tidemark.spec import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    UPDATE_POSTIMAGE,
    UPDATE_PREIMAGE,
    TableSpec,
)


def tie_breakers(spec: TableSpec) -> list[str]:
    preferred = [c for c in ("updated_at", spec.value_column) if c and c in spec.payload_names]
    return preferred + [c for c in spec.non_key_columns if c not in preferred]


def table_snapshot(changes: DataFrame, spec: TableSpec, as_of: int | None = None) -> DataFrame:
    """Current rows derived from the feed: newest image per key, deleted keys dropped.

    At the newest version of a key a delete wins, then the greatest
    ``updated_at``, then the greatest value.
    """
    rows = changes.where(F.col(CHANGE_TYPE).isin(INSERT, UPDATE_POSTIMAGE, DELETE) & F.col(spec.key).isNotNull())
    if as_of is not None:
        rows = rows.where(F.col(COMMIT_VERSION) <= F.lit(as_of))
    order = F.struct(
        F.col(COMMIT_VERSION).alias("_v"),
        (F.col(CHANGE_TYPE) == DELETE).alias("_deleted"),
        *[F.col(c) for c in tie_breakers(spec)],
    )
    newest = rows.groupBy(spec.key).agg(F.max(order).alias("_n"))
    return newest.where(~F.col("_n._deleted")).select(
        *[(F.col(spec.key) if c == spec.key else F.col("_n")[c]).alias(c) for c in spec.payload_names],
        F.col("_n._v").alias("version"),
    )


def change_feed(before: DataFrame, after: DataFrame, spec: TableSpec, version: int, ts: Column) -> DataFrame:
    """Change rows between two states of the table.

    Keys that are null or appear more than once in either state are skipped.
    Both states are combined in one shuffle on the key.
    """
    cols = spec.payload_names
    row = F.struct(*[F.col(c) for c in cols])
    both = before.select(F.col(spec.key).alias("_k"), F.lit(0).alias("_side"), row.alias("_r")).unionByName(
        after.select(F.col(spec.key).alias("_k"), F.lit(1).alias("_side"), row.alias("_r"))
    )
    per_key = (
        both.where(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(
            F.count_if(F.col("_side") == 0).alias("_nb"),
            F.count_if(F.col("_side") == 1).alias("_na"),
            F.max(F.when(F.col("_side") == 0, F.col("_r"))).alias("_b"),
            F.max(F.when(F.col("_side") == 1, F.col("_r"))).alias("_a"),
        )
        .where((F.col("_nb") <= 1) & (F.col("_na") <= 1))
    )
    changed = F.lit(False)
    for c in spec.non_key_columns:
        changed = changed | ~F.col("_b")[c].eqNullSafe(F.col("_a")[c])
    typed = T.StructType(
        [T.StructField("_t", T.StringType()), T.StructField("_r", per_key.schema["_b"].dataType)]
    )
    images = F.array(
        F.when(F.col("_nb") == 0, F.struct(F.lit(INSERT).alias("_t"), F.col("_a").alias("_r"))),
        F.when(F.col("_na") == 0, F.struct(F.lit(DELETE).alias("_t"), F.col("_b").alias("_r"))),
        F.when((F.col("_nb") == 1) & (F.col("_na") == 1) & changed, F.struct(F.lit(UPDATE_PREIMAGE).alias("_t"), F.col("_b").alias("_r"))),
        F.when((F.col("_nb") == 1) & (F.col("_na") == 1) & changed, F.struct(F.lit(UPDATE_POSTIMAGE).alias("_t"), F.col("_a").alias("_r"))),
    ).cast(T.ArrayType(typed))
    out = per_key.select(F.explode(F.array_compact(images)).alias("_c"))
    return out.select(
        *[F.col("_c._r")[c].alias(c) for c in cols],
        F.col("_c._t").alias(CHANGE_TYPE),
        F.lit(version).cast("long").alias(COMMIT_VERSION),
        ts.cast("timestamp").alias(COMMIT_TIMESTAMP),
    )


def key_lookup(table: DataFrame, keys: DataFrame, spec: TableSpec) -> DataFrame:
    """Match count and current value of each requested key, zero matches included."""
    value = spec.value_column
    wanted = keys.select(spec.key).where(F.col(spec.key).isNotNull()).distinct()
    per_key = table.groupBy(spec.key).agg(F.count(F.lit(1)).alias("match_count"), F.first(value).alias("_v"))
    return wanted.join(per_key, spec.key, "left").select(
        spec.key,
        F.coalesce(F.col("match_count"), F.lit(0)).cast("long").alias("match_count"),
        F.when(F.col("match_count") == 1, F.col("_v")).alias("current_value"),
    )


def _repeat_counts(requests: DataFrame, spec: TableSpec, *group: str) -> DataFrame:
    return requests.where(F.col(spec.key).isNotNull()).groupBy(*group, spec.key).agg(F.count(F.lit(1)).alias("_named"))


def guarded_insert(table: DataFrame, requests: DataFrame, spec: TableSpec, version: int, ts: Column) -> DataFrame:
    """Insert requested rows whose key is valid and absent, as one commit.

    ``requests`` are insert requests (``request_id`` plus the payload's
    non-time columns).  Returns one row per request: status, reason and, for
    accepted requests, the change row to append.
    """
    fields = [c for c in spec.non_key_columns if not isinstance(spec.field_type(c), T.TimestampType)]
    named = _repeat_counts(requests, spec)
    existing = table.select(spec.key).where(F.col(spec.key).isNotNull()).distinct().withColumn("_exists", F.lit(True))
    r = requests.join(named, spec.key, "left").join(existing, spec.key, "left")
    null_field = F.lit(False)
    for c in fields:
        null_field = null_field | F.col(c).isNull()
    reason = first_failure(
        [
            ("bad_key", ~is_valid_key(F.col(spec.key))),
            ("null_field", null_field),
            ("repeated_key", F.col("_named") > 1),
            ("exists", F.coalesce(F.col("_exists"), F.lit(False))),
        ]
    )
    r = r.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    times = {c: ts for c in spec.payload_names if isinstance(spec.field_type(c), T.TimestampType)}
    change = [
        F.when(ok, times[c] if c in times else F.col(c)).cast(spec.field_type(c)).alias(c) for c in spec.payload_names
    ]
    return r.select(
        "request_id",
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        *change,
        F.when(ok, F.lit(INSERT)).alias(CHANGE_TYPE),
        F.when(ok, F.lit(version)).cast("long").alias(COMMIT_VERSION),
        F.when(ok, ts).cast("timestamp").alias(COMMIT_TIMESTAMP),
    )


def guarded_update(table: DataFrame, requests: DataFrame, spec: TableSpec, version: int, ts: Column) -> DataFrame:
    """Change the value of keys that match exactly one row, as one commit.

    Accepted requests give a pre-image (the current row) and a post-image
    (new value, ``updated_at`` = write time); rejected requests one row with
    the change columns null.
    """
    value = spec.value_column
    named = _repeat_counts(requests, spec)
    current_row = F.struct(*[F.col(c) for c in spec.payload_names])
    per_key = table.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("_matches"), F.first(current_row).alias("_cur")
    )
    r = requests.select("request_id", spec.key, F.col(value).alias("_new")).join(named, spec.key, "left").join(
        per_key, spec.key, "left"
    )
    reason = first_failure(
        [
            ("bad_key", ~is_valid_key(F.col(spec.key))),
            ("null_field", F.col("_new").isNull()),
            ("repeated_key", F.col("_named") > 1),
            ("not_one_match", F.coalesce(F.col("_matches"), F.lit(0)) != 1),
            ("unchanged", F.col("_new").eqNullSafe(F.col("_cur")[value])),
        ]
    )
    r = r.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    pre = F.struct(*[F.col("_cur")[c].alias(c) for c in spec.payload_names], F.lit(UPDATE_PREIMAGE).alias("_t"))
    post = F.struct(
        *[
            (F.col("_new") if c == value else ts.cast("timestamp") if c == "updated_at" else F.col("_cur")[c]).cast(
                spec.field_type(c)
            ).alias(c)
            for c in spec.payload_names
        ],
        F.lit(UPDATE_POSTIMAGE).alias("_t"),
    )
    empty = F.struct(*[F.lit(None).cast(spec.field_type(c)).alias(c) for c in spec.payload_names], F.lit(None).cast("string").alias("_t"))
    rows = F.when(ok, F.array(pre, post)).otherwise(F.array(empty))
    out = r.select("request_id", "reason", F.explode(rows).alias("_c"))
    return out.select(
        "request_id",
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        *[F.col("_c")[c].alias(c) for c in spec.payload_names],
        F.col("_c._t").alias(CHANGE_TYPE),
        F.when(ok, F.lit(version)).cast("long").alias(COMMIT_VERSION),
        F.when(ok, ts).cast("timestamp").alias(COMMIT_TIMESTAMP),
    )


def write_receipts(changes: DataFrame, spec: TableSpec, latest_only: bool = False) -> DataFrame:
    """One receipt per committed insert or update with a valid event ID."""
    rows = changes.where(
        F.col(CHANGE_TYPE).isin(*spec.publishable)
        & is_valid_key(F.col(spec.key))
        & F.col(COMMIT_VERSION).isNotNull()
        & (F.col(COMMIT_VERSION) >= 0)
    )
    if latest_only:
        newest = rows.agg(F.max(COMMIT_VERSION).alias("_max"))
        rows = rows.join(newest, F.col(COMMIT_VERSION) == F.col("_max"), "left_semi")
    per_change = rows.groupBy(spec.key, COMMIT_VERSION, CHANGE_TYPE).agg(F.min(COMMIT_TIMESTAMP).alias("_ts"))
    return per_change.select(
        F.col(spec.key),
        F.col(COMMIT_VERSION).alias("commit_version"),
        contract_time_text(F.col("_ts")).alias("commit_timestamp"),
        F.col(CHANGE_TYPE).alias("change_type"),
        event_id_expr(spec, key_text(spec), F.col(COMMIT_VERSION), F.col(CHANGE_TYPE)).alias("expected_event_id"),
    )


def key_integrity(rows: DataFrame, spec: TableSpec, *group: str) -> DataFrame:
    """Row count, null-or-empty keys and exact distinct keys, with a verdict."""
    key = F.col(spec.key)
    out = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(is_null_or_empty(key)).alias("invalid_key_count"),
        F.count_distinct(key).alias("distinct_key_count"),
    )
    status = (
        F.when(F.col("invalid_key_count") > 0, F.lit("invalid_keys"))
        .when(F.col("row_count") != F.col("distinct_key_count"), F.lit("duplicate_keys"))
        .otherwise(F.lit("ok"))
    )
    return out.select(*group, "row_count", "invalid_key_count", "distinct_key_count", status.alias("status"))


def duplicate_keys(rows: DataFrame, spec: TableSpec, *group: str) -> DataFrame:
    """Keys that are null, empty or repeated, with their row counts."""
    counts = rows.groupBy(*group, spec.key).agg(F.count(F.lit(1)).alias("occurrences"))
    key = F.col(spec.key)
    problem = F.when(key.isNull(), F.lit("null")).when(key == "", F.lit("empty")).when(
        F.col("occurrences") > 1, F.lit("repeated")
    )
    return counts.select(*group, spec.key, problem.alias("problem"), "occurrences").where(F.col("problem").isNotNull())


def row_constraints(rows: DataFrame, spec: TableSpec, *keep: str) -> DataFrame:
    """Rows breaking the NOT NULL or key-pattern constraints, with every violation."""
    rules = [(f"null_{c}", F.col(c).isNull()) for c in spec.payload_names]
    rules.append(("key_pattern", F.col(spec.key).isNotNull() & ~is_valid_key(F.col(spec.key))))
    labels = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(label)) for label, cond in rules])))
    return rows.select(*keep, spec.key, labels.alias("violations")).where(F.size("violations") > 0)


def versions_between(changes: DataFrame, low: int, high: int) -> DataFrame:
    """Feed rows whose commit version lies in ``[low, high]``."""
    return changes.where(F.col(COMMIT_VERSION).between(F.lit(low), F.lit(high)))


def contract_timestamps(df: DataFrame, column: str) -> DataFrame:
    """Add ``normalized`` (contract spelling) and ``error`` for a time-text column."""
    text = F.col(column)
    instant = parse_offset_time(text)
    naive = F.coalesce(text.rlike(r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?\z"), F.lit(False))
    error = F.when(instant.isNotNull(), F.lit(None)).when(naive & F.try_to_timestamp(text).isNotNull(), F.lit("no_offset")).otherwise(
        F.lit("not_a_time")
    )
    return df.withColumn("normalized", contract_time_text(instant)).withColumn("error", error.cast("string"))


def apply_write_requests(
    table: DataFrame, requests: DataFrame, spec: TableSpec, base_version: int, version_step: int = 100
) -> DataFrame:
    """Apply batches of insert and update requests in ``batch_id`` order, each
    batch one commit against the state the earlier batches left.

    A key's state depends only on that key's own requests, so the batches are
    not replayed one by one: per key, the requests are ordered by batch and
    the value current before each request is the value of the last earlier
    request that set it (an accepted insert, or an update of a live row: an
    update rejected as unchanged sets the value it already had).  Returns one
    row per request with its receipt or reason, plus ``_changes``: the change
    rows an accepted request appends (an insert, or a pre- and post-image).
    Commit versions are ``base_version + version_step * (batch_id + 1)``.
    """
    from pyspark.sql import Window

    key, value = spec.key, spec.value_column
    op = F.lower(F.col("op"))
    named = requests.where(F.col(key).isNotNull()).groupBy("batch_id", key).agg(F.count(F.lit(1)).alias("_named"))
    current_row = F.struct(*[F.col(c) for c in spec.payload_names])
    initial = table.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_n0"), F.first(current_row).alias("_init")
    )
    write_time = requests.groupBy("batch_id").agg(F.max("requested_at").alias("_wt"))
    r = (
        requests.join(named, ["batch_id", key], "left")
        .join(initial, key, "left")
        .join(write_time, "batch_id", "left")
        .withColumn("_n0", F.coalesce(F.col("_n0"), F.lit(0)))
    )
    null_field = F.col("vehicle_id").isNull() | F.col("signal_type").isNull() | F.col(value).isNull()
    early = first_failure(
        [
            ("bad_op", ~F.coalesce(op.isin(INSERT, "update"), F.lit(False))),
            ("bad_key", ~is_valid_key(F.col(key))),
            ("null_field", null_field),
            ("repeated_key", F.col("_named") > 1),
        ]
    )
    r = r.withColumn("_early", early).withColumn("_op", op)
    eligible = F.col("_early").isNull()
    group = F.coalesce(F.col(key), F.concat(F.lit("/"), F.col("request_id")))  # requests without a key don't meet in one task
    per_key = Window.partitionBy(group)
    first_insert = F.min(F.when(eligible & (F.col("_op") == INSERT), F.col("batch_id"))).over(per_key)
    r = r.withColumn("_first_insert", first_insert)
    accepted_insert = eligible & (F.col("_op") == INSERT) & (F.col("_n0") == 0) & (F.col("batch_id") == F.col("_first_insert"))
    live_update = eligible & (F.col("_op") == "update") & (
        (F.col("_n0") == 1) | ((F.col("_n0") == 0) & F.col("_first_insert").isNotNull() & (F.col("batch_id") > F.col("_first_insert")))
    )
    setting = accepted_insert | live_update
    earlier = Window.partitionBy(group).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_sets", setting)
    r = r.withColumn("_prev_set", F.last(F.when(F.col("_sets"), F.struct(F.col(value).alias("v"))), ignorenulls=True).over(earlier))
    r = r.withColumn(
        "_origin",
        F.when(F.col("_n0") == 1, F.col("_init")).otherwise(
            F.first(
                F.when(
                    accepted_insert,
                    F.struct(*[(F.col("_wt") if c in ("event_timestamp", "updated_at") else F.col(c)).cast(spec.field_type(c)).alias(c) for c in spec.payload_names]),
                ),
                ignorenulls=True,
            ).over(Window.partitionBy(group).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        ),
    )
    prev_value = F.coalesce(F.col("_prev_set.v"), F.col("_origin")[value])
    written = F.when(accepted_insert | (live_update & ~F.col(value).eqNullSafe(prev_value)), F.col("_wt"))
    r = r.withColumn("_prev_time", F.last(written, ignorenulls=True).over(earlier))
    prev_time = F.coalesce(F.col("_prev_time"), F.col("_origin.updated_at"))
    late = (
        F.when(F.col("_op") == INSERT, F.when(~accepted_insert, F.lit("exists")))
        .when(~live_update, F.lit("not_one_match"))
        .when(F.col(value).eqNullSafe(prev_value), F.lit("unchanged"))
    )
    reason = F.coalesce(F.col("_early"), late)
    r = r.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    version = (F.lit(base_version) + F.lit(version_step) * (F.col("batch_id") + 1)).cast("long")
    change_type = F.when(F.col("_op") == INSERT, F.lit(INSERT)).otherwise(F.lit(UPDATE_POSTIMAGE))
    origin = F.col("_origin")
    pre = F.struct(
        *[(prev_value if c == value else prev_time if c == "updated_at" else origin[c]).cast(spec.field_type(c)).alias(c) for c in spec.payload_names],
        F.lit(UPDATE_PREIMAGE).alias(CHANGE_TYPE),
    )
    post = F.struct(
        *[(F.col(value) if c == value else F.col("_wt") if c == "updated_at" else origin[c]).cast(spec.field_type(c)).alias(c) for c in spec.payload_names],
        F.lit(UPDATE_POSTIMAGE).alias(CHANGE_TYPE),
    )
    inserted = F.struct(
        *[(F.col("_wt") if c in ("event_timestamp", "updated_at") else F.col(c)).cast(spec.field_type(c)).alias(c) for c in spec.payload_names],
        F.lit(INSERT).alias(CHANGE_TYPE),
    )
    rows = F.when(ok & (F.col("_op") == INSERT), F.array(inserted)).when(ok, F.array(pre, post))
    return r.select(
        "request_id",
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        F.when(ok, change_type).alias("change_type"),
        F.when(ok, version).alias("commit_version"),
        F.when(ok, event_id_expr(spec, F.col(key), version, change_type)).alias("expected_event_id"),
        F.when(ok, F.struct(rows.alias("rows"), version.alias(COMMIT_VERSION), F.col("_wt").alias(COMMIT_TIMESTAMP))).alias("_changes"),
    )


def applied_change_rows(applied: DataFrame, spec: TableSpec) -> DataFrame:
    """The change-feed rows of accepted requests from ``apply_write_requests``."""
    rows = applied.where(F.col("_changes").isNotNull()).select(
        F.explode("_changes.rows").alias("_r"), F.col("_changes").getField(COMMIT_VERSION).alias(COMMIT_VERSION),
        F.col("_changes").getField(COMMIT_TIMESTAMP).alias(COMMIT_TIMESTAMP),
    )
    return rows.select(*[F.col("_r")[c].alias(c) for c in spec.payload_names], F.col("_r")[CHANGE_TYPE].alias(CHANGE_TYPE), COMMIT_VERSION, COMMIT_TIMESTAMP)
