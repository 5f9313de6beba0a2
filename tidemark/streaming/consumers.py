"""Consumers of the log that keep a result current: a copy of the table and hourly totals.

Each runs as its own stream with its own checkpoint.  A micro-batch is first reduced to
what it says of each key or event; that is merged into the stored state by a minimum or a
maximum.  Neither depends on order, and merging a message again changes nothing, so
redelivered messages, late ones and repeated micro-batches all lead to the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.times import utc_day
from tidemark.operators.receive import classify_receipt
from tidemark.sources.store import scratch
from tidemark.sources.tables import DELIVERIES
from tidemark.sources.versions import VersionedTables, distinct_parts, hash_part
from tidemark.spec import TableSpec

#: Events are kept in parts by commit version, so that new ones touch few parts.
VERSIONS_PER_PART = 10_000_000
EVENTS = "event_id string, commit_version bigint, day date, commit_timestamp timestamp, signal_value double, signal_type string, vehicle_id string"
HOURLY = "hour timestamp, signal_type string, events bigint, vehicles bigint, min_value double, max_value double, mean_value double"


def valid_envelopes(deliveries: DataFrame, spec: TableSpec) -> DataFrame:
    """The typed envelopes of deliveries that have a position and pass validation."""
    return classify_receipt(deliveries, spec).where(F.col("outcome") == "valid").select("_e.*")


def copy_schema(spec: TableSpec) -> T.StructType:
    return T.StructType([*spec.payload.fields, T.StructField("version", T.LongType())])


def newest_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Of each key the row with the highest version, then the latest write, the greatest value and so on."""
    first = [c for c in ("updated_at", spec.value_column) if c in spec.payload_names]
    others = [c for c in spec.non_key_columns if c not in first]
    times = [c for c in others if isinstance(spec.field_type(c), T.TimestampType)]
    order = ["version", *first, *times, *[c for c in others if c not in times]]
    newest = rows.groupBy(spec.key).agg(F.max(F.struct(*order)).alias("_n")).select(spec.key, "_n.*")
    return newest.select(*copy_schema(spec).fieldNames())


def update_copy(tables: VersionedTables, deliveries: DataFrame, spec: TableSpec, parts: int = 64) -> None:
    """Merge deliveries into the stored copy of the table; only parts with one of their keys are rewritten."""
    rows = valid_envelopes(deliveries, spec).select("payload.*", F.col("commit_version").alias("version"))
    part, schema = hash_part(spec.key, parts), copy_schema(spec)
    with scratch(deliveries.sparkSession, "copy-update") as keep:
        new = keep(newest_rows(rows, spec))
        touched = distinct_parts(new, part)
        if touched:
            merged = newest_rows(tables.read("copy", schema, touched).unionByName(new), spec)
            tables.switch(tables.write("copy", merged, part, touched))


def first_messages(events: DataFrame) -> DataFrame:
    """One row for each event: of several messages the one with the earliest time, then the least value and so on."""
    order = ["commit_timestamp", "signal_value", "signal_type", "vehicle_id", "day"]
    first = events.groupBy("event_id", "commit_version").agg(F.min(F.struct(*order)).alias("_m"))
    return first.select("event_id", "commit_version", "_m.*").select(*[c.split()[0] for c in EVENTS.split(", ")])


def hourly_totals(events: DataFrame) -> DataFrame:
    return events.groupBy(F.timestamp_seconds(F.floor(F.unix_seconds("commit_timestamp") / 3600) * 3600).alias("hour"), "signal_type").agg(
        F.count("*").alias("events"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.min("signal_value").alias("min_value"),
        F.max("signal_value").alias("max_value"),
        F.avg("signal_value").alias("mean_value"),
    )


def update_hourly_totals(tables: VersionedTables, deliveries: DataFrame, spec: TableSpec) -> None:
    """Merge deliveries into the stored events, and count anew the days on which one was added or moved."""
    day = utc_day(F.col("commit_timestamp")).alias("day")
    payload = [f"payload.{c}" for c in ("signal_value", "signal_type", "vehicle_id")]
    rows = valid_envelopes(deliveries, spec).select("event_id", "commit_version", day, "commit_timestamp", *payload)
    with scratch(deliveries.sparkSession, "totals-update") as keep:
        _add_events(tables, keep(first_messages(rows)))


def _add_events(tables: VersionedTables, new: DataFrame) -> None:
    part = F.floor(F.col("commit_version") / VERSIONS_PER_PART).cast("int")
    touched = distinct_parts(new, part)
    if not touched:
        return
    before = tables.read("events", EVENTS, touched)
    written = tables.write("events", first_messages(before.unionByName(new)), part, touched)

    number = F.unix_date("day")
    days = distinct_parts(new.select("day").unionByName(before.join(new, "event_id", "left_semi").select("day")), number)
    events = tables.read("events", EVENTS, state=tables.current() | written)
    totals = hourly_totals(events.where(F.col("day").isin([F.date_from_unix_date(F.lit(d)) for d in days])))
    written |= tables.write("hourly", totals, F.unix_date(utc_day(F.col("hour"))), days)
    tables.switch(written)


def consume(
    spark: SparkSession,
    log_dir: str,
    checkpoint: str,
    update: Callable[[DataFrame], None],
    query_name: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start a stream that hands each micro-batch of deliveries to ``update``.

    ``trigger`` defaults to ``availableNow`` (process what is there, then stop).
    """
    reader = spark.readStream.schema(DELIVERIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(log_dir).writeStream.queryName(query_name).option("checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda batch, _: update(batch)).trigger(**(trigger or {"availableNow": True})).start()
