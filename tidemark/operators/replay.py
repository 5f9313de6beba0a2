"""Replay of captured events and the consumer view of a folder log.

Replay finds the stored records of the requested event IDs on any date,
revalidates each with the replay profile, and re-serialises passing envelopes
canonically, keyed by their primary key, with unchanged IDs.  A receiver fed
these messages against the same store reports them all as duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import to_compact_json
from tidemark.functions.once import with_computed
from tidemark.functions.text import first_failure
from tidemark.operators.receive import classify_receipt
from tidemark.operators.validate import decode_members, parsed_envelope, replay_rules
from tidemark.spec import TableSpec


def replay_messages(audit: DataFrame, event_ids: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per stored record of each requested ID (sent or invalid), plus
    one ``not_found`` row per requested ID without a record."""
    ids = event_ids.select("event_id").where(F.col("event_id").isNotNull()).distinct()
    records = audit.join(ids, "event_id", "left_semi")
    parsed, env = parsed_envelope(spec)
    d = with_computed(
        decode_members(records, spec),
        {"reason": first_failure(replay_rules(spec)), "_e": env},
        keep=["event_id", "audit_path"],
    )
    sent = F.col("reason").isNull()
    envelope = F.struct(*[F.col("_e")[n].alias(n) for n in spec.envelope_names])
    found = d.select(
        "event_id",
        "audit_path",
        F.when(sent, F.lit("sent")).otherwise(F.lit("invalid")).alias("status"),
        "reason",
        F.when(sent, F.col("_e.primary_key")).alias("key"),
        F.when(sent, to_compact_json(envelope)).alias("value"),
    )
    missing = ids.join(audit.select("event_id"), "event_id", "left_anti").select(
        "event_id",
        F.lit(None).cast("string").alias("audit_path"),
        F.lit("not_found").alias("status"),
        F.lit(None).cast("string").alias("reason"),
        F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("string").alias("value"),
    )
    return found.unionByName(missing)


def revalidated(quarantined: DataFrame, spec: TableSpec) -> DataFrame:
    """Refused deliveries judged again under ``spec``, as if sent anew.

    A message sent anew gets a position of its own, so a missing one no longer
    counts.  ``old_reason`` is why it was refused, ``reason`` what is still wrong.
    """
    sent = quarantined.withColumnsRenamed({"partition": "old_partition", "offset": "old_offset", "reason": "old_reason"}).withColumns(
        {"partition": F.lit("0"), "partition_context": F.lit(None).cast("string"), "offset": F.lit("0")}
    )
    return classify_receipt(sent, spec)


def messages_as_deliveries(messages: DataFrame, partition: str = "0", row_index: bool = True) -> DataFrame:
    """Read ``(key, value)`` messages of a log as consumed deliveries.

    A broker's own columns (``partition``, ``offset``, ``timestamp``) are kept.
    A folder has no positions: there a message's position is its row index within
    its file, its enqueue time the file's modification time, and the file plus row
    index its physical identity.  Formats whose rows have no index, such as JSON
    lines, number them by the task that reads them.
    """
    if {"partition", "offset", "timestamp"} <= set(messages.columns):
        file, index, time = F.col("topic") if "topic" in messages.columns else F.lit(""), F.col("offset"), F.col("timestamp")
        at = F.col("partition").cast("string")
    else:
        meta = messages["_metadata"]
        file, time, at = meta["file_path"], meta["file_modification_time"], F.lit(partition)
        index = meta["row_index"] if row_index else F.monotonically_increasing_id()
    return messages.select(
        at.alias("partition"),
        F.lit(None).cast("string").alias("partition_context"),
        index.cast("string").alias("offset"),
        index.alias("sequence_number"),
        time.alias("enqueued_time"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("binary").alias("body"),
        time.alias("received_at"),
        F.concat(file, F.lit("#"), at).alias("_row_file"),
        index.alias("_row_index"),
    )
