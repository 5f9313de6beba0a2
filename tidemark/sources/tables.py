"""Declared schemas of the service's tables and readers that never infer.

Every table is read with its declared schema so that a stray file with other
types fails loudly instead of silently changing the plan, and so that only the
columns a query selects are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.spec import ORDERS_PAYLOAD, VEHICLE_SIGNALS_PAYLOAD, vehicle_signals_spec

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SIGNAL_CHANGES = vehicle_signals_spec().change_feed_schema

DELIVERIES = _schema(
    ("partition", S),
    ("partition_context", S),
    ("offset", S),
    ("sequence_number", L),
    ("enqueued_time", TS),
    ("partition_key", S),
    ("key", S),
    ("body", T.BinaryType()),
    ("received_at", TS),
)

AUDIT_RECORDS = _schema(
    ("audit_path", S),
    ("event_id", S),
    ("commit_date", T.DateType()),
    ("body", T.BinaryType()),
    ("capture_id", S),
    ("stored_at", TS),
)

TELEMETRY = _schema(("TimeGenerated", TS), ("Name", S), ("Properties", T.MapType(S, S)))

RECEIPTS = _schema(
    ("signal_id", S),
    ("commit_version", L),
    ("commit_timestamp", S),
    ("change_type", S),
    ("expected_event_id", S),
    ("recorded_at", TS),
)

SIGNAL_ROWS = T.StructType([T.StructField("snapshot_version", L), *VEHICLE_SIGNALS_PAYLOAD.fields])

WRITE_REQUESTS = _schema(
    ("request_id", L),
    ("batch_id", L),
    ("op", S),
    ("signal_id", S),
    ("vehicle_id", S),
    ("signal_type", S),
    ("signal_value", D),
    ("requested_at", TS),
)

APP_SETTINGS = _schema(("setting_id", L), ("resource", S), ("name", S), ("value", S))

SUBSCRIPTIONS = _schema(
    ("subscription_id", L),
    ("name", S),
    ("signal_types", T.ArrayType(S)),
    ("change_types", T.ArrayType(S)),
    ("vehicle_prefix", S),
    ("min_value", D),
    ("active", T.BooleanType()),
)

# Orders store their date without a zone; it is read as UTC by the orders spec.
ORDERS = T.StructType(
    [
        T.StructField(f.name, T.TimestampNTZType() if f.name == "o_orderdate" else f.dataType)
        for f in ORDERS_PAYLOAD.fields
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "signal_changes": SIGNAL_CHANGES,
    "deliveries": DELIVERIES,
    "audit_records": AUDIT_RECORDS,
    "telemetry": TELEMETRY,
    "receipts": RECEIPTS,
    "signal_rows": SIGNAL_ROWS,
    "write_requests": WRITE_REQUESTS,
    "app_settings": APP_SETTINGS,
    "subscriptions": SUBSCRIPTIONS,
    "orders": ORDERS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry a JSON body; decoding them is CPU-heavy per row.
BODY_TABLES = ("deliveries", "audit_records")


#: Setting that names how many parts to deal body tables into before decoding.
SCAN_PARTITIONS = "tidemark.scan.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan into as many parts as the session's ``SCAN_PARTITIONS`` says.

    Unset, as it should be for tables of many files, the scan's own splits
    stay.  A table in one row group would otherwise be decoded by one core.
    """
    parts = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(parts)) if parts else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the service's tables with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return spread(df) if name in BODY_TABLES else df


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumed log with a stable identity for each physical row.

    Exact repeated reads are separate deliveries, so each row carries its file
    and row index; both are fixed properties of the stored data, so a task
    recomputed after an executor loss sees the same identity.
    """
    df = spark.read.schema(DELIVERIES).parquet(table_path(data_dir, "deliveries"))
    return spread(with_row_identity(df))


def with_row_identity(df: DataFrame) -> DataFrame:
    """Add ``_row_file`` and ``_row_index`` from the file-source metadata."""
    return df.select("*", df["_metadata.file_path"].alias("_row_file"), df["_metadata.row_index"].alias("_row_index"))


def stream_source(path: str) -> str:
    """A path the file stream source accepts for a folder or a single file.

    The stream source lists a directory or a glob; a single file is turned
    into a glob that matches exactly that file.
    """
    head, _, name = path.rstrip("/").rpartition("/")
    if not name.endswith(".parquet"):
        return path
    return f"{head}/[{name[0]}]{name[1:]}"
