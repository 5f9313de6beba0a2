"""The change contract of one keyed table.

A ``TableSpec`` names where events come from (source, catalog, schema, table),
which column is the row key, the payload columns in contract order and which
change types are published.  The envelope schema, the event ID, the audit path
and every validation rule are derived from it, so the same code serves any
keyed table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

IDENTIFIER_PATTERN = re.compile(r"\A[A-Za-z_][A-Za-z0-9_]*\Z")

# The change types a table's change feed can carry, in feed vocabulary.
INSERT = "insert"
UPDATE_PREIMAGE = "update_preimage"
UPDATE_POSTIMAGE = "update_postimage"
DELETE = "delete"

# Metadata columns a change feed adds to the table columns.
CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"

# Envelope members before the payload, in contract order.
ENVELOPE_HEAD = (
    "event_id",
    "source",
    "catalog",
    "schema",
    "table",
    "primary_key",
    "change_type",
    "commit_version",
    "commit_timestamp",
)


class UnsafeIdentifierError(ValueError):
    """A catalog, schema or table name that could not be quoted safely."""


def check_identifier(name: str, what: str) -> str:
    if not isinstance(name, str) or not IDENTIFIER_PATTERN.match(name):
        raise UnsafeIdentifierError(f"unsafe {what} identifier: {name!r}")
    return name


@dataclass(frozen=True)
class TableSpec:
    """Contract constants of one published table."""

    source: str
    catalog: str
    schema: str
    table: str
    key: str
    payload: T.StructType
    publishable: tuple[str, ...] = (INSERT, UPDATE_POSTIMAGE)
    value_column: str | None = None
    mutable_columns: tuple[str, ...] = field(default=())
    #: Members that a receiver accepts but doesn't need, each a string or null.
    optional_members: tuple[str, ...] = ()
    optional_payload_members: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        check_identifier(self.catalog, "catalog")
        check_identifier(self.schema, "schema")
        check_identifier(self.table, "table")
        names = self.payload.fieldNames()
        if self.key not in names:
            raise ValueError(f"key column {self.key!r} is not in the payload")
        if self.value_column is not None and self.value_column not in names:
            raise ValueError(f"value column {self.value_column!r} is not in the payload")

    @property
    def qualified_name(self) -> str:
        return f"{self.catalog}.{self.schema}.{self.table}"

    @property
    def payload_names(self) -> list[str]:
        return self.payload.fieldNames()

    @property
    def envelope_names(self) -> list[str]:
        return [*ENVELOPE_HEAD, "payload"]

    @property
    def audit_prefix(self) -> str:
        return f"events/{self.catalog}/{self.schema}/{self.table}/"

    def field_type(self, name: str) -> T.DataType:
        return self.payload[name].dataType

    @property
    def non_key_columns(self) -> list[str]:
        return [n for n in self.payload_names if n != self.key]

    @property
    def change_feed_schema(self) -> T.StructType:
        return T.StructType(
            list(self.payload.fields)
            + [
                T.StructField(CHANGE_TYPE, T.StringType()),
                T.StructField(COMMIT_VERSION, T.LongType()),
                T.StructField(COMMIT_TIMESTAMP, T.TimestampType()),
            ]
        )

    @property
    def envelope_schema(self) -> T.StructType:
        head = [T.StructField(n, T.StringType()) for n in ENVELOPE_HEAD[:7]]
        return T.StructType(
            head
            + [
                T.StructField("commit_version", T.LongType()),
                T.StructField("commit_timestamp", T.TimestampType()),
                T.StructField("payload", self.payload),
            ]
        )


VEHICLE_SIGNALS_PAYLOAD = T.StructType(
    [
        T.StructField("signal_id", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("signal_type", T.StringType()),
        T.StructField("signal_value", T.DoubleType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def vehicle_signals_spec(
    source: str = "lakehouse-cdc", catalog: str = "fleet_ops", schema: str = "main"
) -> TableSpec:
    """The vehicle signal table: one row per signal, keyed by ``signal_id``."""
    return TableSpec(
        source=source,
        catalog=catalog,
        schema=schema,
        table="vehicle_signals",
        key="signal_id",
        payload=VEHICLE_SIGNALS_PAYLOAD,
        value_column="signal_value",
        mutable_columns=("signal_value", "updated_at"),
    )


ORDERS_PAYLOAD = T.StructType(
    [
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_custkey", T.LongType()),
        T.StructField("o_orderstatus", T.StringType()),
        T.StructField("o_totalprice", T.DoubleType()),
        T.StructField("o_orderdate", T.TimestampType()),
        T.StructField("o_orderpriority", T.StringType()),
    ]
)


def orders_spec(source: str = "lakehouse-cdc", catalog: str = "tpch", schema: str = "main") -> TableSpec:
    """An orders table keyed by ``o_orderkey``, published under the same contract."""
    return TableSpec(
        source=source,
        catalog=catalog,
        schema=schema,
        table="orders",
        key="o_orderkey",
        payload=ORDERS_PAYLOAD,
        value_column="o_totalprice",
    )
