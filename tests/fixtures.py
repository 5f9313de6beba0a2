"""Literal rows shared by the tests (a change row and a valid envelope body)."""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc

CHANGE_SCHEMA = (
    "signal_id string, vehicle_id string, signal_type string, signal_value double, "
    "event_timestamp timestamp, updated_at timestamp, _change_type string, _commit_version bigint, "
    "_commit_timestamp timestamp"
)


def change_row(change_type="insert", value=3.75, key="tram88.axle_load", version=7310):
    return (
        key,
        "tram-88",
        "axle_load",
        value,
        dt.datetime(2026, 3, 11, 6, 58, 0, tzinfo=UTC),
        dt.datetime(2026, 3, 11, 7, 5, 8, tzinfo=UTC),
        change_type,
        version,
        dt.datetime(2026, 3, 11, 7, 5, 9, tzinfo=UTC),
    )


def valid_envelope(**overrides):
    body = {
        "event_id": "vehicle_signals-tram88.axle_load-v7310-insert",
        "source": "lakehouse-cdc",
        "catalog": "fleet_ops",
        "schema": "main",
        "table": "vehicle_signals",
        "primary_key": "tram88.axle_load",
        "change_type": "insert",
        "commit_version": 7310,
        "commit_timestamp": "2026-03-11T07:05:09.000Z",
        "payload": {
            "signal_id": "tram88.axle_load",
            "vehicle_id": "tram-88",
            "signal_type": "axle_load",
            "signal_value": 3.75,
            "event_timestamp": "2026-03-11T06:58:00.000Z",
            "updated_at": "2026-03-11T07:05:08.000Z",
        },
    }
    body.update(overrides)
    return body


def encoded(body) -> bytes:
    return json.dumps(body, separators=(",", ":")).encode("utf-8")


DELIVERY_SCHEMA = (
    "partition string, partition_context string, offset string, sequence_number bigint, enqueued_time timestamp, "
    "partition_key string, key string, body binary, received_at timestamp"
)


def delivery(body: bytes, offset=605, partition="1", context=None, enqueued_ms=0, received_ms=5):
    base = dt.datetime(2026, 3, 11, 7, 6, 0, tzinfo=UTC)
    return (
        partition,
        context,
        str(offset),
        offset,
        base + dt.timedelta(milliseconds=enqueued_ms),
        "tram88.axle_load",
        "tram88.axle_load",
        bytearray(body),
        base + dt.timedelta(milliseconds=received_ms),
    )
