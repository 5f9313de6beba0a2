"""A copy of the table, hourly totals and topics, kept current from the log."""

import datetime as dt

import pytest

from tests.fixtures import DELIVERY_SCHEMA, UTC, delivery, encoded, valid_envelope
from tidemark.operators.history import replica_drift
from tidemark.sources.versions import VersionedTables
from tidemark.spec import vehicle_signals_spec
from tidemark.streaming import consumers

SPEC = vehicle_signals_spec()


def _message(version, value=1.0, key="tram88.axle_load", at="2026-03-11T07:05:09.000Z", updated="2026-03-11T07:05:08.000Z", vehicle="tram-88", offset=1, ms=0):
    payload = {"signal_id": key, "vehicle_id": vehicle, "signal_type": "axle_load", "signal_value": value, "event_timestamp": at, "updated_at": updated}
    event_id = f"vehicle_signals-{key}-v{version}-insert"
    body = valid_envelope(event_id=event_id, primary_key=key, commit_version=version, commit_timestamp=at, payload=payload)
    return delivery(encoded(body), offset=offset, enqueued_ms=ms)


MESSAGES = [
    _message(20_000_007, 5.0, at="2026-03-12T00:10:00.000Z"),
    _message(9, 2.0),  # an older version that arrives late
    _message(20_000_007, 6.0, at="2026-03-11T23:50:00.000Z", updated="2026-03-11T07:05:07.000Z"),  # the same event, told otherwise: an hour and a day earlier
    _message(20_000_007, 5.0, at="2026-03-12T00:10:00.000Z"),  # redelivered
    _message(11, 3.0, key="tram88.door", vehicle="tram-89"),
    _message(12, 4.0, key="tram88.brake", at="2026-03-12T00:20:00.000Z"),
    delivery(b"{"),
    (None, None, *_message(99, 7.0, key="tram88.door")[2:]),  # without a position
]


def _run(spark, folder, batches, update, restart=False):
    tables = VersionedTables(spark, str(folder / "tables"))
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder / "log"))
        if restart or i == len(batches) - 1:
            update_batch = lambda batch: update(VersionedTables(spark, str(folder / "tables")), batch, SPEC)
            consumers.consume(spark, str(folder / "log"), str(folder / "checkpoint"), update_batch, "consumer", max_files_per_trigger=1).awaitTermination()
    return tables


@pytest.mark.parametrize("batches", [[MESSAGES], [MESSAGES[4:], MESSAGES[:1], MESSAGES[1:4], MESSAGES[:2]]])
def test_copy_and_totals_do_not_depend_on_micro_batches(spark, tmp_path, batches):
    copy = _run(spark, tmp_path / "copy", batches, consumers.update_copy, restart=True).read("copy", consumers.copy_schema(SPEC))
    assert {(r.signal_id, r.version, r.signal_value) for r in copy.collect()} == {
        ("tram88.axle_load", 20_000_007, 5.0), ("tram88.door", 11, 3.0), ("tram88.brake", 12, 4.0),
    }
    totals = _run(spark, tmp_path / "hourly", batches, consumers.update_hourly_totals).read("hourly", consumers.HOURLY)
    hour = lambda day, h: dt.datetime(2026, 3, day, h, tzinfo=UTC).timestamp()
    assert {(r.hour.astimezone(UTC).timestamp(), r.events, r.vehicles, r.min_value, r.max_value, r.mean_value) for r in totals.collect()} == {
        (hour(11, 7), 2, 2, 2.0, 3.0, 2.5), (hour(11, 23), 1, 1, 6.0, 6.0, 6.0), (hour(12, 0), 1, 1, 4.0, 4.0, 4.0),
    }


def test_an_update_that_fails_changes_nothing(spark, tmp_path, monkeypatch):
    tables, rows = VersionedTables(spark, str(tmp_path)), spark.createDataFrame(MESSAGES[:2], DELIVERY_SCHEMA)
    consumers.update_hourly_totals(tables, rows, SPEC)
    before = tables.current()
    with monkeypatch.context() as patch:
        patch.setattr(consumers, "hourly_totals", lambda events: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            consumers.update_hourly_totals(tables, spark.createDataFrame(MESSAGES[2:6], DELIVERY_SCHEMA), SPEC)
    assert tables.current() == before
    consumers.update_hourly_totals(tables, spark.createDataFrame(MESSAGES[2:6], DELIVERY_SCHEMA), SPEC)
    assert sorted(r.events for r in tables.read("hourly", consumers.HOURLY).collect()) == [1, 1, 2]
    assert len(tables.current(back=1)) == len(before)


def test_untouched_parts_stay(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    consumers.update_copy(tables, spark.createDataFrame(MESSAGES[:6], DELIVERY_SCHEMA), SPEC)
    before = tables.current()
    consumers.update_copy(tables, spark.createDataFrame([_message(13, key="tram88.door")], DELIVERY_SCHEMA), SPEC)
    assert len(before) == 3 and len(set(before.items()) & set(tables.current().items())) == 2


def test_drift_names_every_key_that_differs(spark):
    time, nan = dt.datetime(2026, 3, 11, tzinfo=UTC), float("nan")
    row = lambda key, value, version, at=time: (key, "tram-88", "axle_load", value, at, at, version)
    schema = consumers.copy_schema(SPEC)
    source = [row("same", 1.0, 5), row("nan", nan, 5), row("null", None, 5), row("old", 1.0, 5), row("new", 1.0, 5), row("other", 1.0, 5), row("lost", 1.0, 5)]
    later = time + dt.timedelta(seconds=1)
    copy = [row("same", 1.0, 5, later), row("nan", nan, 5), row("null", None, 5), row("old", 1.0, 4), row("new", 1.0, 6), row("other", None, 5), row("extra", 1.0, 5)]
    for ranges in (1, 4096):
        drift = replica_drift(spark.createDataFrame(source, schema), spark.createDataFrame(copy, schema), SPEC, ranges)
        assert {tuple(r) for r in drift.collect()} == {
            ("old", "behind", 5, 4), ("new", "ahead", 5, 6), ("other", "different", 5, 5), ("lost", "absent", 5, None), ("extra", "gone", None, 5),
        }
