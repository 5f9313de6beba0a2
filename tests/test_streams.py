import shutil

import pytest

from tests.fixtures import CHANGE_SCHEMA, change_row, encoded, valid_envelope
from tidemark.operators.publish import message_encode
from tidemark.spec import vehicle_signals_spec
from tidemark.streaming.publisher import publish_stream

SPEC = vehicle_signals_spec()


def _body(version):
    return encoded(valid_envelope(commit_version=version, event_id=f"vehicle_signals-tram88.axle_load-v{version}-insert"))


def test_changes_go_to_a_log_of_another_format(spark, tmp_path):
    feed = spark.createDataFrame([change_row(), change_row(key="tram88.door_count")], CHANGE_SCHEMA)
    feed.write.parquet(str(tmp_path / "feed"))
    log = str(tmp_path / "log")
    publish_stream(spark, str(tmp_path / "feed"), SPEC, log, str(tmp_path / "checkpoint"), log_format="json").awaitTermination()
    sent = {(r.key, r.value) for r in spark.read.schema("key string, value string").json(log).collect()}
    assert sent == {(r.key, r.value) for r in message_encode(feed, SPEC).collect()} and len(sent) == 2
