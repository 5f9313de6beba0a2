"""Named jobs over the keyed table: snapshots, diffs, guarded writes, receipts
and key checks.  Write parameters (commit version, write time) are job
arguments; their defaults are this deployment's next planned commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changes as C
from tidemark.operators import history
from tidemark.operators.publish import publishable_changes
from tidemark.sources.store import checkpoint_root, folder_has_files, new_run_dir
from tidemark.sources.tables import read_table
from tidemark.spec import COMMIT_TIMESTAMP, check_identifier, vehicle_signals_spec

SPEC = vehicle_signals_spec()
SIGNAL_COLUMNS = SPEC.payload_names

# Snapshot versions of the two table states kept in ``signal_rows``.
EARLIER_SNAPSHOT = 120960099
LATER_SNAPSHOT = 181440099
# The next commit applied on top of the later snapshot.
NEXT_VERSION = 181440199
NEXT_WRITE_TIME = "2026-03-30T00:00:00Z"
DIFF_COMMIT_TIME = "2026-03-23T00:00:00Z"


def _snapshot(spark: SparkSession, data_dir: str, version: int) -> DataFrame:
    rows = read_table(spark, data_dir, "signal_rows")
    return rows.where(F.col("snapshot_version") == version).select(*SIGNAL_COLUMNS)


def _ts(text: str):
    return F.lit(text).cast("timestamp")


def table_snapshot(spark: SparkSession, data_dir: str, as_of: int | None = None) -> DataFrame:
    """Current rows of the table derived from its change feed (optionally as of a version)."""
    return C.table_snapshot(read_table(spark, data_dir, "signal_changes"), SPEC, as_of)


def signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of each key with the versions and times between which it held."""
    return history.signal_history(read_table(spark, data_dir, "signal_changes"), SPEC)


def change_feed_diff(
    spark: SparkSession,
    data_dir: str,
    before_version: int = EARLIER_SNAPSHOT,
    after_version: int = LATER_SNAPSHOT,
    commit_time: str = DIFF_COMMIT_TIME,
) -> DataFrame:
    """Change rows that turn the earlier table state into the later one."""
    before = _snapshot(spark, data_dir, before_version)
    after = _snapshot(spark, data_dir, after_version)
    return C.change_feed(before, after, SPEC, after_version, _ts(commit_time))


def key_lookup(spark: SparkSession, data_dir: str, snapshot: int = LATER_SNAPSHOT) -> DataFrame:
    """Match count and current value of every key named by a write request."""
    table = _snapshot(spark, data_dir, snapshot)
    return C.key_lookup(table, read_table(spark, data_dir, "write_requests"), SPEC)


def _requests(spark: SparkSession, data_dir: str, op: str) -> DataFrame:
    req = read_table(spark, data_dir, "write_requests")
    return req.where(F.lower(F.col("op")) == op).select("request_id", "signal_id", "vehicle_id", "signal_type", "signal_value")


def guarded_insert(
    spark: SparkSession, data_dir: str, version: int = NEXT_VERSION, write_time: str = NEXT_WRITE_TIME,
    feed_dir: str | None = None,
) -> DataFrame:
    """Insert the requested new keys as one commit; append accepted change rows to the feed."""
    out = C.guarded_insert(_snapshot(spark, data_dir, LATER_SNAPSHOT), _requests(spark, data_dir, "insert"), SPEC, version, _ts(write_time))
    feed_dir = feed_dir or new_run_dir(spark, "feed-insert")
    out.where(F.col("status") == "accepted").select(*SPEC.change_feed_schema.fieldNames()).write.mode("append").parquet(feed_dir)
    return out


def guarded_update(
    spark: SparkSession, data_dir: str, version: int = NEXT_VERSION, write_time: str = NEXT_WRITE_TIME,
    feed_dir: str | None = None,
) -> DataFrame:
    """Update the requested values as one commit; append both images per accepted request."""
    out = C.guarded_update(_snapshot(spark, data_dir, LATER_SNAPSHOT), _requests(spark, data_dir, "update"), SPEC, version, _ts(write_time))
    feed_dir = feed_dir or new_run_dir(spark, "feed-update")
    out.where(F.col("status") == "accepted").select(*SPEC.change_feed_schema.fieldNames()).write.mode("append").parquet(feed_dir)
    return out


def write_receipts(spark: SparkSession, data_dir: str, latest_only: bool = False) -> DataFrame:
    """The receipt each committed insert or update promises downstream."""
    return C.write_receipts(read_table(spark, data_dir, "signal_changes"), SPEC, latest_only)


def key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, invalid-key and distinct-key counts with a verdict, per table state."""
    return C.key_integrity(read_table(spark, data_dir, "signal_rows"), SPEC, "snapshot_version")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, empty and repeated keys per table state."""
    return C.duplicate_keys(read_table(spark, data_dir, "signal_rows"), SPEC, "snapshot_version")


def row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table rows breaking NOT NULL or the key pattern, with every violation."""
    return C.row_constraints(read_table(spark, data_dir, "signal_rows"), SPEC, "snapshot_version")


def contract_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt commit times normalised to the contract spelling, or why not."""
    r = read_table(spark, data_dir, "receipts").select("signal_id", "commit_version", "commit_timestamp")
    return C.contract_timestamps(r, "commit_timestamp")


def archive_changes_by_version(
    spark: SparkSession, data_dir: str, low: int = 0, high: int = EARLIER_SNAPSHOT, archive_dir: str | None = None
) -> DataFrame:
    """Append the feed to an archive partitioned by UTC commit day, then serve a version range from it."""
    from tidemark.functions.times import utc_day

    archive_dir = archive_dir or new_run_dir(spark, "feed-archive")
    feed = read_table(spark, data_dir, "signal_changes")
    feed.withColumn("commit_day", utc_day(F.col(COMMIT_TIMESTAMP))).write.mode("append").partitionBy("commit_day").parquet(archive_dir)
    archived = spark.read.schema(SPEC.change_feed_schema).parquet(archive_dir)
    return C.versions_between(archived, low, high).select(*SPEC.change_feed_schema.fieldNames())


def setup_source_table(
    spark: SparkSession,
    data_dir: str,
    checkpoint_path: str | None = None,
    require_empty: bool = False,
    snapshot: int = LATER_SNAPSHOT,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Create the keyed table if absent (change feed on), check its keys, report.

    The rows of the given snapshot stand for the table's existing contents.
    Identifiers are checked before anything is created; running twice leaves
    the table and its properties unchanged.
    """
    for part, what in ((SPEC.catalog, "catalog"), (SPEC.schema, "schema"), (SPEC.table, "table")):
        check_identifier(part, what)
    root = warehouse_dir or new_run_dir(spark, "warehouse")
    checkpoint_path = checkpoint_path or f"{checkpoint_root(spark).rstrip('/')}/publisher-{SPEC.table}"
    table_dir = f"{root}/{SPEC.catalog}/{SPEC.schema}/{SPEC.table}"
    rows = _snapshot(spark, data_dir, snapshot)
    if not folder_has_files(spark, table_dir):
        rows.write.mode("ignore").parquet(table_dir)
    properties = f"{table_dir}/_table_properties"
    if not folder_has_files(spark, properties):
        spark.createDataFrame([("delta.enableChangeDataFeed", "true")], "name string, value string").write.mode("ignore").json(properties)
    stats = C.key_integrity(spark.read.schema(rows.schema).parquet(table_dir), SPEC).first()
    row_count = stats["row_count"]
    status = "ready"
    if stats["invalid_key_count"] > 0:
        status = "invalid_keys"
    elif stats["row_count"] > stats["distinct_key_count"]:
        status = "duplicate_keys"
    elif require_empty and row_count > 0:
        status = "not_empty"
    elif require_empty and folder_has_files(spark, checkpoint_path):
        status = "used_checkpoint"
    if status == "ready":
        _mkdirs(spark, checkpoint_path)
    return spark.createDataFrame(
        [(SPEC.qualified_name, checkpoint_path, int(row_count), status)],
        "table string, checkpoint_path string, row_count bigint, status string",
    )


def _mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def publishable_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishable_changes(read_table(spark, data_dir, "signal_changes"), SPEC)




# Reference SQL (DuckDB dialect) over the raw tables, for testing the jobs above.
KEY_INTEGRITY_SQL = """
select snapshot_version, count(*) as row_count,
       count(*) filter (where signal_id is null or signal_id = '') as invalid_key_count,
       count(distinct signal_id) as distinct_key_count,
       case when count(*) filter (where signal_id is null or signal_id = '') > 0 then 'invalid_keys'
            when count(*) <> count(distinct signal_id) then 'duplicate_keys' else 'ok' end as status
from signal_rows group by snapshot_version
"""

DUPLICATE_KEYS_SQL = """
select snapshot_version, signal_id,
       case when signal_id is null then 'null' when signal_id = '' then 'empty' else 'repeated' end as problem,
       count(*) as occurrences
from signal_rows group by snapshot_version, signal_id
having signal_id is null or signal_id = '' or count(*) > 1
"""


def apply_write_requests(spark: SparkSession, data_dir: str, snapshot: int = LATER_SNAPSHOT, feed_dir: str | None = None) -> DataFrame:
    """Apply the requested write batches in order; append their change rows; one receipt or reject per request."""
    applied = C.apply_write_requests(_snapshot(spark, data_dir, snapshot), read_table(spark, data_dir, "write_requests"), SPEC, snapshot)
    from tidemark.sources.store import materialize

    applied = materialize(applied)
    feed_dir = feed_dir or new_run_dir(spark, "feed-writes")
    C.applied_change_rows(applied, SPEC).write.mode("append").parquet(feed_dir)
    return applied.drop("_changes")
