"""The keyed table over time, and what separates a copy of it from the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.changes import tie_breakers
from tidemark.operators.ranking import rank_within
from tidemark.sources.store import materialize
from tidemark.spec import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, DELETE, INSERT, UPDATE_POSTIMAGE, TableSpec


def signal_history(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Every state of each key, with the versions and times between which it held.

    At each version one row decides, chosen as for a snapshot.  The next state of a key
    is found by its rank, so a key with very many changes is spread over tasks.
    """
    rows = changes.where(F.col(CHANGE_TYPE).isin(INSERT, UPDATE_POSTIMAGE, DELETE) & F.col(spec.key).isNotNull())
    order = F.struct((F.col(CHANGE_TYPE) == DELETE).alias("_deleted"), *tie_breakers(spec), COMMIT_TIMESTAMP, CHANGE_TYPE)
    deciding = rows.groupBy(spec.key, F.col(COMMIT_VERSION).alias("version")).agg(F.max(order).alias("_s"))
    ranked = materialize(rank_within(deciding, [spec.key], ["version"]))
    following = ranked.select(
        spec.key,
        (F.col("_rank") - 1).alias("_rank"),
        F.col("version").alias("next_version"),
        F.col(f"_s.{COMMIT_TIMESTAMP}").alias("valid_to"),
        F.col(f"_s.{CHANGE_TYPE}").alias("ended_by"),
    )
    states = ranked.where(~F.col("_s._deleted")).join(following, [spec.key, "_rank"], "left")
    columns = [F.col(c) if c == spec.key else F.col(f"_s.{c}").alias(c) for c in spec.payload_names]
    return states.select(*columns, "version", F.col(f"_s.{COMMIT_TIMESTAMP}").alias("valid_from"), "next_version", "valid_to", "ended_by")


def replica_drift(source: DataFrame, copy: DataFrame, spec: TableSpec, ranges: int = 4096) -> DataFrame:
    """Keys on which a copy of the table and its source differ, and how.

    Both sides have the payload columns and ``version``.  Times are not compared, as
    messages may carry them less precisely.  Keys are dealt into ``ranges``; only those
    whose digests differ are compared row by row.
    """
    times = {f.name for f in spec.payload.fields if f.dataType.typeName() == "timestamp"}
    compared = [c for c in spec.non_key_columns if c not in times]
    part = F.pmod(F.xxhash64(spec.key), F.lit(ranges)).alias("_range")

    def digests(side: DataFrame, sign: int) -> DataFrame:
        row = F.xxhash64(spec.key, "version", *compared, *[F.col(c).isNull() for c in compared])
        return side.select(part, (row.cast("decimal(38,0)") * sign).alias("_row"))

    both = digests(source, 1).unionByName(digests(copy, -1))
    differing = both.groupBy("_range").agg(F.sum("_row").alias("_sum")).where("_sum <> 0").select("_range")
    row = F.struct("version", *compared)
    sides = [side.withColumn("_range", part).join(F.broadcast(differing), "_range", "left_semi").select(spec.key, row.alias(name)) for side, name in ((source, "s"), (copy, "c"))]
    joined = sides[0].join(sides[1], spec.key, "full")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"c.{c}"))
    status = (
        F.when(F.col("c").isNull(), F.lit("absent"))
        .when(F.col("s").isNull(), F.lit("gone"))
        .when(F.col("c.version") < F.col("s.version"), F.lit("behind"))
        .when(F.col("c.version") > F.col("s.version"), F.lit("ahead"))
        .when(~same, F.lit("different"))
    )
    return joined.select(spec.key, status.alias("status"), F.col("s.version").alias("source_version"), F.col("c.version").alias("copy_version")).where("status is not null")
