"""Exact ranks within groups without sorting a whole group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` puts every row of a
group into one task, so a group holding a third of the data is sorted by a
single core.  Here the rows are range-partitioned on ``(g, o)`` across many
tasks and sorted within each, and a small table of per-task counts (one row
per task and group: bounded by the number of tasks times the groups a task
holds) gives each task its starting rank.  The sorted frame is checkpointed
once so that both uses see the same partitioning.  The per-task table is
small when groups are few (log partitions, change types); AQE broadcasts it
at run time when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.store import materialize


def rank_within(df: DataFrame, group: list[str], order: list[str], partitions: int | None = None, name: str = "_rank") -> DataFrame:
    """``df`` plus a 1-based rank of each row within its group by ``order``.

    Ties get consecutive ranks in an unspecified order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group, *order]
    ordered = (
        df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys])
        .sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys])
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    ordered = materialize(ordered)
    per_task = ordered.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_seq").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    o = offsets.select(
        F.col("_pid").alias("_o_pid"), *[F.col(g).alias(f"_o_{g}") for g in group], "_before", "_first"
    )
    cond = ordered["_pid"] == o["_o_pid"]
    for g in group:
        cond = cond & ordered[g].eqNullSafe(o[f"_o_{g}"])
    joined = ordered.join(o, cond, "inner")
    ranked = joined.withColumn(name, F.col("_before") + (F.col("_seq") - F.col("_first")) + 1)
    return ranked.drop("_pid", "_seq", "_before", "_first", "_o_pid", *[f"_o_{g}" for g in group])
