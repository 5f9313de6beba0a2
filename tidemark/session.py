"""A SparkSession configured the way these jobs expect.

UTC session time, adaptive execution (coalescing, skew-join splitting), and
shuffle partitions sized to the cluster.  Jobs never depend on the session
zone for correctness; UTC only makes ``show()`` output read like the contract.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "tidemark",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if master and master.startswith("local"):
        conf["spark.driver.memory"] = "8g"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def tolerant_session(spark: SparkSession) -> SparkSession:
    """A child session whose JSON decoding keeps the last of repeated members.

    Shares the SparkContext and cache; only the variant parser setting
    differs, so field listings can see bodies that repeat a member while the
    strict decoders of the parent session keep rejecting them.
    """
    child = spark.newSession()
    child.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    child.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    return child
