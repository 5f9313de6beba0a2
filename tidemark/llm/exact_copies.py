"""Drop texts that are equal but for the case of A-Z, also across deliveries.

An index of text digests, a table bucketed and sorted by digest, remembers what
was kept.  A new batch is reduced to one row per digest, the digests that the
index lacks are found by a sort-merge anti-join, and those are appended.

Null counts as the empty text.  Of equal texts the largest ``doc_id`` stays; of
repeated rows with that ID, one.  If the index already holds the text, ``keep_id`` is
the ID that the index names, and only the document with that ID stays.  So a batch that
is decided again, because its result was lost, gives the same result, except for rows
without an ID: these only stay while the index lacks their text.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import stored
from tidemark.sources.store import checkpoint_root

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(text: str) -> Column:
    """SHA-256 of a text column with A-Z in lower case."""
    whole = F.coalesce(F.col(text), F.lit(""))
    plain = F.length(whole) == F.octet_length(whole)  # then lower() changes nothing but A-Z, and is faster
    return F.unhex(F.sha2(F.when(plain, F.lower(whole)).otherwise(F.translate(whole, _UPPER, _LOWER)).cast("binary"), 256))


@dataclass(frozen=True)
class DigestIndex:
    """A bucketed table of ``digest`` and ``keep_id`` over a folder that outlives the session."""

    spark: SparkSession
    table: str
    buckets: int

    @classmethod
    def at(cls, spark: SparkSession, path: str, buckets: int = 64) -> DigestIndex:
        """The index in ``path``, made there if it is new; ``buckets`` must stay the same."""
        table = f"text_digests_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        return cls(spark, table, buckets)

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, kept: DataFrame) -> None:
        """Add the digests of ``kept`` that the index lacks."""
        known = self.read().hint("merge")
        new = kept.join(known, "digest", "left_anti").repartition(self.buckets, "digest")
        new.select("digest", "keep_id").write.insertInto(self.table)


def decide(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """What stays of ``documents``: a row per document, with the index brought up to date."""
    own = stored(documents.select("doc_id", digest("text").alias("digest")), "digests")
    groups = own.groupBy("digest").agg(F.max("doc_id").alias("largest"), F.count("*").alias("group_size"))
    known = index.read().withColumnRenamed("keep_id", "known_id").withColumn("known", F.lit(True)).hint("merge")
    groups = stored(groups.join(known, "digest", "left"), "digest-groups")
    index.append(groups.filter("known is null").select("digest", F.col("largest").alias("keep_id")))
    rows = own.groupBy("digest", "doc_id").agg(F.count("*").alias("rows"))
    keep_id = F.when(F.col("known"), F.col("known_id")).otherwise(F.col("largest"))
    stays = F.when(F.col("known"), F.coalesce(F.col("doc_id") == F.col("known_id"), F.lit(False))).otherwise(F.col("doc_id").eqNullSafe(F.col("largest")))
    return (
        rows.join(groups, "digest")
        .select("*", keep_id.alias("keep_id"), F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("repeat"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (stays & (F.col("repeat") == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the shared checkpoint directory."""
    return DigestIndex.at(spark, f"{checkpoint_root(spark).rstrip('/')}/digest-index-{uuid.uuid4().hex}")


def without_copies(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents that stay, with their columns as they were."""
    stays = decide(documents, index).filter("kept").select("doc_id", "text_sha256")
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.lower(F.hex(digest("text"))).alias("own"))
    rows = rows.join(stays, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("own") == F.col("text_sha256")), "left_semi")
    return rows.dropDuplicates(["id", "own"]).select("row.*")


def copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group equal documents, starting from an empty index, and say which one stays."""
    return decide(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), new_index(spark))
