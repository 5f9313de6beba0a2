"""Toxicity and quality scores for documents, both learnt from positives and unlabelled text.

Nulls count as empty texts, which are scored by their style alone; repeated
rows get equal scores; an empty table gives an empty result.  Without labels
every text gets the assumed prior.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import held_out
from tidemark.llm.positive_unlabelled import Model, fit, score

TOXIC_FROM = 0.5
GOOD_FROM = 0.7


def learn(documents: DataFrame, labels: DataFrame, label: str, trained_on: Column) -> Model:
    """A model of ``labels.<label>`` from the documents for which ``trained_on`` holds."""
    known = labels.select(F.col("doc_id").alias("_labelled"), F.col(label).alias("label"))
    ids = documents.select("doc_id").filter(trained_on)
    return fit(documents, ids.join(known, ids.doc_id == known["_labelled"], "left").drop("_labelled"))


def _held_out_scores(spark: SparkSession, data_dir: str, label: str, out: Column, threshold: float) -> DataFrame:
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = learn(documents, spark.read.parquet(f"{data_dir}/labels.parquet"), label, ~out)
    return score(documents, model, ["doc_id"]).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw a fifth of the labels."""
    return _held_out_scores(spark, data_dir, "toxic", held_out("doc_id", 5, 0), TOXIC_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model that never saw a quarter of the labels."""
    return _held_out_scores(spark, data_dir, "quality", held_out("doc_id", 4, 2), GOOD_FROM)


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = TOXIC_FROM) -> DataFrame:
    """The documents that score below ``threshold``, with their columns as they were."""
    model = learn(documents, labels, "toxic", F.lit(True))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column("text")) < threshold))

    return documents.mapInArrow(keep, documents.schema)
