"""Short fingerprints that tell how alike two texts are, in Spark expressions only.

One-permutation MinHash (Li, Owen and Zhang, 2012): every five-word shingle is
hashed once, the hash's leading bits name one of ``BINS`` bins, and each bin keeps
its least hash.  An empty bin takes over the value of a full one that its own
random order of bins puts first, as optimal densification does (Shrivastava, 2017).
The low ``CODE_BITS`` bits of each value are stored; what they agree on by chance
is taken out of the likeness.

Words are runs without white space.  Texts of fewer than five words are one
shingle; null texts count as empty, and an empty text has a fingerprint too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BINS = 128
CODE_BITS = 8
SHINGLE = 5
_BIN_SHIFT = 63 - BINS.bit_length() + 1
_CODES = 1 << CODE_BITS


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingles(text: Column) -> Column:
    """Non-negative hashes of a text's shingles, in ascending order."""
    words = F.transform(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda word: F.xxhash64(word))
    at = lambda hashes, i: [F.get(hashes, i + k) for k in range(SHINGLE)]
    rolled = _with(
        words,
        lambda hashes: F.transform(F.sequence(F.lit(0), F.greatest(F.size(hashes) - SHINGLE, F.lit(0))), lambda i: F.xxhash64(*at(hashes, i)).bitwiseAND(2**63 - 1)),
    )
    return F.sort_array(rolled)


def fingerprint(text: Column) -> Column:
    """``BINS`` numbers, each a bin and its code."""

    def bin_of(value: Column) -> Column:
        return F.shiftright(value, _BIN_SHIFT)

    def code_of(value: Column) -> Column:
        return value.bitwiseAND(_CODES - 1)

    def fill(least: Column) -> Column:
        full = F.transform(least, lambda x: (bin_of(x) * _CODES + code_of(x)).cast("int"))
        empty = F.array_except(F.sequence(F.lit(0), F.lit(BINS - 1)), F.transform(least, lambda x: bin_of(x).cast("int")))
        lent = F.transform(
            empty,
            lambda b: (b * _CODES + code_of(F.array_min(F.transform(least, lambda x: F.xxhash64(b, bin_of(x)).bitwiseAND(-_CODES).bitwiseOR(code_of(x)))))).cast("int"),
        )
        return F.sort_array(F.concat(full, lent))

    least = _with(
        _shingles(F.trim(F.coalesce(text, F.lit("")))),
        lambda hashes: F.filter(hashes, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(hashes, F.greatest(i - 1, F.lit(0)))))),
    )
    return _with(least, fill)


def written(codes: Column) -> Column:
    """A fingerprint as hexadecimal text of ``BINS * CODE_BITS`` bits."""
    return F.array_join(F.transform(codes, lambda c: F.substring(F.lower(F.hex(_CODES + c % _CODES)), 2, CODE_BITS // 4)), "")


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity of two fingerprints' shingles."""
    same = F.size(F.array_intersect(a, b)) / BINS
    return F.greatest(F.lit(0.0), (same - 1 / _CODES) / (1 - 1 / _CODES))


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``documents`` with ``next_<column>`` of the next document by ``doc_id``; the first follows the last.

    Documents are dealt into ranges of IDs of about equal size.  The first of
    each range also goes to the range before it, so no range waits for another.
    Rows that share an ID are ordered by their text.
    """
    spark = documents.sparkSession
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = documents.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)])).first()[0]
    limits = F.array(*[F.lit(x).cast("bigint") for x in sorted(set(bounds or []))])
    order = F.struct("doc_id", F.xxhash64("text").alias("text"))
    ranged = documents.withColumn("_range", F.size(F.filter(limits, lambda x: F.col("doc_id") >= x))).withColumn("_order", order)
    firsts = [(r["_range"], r["first"]) for r in ranged.groupBy("_range").agg(F.min("_order").alias("first")).orderBy("_range").collect()]
    before = spark.createDataFrame(
        [(first.doc_id, first.text, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)], "_id bigint, _text bigint, _to int"
    )
    guests = F.broadcast(before)  # a row per range
    visiting = ranged.join(guests, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_order.text") == F.col("_text")))
    visiting = visiting.select(*documents.columns, F.col("_to").alias("_range"), "_order", F.lit(True).alias("_guest"))
    own = Window.partitionBy("_range").orderBy("_guest", "_order")
    rows = ranged.withColumn("_guest", F.lit(False)).unionByName(visiting)
    return rows.select("*", *[F.lead(c).over(own).alias(f"next_{c}") for c in columns]).filter(~F.col("_guest")).drop("_range", "_order", "_guest")


def fingerprint_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, and the same with its second half taken from the next document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(documents.withColumn("codes", fingerprint(F.col("text"))), ["text", "codes"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    pairs = pairs.select("*", F.inline(F.array(F.struct(edited.alias("edited")))))
    pairs = pairs.select("*", F.inline(F.array(F.struct(fingerprint(F.col("edited")).alias("edited_codes")))))
    return pairs.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("codes")).alias("fingerprint"),
        written(F.col("edited_codes")).alias("edited_fingerprint"),
        likeness(F.col("codes"), F.col("edited_codes")).alias("near_edited"),
        likeness(F.col("codes"), F.col("next_codes")).alias("near_next"),
    )
