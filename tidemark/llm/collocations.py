"""Find the phrases of each language whose words keep company.

Phrases are runs of one to four words that no punctuation interrupts.  Each
batch hashes all of them at once: a phrase's fingerprint is a polynomial in its
words' hashes, taken as a difference of prefix sums (Rabin and Karp).  Spark adds
up fingerprints, each with its number of occurrences and the documents that hold
the first and last one.  A long phrase can't be frequent unless its pairs are, so
phrases of three and four words are counted in a second scan, where a bitmap of
fixed size already rules most of them out.

Only frequent phrases are ever read as text, at both of their occurrences.  Should
two texts share a fingerprint, everything is counted anew with another seed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import in_slots, slot_bitmap, stored, texts_of
from tidemark.llm.words import Words, mix, runs, words

LONGEST = 4
NO_LANGUAGE = "und"
#: A fingerprint's last bits hold its number of words; that of no words counts a language's words.
_SIZE_BITS = 3
_HELD = 1 << 21
_BASE = 0xD1342543DE82EF95

#: Lower-cases A-Z and ends lines at all marks that end a phrase: . , ; : ! ? and line or page breaks.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[ord(c) for c in ".,;:!?\n\v\f\r"]] = 10


def _folded(texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    data = _FOLD[np.frombuffer(data, np.uint8)] if data is not None else np.zeros(0, np.uint8)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(data)], offset=texts.offset)


def _language_hashes(languages: pa.Array, seed: int) -> np.ndarray:
    """One for each row; a missing language is one of its own."""
    coded = pc.fill_null(languages.cast(pa.string()), NO_LANGUAGE).dictionary_encode()
    hashes = [int.from_bytes(hashlib.blake2b(f"{seed} {x}".encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()]
    return np.array(hashes, np.uint64)[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.uint64)


def _marked(hashes: np.ndarray, size: int) -> np.ndarray:
    low = np.uint64((1 << _SIZE_BITS) - 1)
    return (mix(hashes + np.uint64(size)) & ~low) | np.uint64(size)


class Phrases:
    """Fingerprints of the phrases that start at each word of some texts."""

    def __init__(self, w: Words, language: np.ndarray):
        self.language = language[w.first : w.first + w.rows]
        self.row = w.row_of_word()
        n = len(w.hashes)
        power = np.full(n + 1, _BASE, np.uint64)
        back = np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        power[0] = back[0] = 1
        self.back = np.cumprod(back)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.hashes * np.cumprod(power)[:n])])
        self.piece = np.cumsum(w.data == 10)[w.starts] + self.row if n else np.zeros(0, np.int64)

    def starts(self, size: int) -> np.ndarray:
        """Whether a phrase of ``size`` words starts at each word."""
        n = len(self.piece)
        whole = np.zeros(n, bool)
        whole[: max(n - size + 1, 0)] = self.piece[size - 1 :] == self.piece[: max(n - size + 1, 0)]
        return whole

    def at(self, where: np.ndarray, size: int) -> np.ndarray:
        raw = (self.sums[where + size] - self.sums[where]) * self.back[where]
        return _marked(raw + self.language[self.row[where]], size)


def _counts(documents: DataFrame, least: int, seed: int, pairs: Broadcast | None) -> DataFrame:
    """Occurrences of short phrases or, where the frequent ``pairs`` are known, of long ones: those with at least ``least``."""

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def added() -> pa.RecordBatch:
            found, n, doc = (np.concatenate([x[i] for x in held]) for i in range(3))
            held.clear()
            order = np.argsort(found, kind="stable")
            begins = runs(found[order])[0]
            totals = np.add.reduceat(n[order], begins) if len(begins) else n
            columns = [found[order][begins].view(np.int64), totals, doc[order][begins]]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["phrase", "n", "doc"])

        for batch in batches:
            language = _language_hashes(batch.column("lang"), seed)
            ids = batch.column("doc").to_numpy()
            for w in words(_folded(batch.column("text")), lower=False):
                phrases, doc = Phrases(w, language), ids[w.first : w.first + w.rows]
                if pairs is None:
                    held.append((_marked(phrases.language, 0), np.diff(w.bounds), doc))
                    windows = {size: phrases.starts(size) for size in (1, 2)}
                else:
                    pair = np.flatnonzero(phrases.starts(2))
                    frequent = np.zeros(len(phrases.piece) + LONGEST, bool)
                    frequent[pair] = in_slots(pairs.value, phrases.at(pair, 2))
                    windows, whole = {}, frequent[: len(phrases.piece)]
                    for size in range(3, LONGEST + 1):
                        whole = whole & frequent[size - 2 : size - 2 + len(whole)]
                        windows[size] = whole
                for size, starts in windows.items():
                    where = np.flatnonzero(starts)
                    held.append((phrases.at(where, size), np.ones(len(where), np.int64), doc[phrases.row[where]]))
                if sum(len(x[0]) for x in held) > _HELD:
                    yield added()
        if held:
            yield added()

    rows = documents.mapInArrow(count_phrases, "phrase bigint, n bigint, doc bigint")
    sums = rows.groupBy("phrase").agg(F.sum("n").alias("n"), F.min("doc").alias("first"), F.max("doc").alias("last"))
    return sums.filter((F.col("n") >= least) | (_size("phrase") == 0))


def _size(phrase: str) -> Column:
    return F.col(phrase).bitwiseAND(F.lit((1 << _SIZE_BITS) - 1))


def _read(documents: DataFrame, frequent: DataFrame, seed: int) -> DataFrame:
    """The text of each frequent phrase of two words or more at its known occurrences, with the fingerprints of its parts.

    ``left`` and ``right`` are what each cut gives, and ``within`` all shorter phrases of two words or more in it.
    """
    known = frequent.filter(_size("phrase") > 1).select("phrase", F.explode(F.array_distinct(F.array("first", "last"))).alias("doc"))
    wanted = texts_of(documents, known, "doc").join(known.groupBy("doc").agg(F.collect_list("phrase").alias("phrases")), "doc")
    schema = "phrase bigint, lang string, text string, left array<bigint>, right array<bigint>, within array<bigint>"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many = lambda parts: pa.array(list(np.stack(parts, 1).view(np.int64)), pa.list_(pa.int64()))
        for batch in batches:
            language = _language_hashes(batch.column("lang"), seed)
            names = pc.fill_null(batch.column("lang"), NO_LANGUAGE)
            lists = batch.column("phrases")
            for w in words(_folded(batch.column("text")), lower=False):
                phrases = Phrases(w, language)
                asked = np.sort(pc.list_flatten(lists.slice(w.first, w.rows)).to_numpy().view(np.uint64))
                for size in range(2, LONGEST + 1):
                    where = np.flatnonzero(phrases.starts(size))
                    found = phrases.at(where, size)
                    where = where[asked[np.minimum(np.searchsorted(asked, found), len(asked) - 1)] == found]
                    found, one = np.unique(phrases.at(where, size), return_index=True)
                    where = where[one]
                    if not len(where):
                        continue
                    text = w.texts((where[:, None] + np.arange(size)).ravel())
                    cuts = range(1, size)
                    inner = [phrases.at(where + i, k) for k in range(2, size) for i in range(size - k + 1)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(found.view(np.int64)),
                            names.take(pa.array(phrases.row[where] + w.first)),
                            pa.array([" ".join(text[i : i + size]) for i in range(0, len(text), size)]),
                            many([phrases.at(where, k) for k in cuts]),
                            many([phrases.at(where + k, size - k) for k in cuts]),
                            many(inner) if inner else pa.array([[]] * len(where), pa.list_(pa.int64())),
                        ],
                        ["phrase", "lang", "text", "left", "right", "within"],
                    )

    return wanted.mapInArrow(read, schema)


def collocations(documents: DataFrame, least: int = 30, keep: int = 2000, covered: int = 80) -> DataFrame:
    """The ``keep`` best phrases of two to four words in each language.

    ``documents`` has ``doc_id``, ``text`` and ``lang``; other columns don't matter.  A
    phrase needs ``least`` occurrences.  Its score is 2,000,000 times these, divided by
    those of its two parts, at the cut where that is least.  A phrase is left out if a
    longer one that holds it has ``covered`` per cent of its occurrences or more.

    Missing texts are empty, a missing language is ``und``, repeated rows count each time,
    and no documents give no phrases.  Phrases with equal scores and counts are in the order of their bytes.
    """
    documents = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("doc"), "lang", "text")
    for seed in count():
        short = stored(_counts(documents, least, seed, None), "short-phrases")
        long = _counts(documents, least, seed, slot_bitmap(short.filter(_size("phrase") == 2), F.col("phrase")))
        frequent = stored(short.unionByName(long), "frequent-phrases")
        read = stored(_read(documents, frequent, seed), "phrase-texts")
        texts = read.groupBy("phrase").agg(F.min(F.struct("text", "lang", "left", "right", "within")).alias("one"), F.max(F.struct("text", "lang")).alias("other"))
        texts = stored(texts.join(frequent.select("phrase", F.col("n").alias("a")), "phrase").select("phrase", "a", "one.*", "other"), "phrases")
        if texts.filter((F.col("text") != F.col("other.text")) | (F.col("lang") != F.col("other.lang"))).isEmpty():
            break

    parts = frequent.select("phrase", "n")
    cuts = texts.select("phrase", "a", F.posexplode(F.arrays_zip("left", "right"))).select("phrase", "a", (F.col("pos") + 1).alias("words"), "col.*")
    cuts = cuts.join(parts.toDF("left", "l"), "left").join(parts.toDF("right", "r"), "right")
    exact = lambda column: F.col(column).cast("decimal(20,0)")
    cuts = cuts.withColumns({"a": exact("a"), "whole": exact("l") + exact("r")}).withColumn("score", F.expr("2000000 * a div whole"))
    best = cuts.groupBy("phrase").agg(F.min(F.struct("score", "words", "l", "r")).alias("cut"))
    longer = texts.select(F.explode("within").alias("phrase"), F.col("a").alias("longer")).groupBy("phrase").agg(F.max("longer").alias("longer"))
    kept = texts.join(longer, "phrase", "left").filter(F.col("longer").isNull() | (100 * exact("longer") < covered * exact("a")))
    kept = kept.join(best, "phrase").select("lang", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    kept = kept.withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= keep)
    return kept.join(F.broadcast(_word_totals(documents, frequent, seed)), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _word_totals(documents: DataFrame, frequent: DataFrame, seed: int) -> DataFrame:
    """How many words each language has: one row for a language."""

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = _marked(_language_hashes(batch.column("lang"), seed), 0).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(total)], ["lang", "phrase"])

    languages = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang")).distinct()
    return languages.mapInArrow(named, "lang string, phrase bigint").join(frequent, "phrase").select("lang", "n")


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the phrases of each language in ``documents`` by how much their words keep company."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
