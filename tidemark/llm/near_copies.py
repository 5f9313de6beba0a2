"""Group near copies: documents whose weighted Jaccard similarity is 0.8 or more.

A document is the bag of its five-word shingles, weighted by TF-IDF.  Improved
consistent weighted sampling (Ioffe, 2010) draws samples that two documents
share with exactly the probability of their weighted Jaccard similarity; bands
of samples bring candidates together, whose true similarity is then computed
from the texts.  Linked documents form a group.

The inverse document frequency levels off at one per cent of the documents:
rarer shingles all weigh the same.  Hence only frequent ones need counting.
There are at most 100 times the mean number of shingles per document of them,
whatever the corpus.  A first pass counts shingles by a few bits of their hash, in a
table of fixed size; those in slots that aren't frequent can't be so themselves, and
Spark counts the others one by one.

Equal texts are reduced to one beforehand.  Members of a band first meet their
neighbour in the order of all samples and the band's centre, the member that shares
its bands with most documents: the original, where the others are edits of it.  That
joins most of them.  In bands where groups remain apart, every member outside the
largest group is then compared with all members, in blocks of bounded size: products
of matrices give the exact similarities of a whole block, of which only the links that
join groups leave the task.

Null and empty texts are copies of each other; texts of fewer than five words
are a single shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import map_columns, stored
from tidemark.llm.words import Words, mix, runs, words

SHINGLE = 5
BANDS, ROWS = 12, 3
SIMILAR = 0.8
FREQUENT = 0.01
#: Of 32 samples.  Pairs with fewer wait for the comparison in blocks.
LEAST_AGREEING = 14
#: Documents and words in one side of a block.
BLOCK, BLOCK_WORDS = 500, 1 << 20
_TABLE_BITS = 16
_SLOT_BITS, _PIECE_BITS = 18, 10

_RNG = np.random.default_rng(5)
_R = _RNG.gamma(2, 1, 1 << _TABLE_BITS).astype(np.float32)
_LOG_C = np.log(_RNG.gamma(2, 1, 1 << _TABLE_BITS)).astype(np.float32)
_BETA = _RNG.random(1 << _TABLE_BITS).astype(np.float32)
_SEEDS = _RNG.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of every distinct shingle, ordered by text and hash."""
    n = np.diff(w.bounds)
    sizes = np.maximum(n - SHINGLE + 1, 1)
    row = np.repeat(np.arange(w.rows), sizes)
    first = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + w.bounds[row]
    padded = np.concatenate([w.hashes, np.zeros(SHINGLE, np.uint64)])
    found = np.zeros(len(row), np.uint64)
    for i in range(SHINGLE):
        found = mix(found * np.uint64(31) + np.where(first + i < w.bounds[row + 1], padded[first + i], np.uint64(7)))
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    starts, counts = runs(found)
    edges = np.flatnonzero(row[1:] != row[:-1]) + 1  # equal shingles of neighbouring texts are two
    if len(edges):
        starts = np.union1d(starts, edges)
        counts = np.diff(np.append(starts, len(found)))
    return row[starts], found[starts], counts


def frequent_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in more than ``FREQUENT`` of the documents, sorted, with their document frequency as a share."""

    slot = lambda found: (found >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
    texts, n = documents.select("text"), documents.count()

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _SLOT_BITS, np.int64)
        for batch in batches:
            for w in words(batch.column("text")):
                counts += np.bincount(slot(shingles(w)[1]), minlength=len(counts))
        pieces = [x.tobytes() for x in counts.reshape(-1, 1 << _PIECE_BITS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.binary())], ["piece", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(1 << _PIECE_BITS, np.int64)
        for counts in table.column("counts"):
            total += np.frombuffer(counts.as_py(), np.int64)
        return pa.table({"piece": table.column("piece")[:1], "often": pa.array([np.packbits(total > FREQUENT * n).tobytes()], pa.binary())})

    slots = texts.mapInArrow(count_slots, "piece int, counts binary").groupBy("piece").applyInArrow(add, "piece int, often binary")
    pieces = slots.toArrow().sort_by("piece").column("often").to_pylist()
    if not pieces:
        return np.zeros(0, np.uint64), np.zeros(0)
    often = np.unpackbits(np.frombuffer(b"".join(pieces), np.uint8)).astype(bool)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["shingle", "n"])

        for batch in batches:
            for w in words(batch.column("text")):
                found = shingles(w)[1]
                held.append(found[often[slot(found)]])
                if sum(map(len, held)) > 1 << 21:
                    yield counted()
        yield counted()

    counts = texts.mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.filter(F.col("n") > FREQUENT * n).toArrow()
    hashes, share = rows.column(0).to_numpy().view(np.uint64), rows.column(1).to_numpy() / n
    order = np.argsort(hashes)
    return hashes[order], share[order]


def weights(found: np.ndarray, counts: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """TF-IDF of shingles."""
    rarity = np.full(len(found), 1 - np.log(FREQUENT))
    hashes, share = frequent
    if len(hashes):
        at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
        known = hashes[at] == found
        rarity[known] = 1 - np.log(share[at[known]])
    return counts * rarity


def signatures(starts: np.ndarray, found: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each text, whose shingles begin at ``starts``, one consistent weighted sample per seed, as hashes."""
    log_w, out = np.log(weight).astype(np.float32), np.empty((len(starts), len(_SEEDS)), np.uint64)
    text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(found))))
    for k, seed in enumerate(_SEEDS):
        at = ((found * seed) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        r, beta = _R[at], _BETA[at]
        step = np.floor(log_w / r + beta)
        value = _LOG_C[at] - r * (step - beta + 1)
        best = np.flatnonzero(value == np.minimum.reduceat(value, starts)[text])
        best = best[np.lexsort((found[best], text[best]))]  # of shingles that share random numbers, the least hash
        best = best[runs(text[best])[0]]
        out[:, k] = mix(found[best] + step[best].astype(np.int64).view(np.uint64))
    return out


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags of sorted distinct shingles with weights."""
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    shared = b[0][at] == a[0]
    low = np.minimum(a[1][shared], b[1][at[shared]]).sum()
    return round(float(low / (a[1].sum() + b[1].sum() - low)), 9)


def _bags(texts: pa.Array, frequent: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for w in words(texts):
        row, found, counts = shingles(w)
        weight = weights(found, counts, frequent)
        ends = np.searchsorted(row, np.arange(w.rows + 1))
        yield from ((found[i:j], weight[i:j]) for i, j in zip(ends[:-1], ends[1:], strict=True))


def _only(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` without most that ``ids`` doesn't name, so that a join need not move their texts.

    A bitmap of fixed size remembers the IDs' hashes; it never drops a named one.
    """
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(1 << 22)).cast("int")
    named = np.zeros(1 << 22, bool)
    named[ids.select(slot("doc_id").alias("slot")).distinct().toArrow().column(0).to_numpy()] = True
    bitmap = documents.sparkSession.sparkContext.broadcast(np.packbits(named))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("slot").to_numpy()
            yield batch.filter(pa.array((bitmap.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool))).select(["doc_id", "text"])

    rows = documents.select("doc_id", "text", slot("doc_id").alias("slot"))
    return rows.mapInArrow(run, rows.drop("slot").schema)


def _agree(a: str, b: str) -> Column:
    """Whether enough samples of two documents are equal; each sample is a byte in an array of four numbers."""
    differ = F.lit(0)
    for i in range(4):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        for bits in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, bits))
        differ = differ + F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))
    return differ <= 32 - LEAST_AGREEING


def _near(pairs: DataFrame, documents: DataFrame, frequent: Broadcast) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are near copies."""
    texts = _only(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    both = pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
    both = both.join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")

    def compare(batch: pa.RecordBatch) -> list[pa.Array]:
        sides = zip(_bags(batch.column("text_a"), frequent.value), _bags(batch.column("text_b"), frequent.value), strict=True)
        return [pa.array([similarity(a, b) for a, b in sides], pa.float64())]

    return map_columns(both, ["a", "b"], {"similarity": "double"}, compare).filter(F.col("similarity") >= SIMILAR).select("a", "b")


def _central_pairs(member: DataFrame) -> DataFrame:
    """Each member with its neighbour and with the most central member of its band."""
    other = F.struct("doc_id", "samples")
    centre = member.groupBy("band").agg(F.max(F.struct("shared", F.xxhash64("doc_id").alias("tie"), other.alias("other"))).alias("centre"))
    part = F.pmod(F.shiftrightunsigned(F.col("samples")[0], 48), F.lit(256))  # neighbours share their first samples
    beside = F.lag(other).over(Window.partitionBy("band", part).orderBy("samples", "doc_id"))
    pairs = member.join(centre.select("band", "centre.other"), "band").select("doc_id", "samples", "other")
    pairs = pairs.unionByName(member.select("doc_id", "samples", beside.alias("other")))
    pairs = pairs.filter((F.col("doc_id") != F.col("other.doc_id")) & _agree("samples", "other.samples"))
    return pairs.select(F.greatest("doc_id", "other.doc_id").alias("a"), F.least("doc_id", "other.doc_id").alias("b")).distinct()


def _blocks(member: DataFrame) -> DataFrame:
    """Members of bands that hold several groups, dealt so that each one outside a band's largest group meets all others.

    In the block ``band``, ``i``, ``j``, those with ``outside`` are to be compared with those without.
    """
    who = F.xxhash64("doc_id")
    groups = member.groupBy("band", "class_id").agg(
        F.count("*").alias("n"), F.sum("size").alias("size"), F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.bit_xor(who).alias("all")
    )
    bands = groups.groupBy("band").agg(
        F.max(F.struct("n", "size", "class_id")).alias("main"),
        F.struct(F.sum("n").alias("n"), F.sum("size").alias("size"), F.min("least"), F.max("most"), F.bit_xor("all")).alias("members"),
    )
    bands = bands.filter("main.n < members.n").groupBy("members").agg(F.max(F.struct("band", "main")).alias("one"))  # the same members meet once
    parts = lambda n, size: F.ceil(F.greatest(n / BLOCK, size / BLOCK_WORDS)).cast("int")
    rows, columns = parts(F.col("members.n") - F.col("one.main.n"), F.col("members.size") - F.col("one.main.size")), parts(F.col("members.n"), F.col("members.size"))
    bands = bands.select("one.band", F.col("one.main.class_id").alias("main"), F.greatest(rows, F.lit(1)).alias("rows"), F.greatest(columns, F.lit(1)).alias("columns"))
    member = member.join(bands, "band")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = lambda n: F.pmod(who, F.col(n)).cast("int")
    outside = member.filter("class_id <> main").select("band", dealt("rows").alias("i"), every("columns").alias("j"), F.lit(True).alias("outside"), "doc_id")
    return outside.unionByName(member.select("band", every("rows").alias("i"), dealt("columns").alias("j"), F.lit(False).alias("outside"), "doc_id"))


def _similarities(texts: pa.Array, outside: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Weighted Jaccard similarity of each text in ``outside`` to each of the others.

    The n-th occurrence of a shingle is an element of its own, so what two bags share is a product of 0-1 vectors.
    """
    rows, elements, rarities = [], [], []
    for w in words(texts):
        row, found, counts = shingles(w)
        rarity = weights(found, np.ones(len(found)), frequent)
        each = np.repeat(np.arange(len(found)), counts)
        nth = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
        rows.append(w.first + row[each])
        elements.append(mix(found[each] + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        rarities.append(rarity[each])
    row, rarity = np.concatenate(rows), np.concatenate(rarities)
    total = np.bincount(row, rarity, len(texts))
    _, element = np.unique(np.concatenate(elements), return_inverse=True)
    side = outside[row]
    both = (np.bincount(element[side], minlength=element.max() + 1) > 0) & (np.bincount(element[~side], minlength=element.max() + 1) > 0)
    keep = both[element]
    row, rarity, side, element = row[keep], rarity[keep], side[keep], (np.cumsum(both) - 1)[element[keep]]
    order = np.argsort(element, kind="stable")
    row, rarity, side, element = row[order], rarity[order], side[order], element[order]

    place = np.where(outside, np.cumsum(outside), np.cumsum(~outside)) - 1
    shared, width = np.zeros((outside.sum(), (~outside).sum())), 4096
    for first in range(0, int(both.sum()), width):
        at = slice(*np.searchsorted(element, [first, first + width]))
        a, b = np.zeros((shared.shape[0], width)), np.zeros((shared.shape[1], width))
        one = side[at]
        a[place[row[at][one]], element[at][one] - first] = rarity[at][one]
        b[place[row[at][~one]], element[at][~one] - first] = 1
        shared += a @ b.T
    return np.round(shared / (total[outside][:, None] + total[~outside] - shared), 9)


def _joined(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and column of a table of links, the first column that links lead to; rows without links have none (-1)."""
    none = linked.shape[1]
    column = np.arange(none)
    while True:
        row = np.where(linked, column, none).min(axis=1, initial=none)
        new = np.minimum(column, np.where(linked, row[:, None], none).min(axis=0, initial=none))
        if (new == column).all():
            return np.where(row < none, row, -1), column
        column = new


def _near_in_blocks(blocks: DataFrame, documents: DataFrame, frequent: Broadcast) -> DataFrame:
    """Pairs ``a``, ``b`` that join all documents which near copies within a block join."""

    def compare(block: pa.Table) -> pa.Table:
        ids, outside = block.column("doc_id").combine_chunks(), block.column("outside").to_numpy()
        row, column = _joined(_similarities(block.column("text"), outside, frequent.value) >= SIMILAR)
        own, others = np.flatnonzero(outside), np.flatnonzero(~outside)
        a, b = np.concatenate([own[row >= 0], others]), others[np.concatenate([row[row >= 0], column])]
        pairs = pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})
        return pairs.filter(pc.not_equal(pairs["a"], pairs["b"]))

    texts = _only(documents, blocks.select("doc_id"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return blocks.join(texts, "doc_id").groupBy("band", "i", "j").applyInArrow(compare, f"a {kind}, b {kind}").distinct()


def classes(documents: DataFrame, distinct: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest ID of its group, for those documents named in ``distinct`` that have near copies there."""
    documents = documents.select("doc_id", "text")
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents))

    def sign(batch: pa.RecordBatch) -> list[pa.Array]:
        keys, agreeing, sizes = [], [], []
        for w in words(batch.column("text")):
            row, found, counts = shingles(w)
            samples = signatures(np.searchsorted(row, np.arange(w.rows)), found, weights(found, counts, frequent.value))
            band = np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                band = mix(band + samples[:, i::ROWS])
            keys += list(band.view(np.int64))
            agreeing += list(np.ascontiguousarray(samples[:, :32].astype(np.uint8)).view(">i8").astype(np.int64))
            sizes += list(np.diff(w.bounds))
        return [pa.array(keys, pa.list_(pa.int64())), pa.array(agreeing, pa.list_(pa.int64())), pa.array(sizes, pa.int64())]

    signed = map_columns(documents, ["doc_id"], {"bands": "array<bigint>", "samples": "array<bigint>", "size": "bigint"}, sign)
    signed = stored(signed, "signatures")
    signed = signed.join(distinct, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    member = stored(signed.select("doc_id", "samples", "size", F.explode("bands").alias("band")), "band-members")
    sizes = member.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    member = stored(member.join(sizes, "band"), "shared-bands")
    member = member.drop("n").join(member.groupBy("doc_id").agg(F.sum("n").alias("shared")), "doc_id")

    links = stored(_near(stored(_central_pairs(member), "pairs"), documents, frequent), "near-pairs")
    found = components(links)
    member = member.select("band", "doc_id", "size").join(found, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    more = stored(_near_in_blocks(stored(_blocks(member), "blocks"), documents, frequent), "near-in-blocks")
    return found if more.isEmpty() else components(links.unionByName(more))


def components(edges: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest ID that links lead to, for every document in ``edges`` (``a``, ``b``).

    Each round, every document adopts the smallest ID among its neighbours',
    and then its leader's leader, so long chains shorten by half each time.
    """
    edges = edges.select("a", "b")
    edges = stored(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    found = edges.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("doc_id"), F.least("a", "least").alias("class_id"))
    found = stored(found, "classes")
    while True:
        near = edges.join(found.withColumnRenamed("doc_id", "b"), "b").groupBy("a").agg(F.min("class_id").alias("near"))
        new = found.join(near.withColumnRenamed("a", "doc_id"), "doc_id").select("doc_id", F.col("class_id").alias("old"), F.least("class_id", "near").alias("class_id"))
        leader = new.select(F.col("doc_id").alias("class_id"), F.col("class_id").alias("leader"))
        new = new.join(leader, "class_id", "left").select("doc_id", "old", F.coalesce("leader", "class_id").alias("class_id"))
        new = stored(new, "classes")
        found = new.select("doc_id", "class_id")
        if new.filter("old <> class_id").isEmpty():
            return found


def grouped(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest ID of its group, for every row of ``documents``; equal texts always share a group."""
    own = documents.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    own = stored(own, "text-digests")
    one = stored(own.groupBy("digest").agg(F.min("doc_id").alias("first")), "distinct-texts")
    near = classes(documents, one.select(F.col("first").alias("doc_id"))).withColumnRenamed("doc_id", "first")
    one = one.join(near, "first", "left").select("digest", F.coalesce("class_id", "first").alias("class_id"))
    return own.join(one, "digest").select("doc_id", "class_id")


def without_near_copies(documents: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest ID, with the columns as they were.

    Rows without an ID can't be told apart and stay, as do repeated rows of a
    document that stays; drop exact copies first.
    """
    gone = grouped(documents).filter("doc_id <> class_id").select("doc_id").distinct()
    return documents.join(gone, "doc_id", "left_anti").select(*documents.columns)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the group of near copies that each document belongs to."""
    return grouped(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
