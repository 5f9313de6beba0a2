"""Link documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more, exactly.

Hashing deals all possible shingles into segments, which splits every set into parts.
Two sets that may differ in ``h`` shingles at most, but are dealt into ``h + 1`` segments,
agree in a whole part; they are candidates if they have a part in common.  ``h`` follows
from the sizes, so there is one way of dealing for each band of sizes, and a set takes
part in those of its own band and the one below.

Parts made of passages that many documents share would bring too many together.  A set
may pass over some of those: a few segments are also indexed with each one shingle left
out, and agreeing there but for one shingle counts for two.  Each set picks the segments
that promise the fewest candidates, going by how many documents share their shingles.

All candidates are then compared by a sketch that bounds their difference from below,
and what remains by the texts themselves.  Most meet the most typical member of their
part first; only groups that stay apart are compared further, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import in_slots, map_columns, slot_bitmap, stored, texts_of
from tidemark.llm.near_copies import components
from tidemark.llm.words import Words, mix, runs, words

SHINGLE = 4
SIMILAR = 85  # per cent
#: One segment in so many is indexed with each shingle left out.
RESERVE = 16
#: Parts that more than this share of all documents may have are dealt out by document, too.
HOT = 0.005
BLOCK = 500
_SKETCH = 512
_COUNT_BITS, _PIECE_BITS = 18, 10


def shingle_sets(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every distinct shingle, in this order; a text of fewer words has one shingle, one without words none."""
    n = np.diff(w.bounds)
    sizes = np.where(n > 0, np.maximum(n - SHINGLE + 1, 1), 0)
    row = np.repeat(np.arange(w.rows), sizes)
    first = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + w.bounds[row]
    padded = np.concatenate([w.hashes, np.zeros(SHINGLE, np.uint64)])
    found = np.zeros(len(row), np.uint64)
    for i in range(SHINGLE):
        found = mix(found * np.uint64(31) + np.where(first + i < w.bounds[row + 1], padded[first + i], np.uint64(7)))
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    return row[new], found[new]


class Bands:
    """Sizes of sets, in bands so narrow that linked sets are in the same or neighbouring ones."""

    def __init__(self, largest: int):
        least = [1]
        while least[-1] <= largest:
            least.append(least[-1] * 100 // SIMILAR + 1)
        self.least = np.array(least)
        #: How many shingles linked sets may differ in if the smaller one is in this band.
        self.differ = (self.least[1:] - 1) * (100 - SIMILAR) // SIMILAR
        self.segments = self.differ + 1
        self.reserve = np.where(self.differ > 0, -(-self.segments // RESERVE), 0)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.least, sizes, "right") - 1


def _wide_sketch(found: np.ndarray) -> np.ndarray | None:
    """A sketch of at least a bit for each shingle, a power of two, for sets that would fill the common one."""
    if len(found) < 2 * _SKETCH:
        return None
    bits = 1 << (len(found) - 1).bit_length()
    odd = np.bincount((found % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(documents: DataFrame) -> DataFrame:
    """Size, two sums that tell sets apart, and a sketch for each document.

    The rows without a size count documents by a few bits of their shingles' hashes, in pieces of a table of fixed size.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _COUNT_BITS, np.int32)
        types = {"doc_id": pa.int64(), "n": pa.int64(), "sum": pa.int64(), "other_sum": pa.int64(), "sketch": pa.list_(pa.int64()), "wide": pa.list_(pa.int64()), "piece": pa.int32(), "counts": pa.binary()}

        def rows(how_many: int, /, **columns: object) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(columns[c], t) if c in columns else pa.nulls(how_many, t) for c, t in types.items()], list(types))

        for batch in batches:
            for w in words(batch.column("text")):
                row, found = shingle_sets(w)
                counts += np.bincount((found >> np.uint64(64 - _COUNT_BITS)).astype(np.int64), minlength=len(counts)).astype(np.int32)
                ends = np.searchsorted(row, np.arange(w.rows + 1))
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)])[ends] for x in (found, mix(found))]
                odd = np.bincount(row * _SKETCH + (found % np.uint64(_SKETCH)).astype(np.int64), minlength=w.rows * _SKETCH) & 1
                sketch = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(w.rows, -1)
                sums = [np.diff(x).view(np.int64) for x in sums]
                wide = [_wide_sketch(found[i:j]) for i, j in zip(ends[:-1], ends[1:], strict=True)]
                ids = batch.column("doc_id").slice(w.first, w.rows)
                yield rows(w.rows, doc_id=ids, n=np.diff(ends), sum=sums[0], other_sum=sums[1], sketch=list(sketch), wide=wide)
        pieces = counts.reshape(-1, 1 << _PIECE_BITS)
        some = np.flatnonzero(pieces.any(1))
        yield rows(len(some), piece=some, counts=[pieces[i].tobytes() for i in some])

    return documents.mapInArrow(read, "doc_id bigint, n bigint, sum bigint, other_sum bigint, sketch array<bigint>, wide array<bigint>, piece int, counts binary")


def _popularity(sets: DataFrame) -> np.ndarray:
    """For each value of the leading bits of a hash, how many documents have such shingles: a table of 2 MB."""

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(1 << _PIECE_BITS, np.int64)
        for counts in table.column("counts"):
            total += np.frombuffer(counts.as_py(), np.int32)
        return pa.table({"piece": table.column("piece")[:1], "total": pa.array([total.tobytes()], pa.binary())})

    pieces = sets.filter(F.col("piece").isNotNull()).select("piece", "counts").groupBy("piece").applyInArrow(add, "piece int, total binary")
    popular = np.zeros((1 << (_COUNT_BITS - _PIECE_BITS), 1 << _PIECE_BITS), np.int64)
    for piece, total in zip(*pieces.toArrow().to_pydict().values(), strict=True):
        popular[piece] = np.frombuffer(total, np.int64)
    return popular.ravel()


def _levels(cost: np.ndarray, cost_but_one: np.ndarray, needed: int) -> np.ndarray:
    """How near sets must be in each segment to become candidates: 1 but for one shingle, 0 equal, -1 not looked at.

    The levels, each plus one, add up to ``needed``, at the least cost.  The first segments are those that allow level 1.
    """
    taken = np.argsort(np.concatenate([cost, cost_but_one]), kind="stable")[:needed]
    level = np.full(len(cost), -1)
    np.add.at(level, np.where(taken < len(cost), taken, taken - len(cost)), 1)
    return level


def parts(row: np.ndarray, found: np.ndarray, rows: int, bands: Bands, lower: int, popular: np.ndarray, n_docs: int) -> tuple[np.ndarray, ...]:
    """Keys under which sets are indexed, by the segments of the band ``lower`` bands below their own: text, key, level, whether a shingle is left out, cost."""
    sizes = np.bincount(row, minlength=rows)
    band = bands.of(sizes) - lower
    inside = (band >= 0)[row] & (sizes > 0)[row]
    row, found, band = row[inside], found[inside], np.where(sizes > 0, band, -1)
    m = np.where(band >= 0, bands.segments[band], 0)
    reserve = np.where(band >= 0, bands.reserve[band], 0)
    base = np.cumsum(m) - m
    number = ((found >> np.uint64(32)) * m[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    segment = base[row] + number  # ascending, as shingles are sorted by their hashes
    starts, lengths = runs(segment)
    present = segment[starts]
    owner = np.repeat(np.arange(rows), m)
    content = np.zeros(len(owner), np.uint64)
    cost = np.full(len(owner), n_docs)
    but_one = np.full(len(owner), n_docs)
    if len(starts):
        content[present] = np.add.reduceat(mix(found), starts)
        often = popular[(found >> np.uint64(64 - _COUNT_BITS)).astype(np.int64)]
        usual = 3 * popular.mean() + 10
        often = np.where(often > usual, often, 0)
        least = np.minimum.reduceat(often, starts)
        others = often.copy()
        is_least = np.flatnonzero(often == np.repeat(least, lengths))
        others[is_least[np.unique(segment[is_least], return_index=True)[1]]] = n_docs
        cost[present] = least
        but_one[present] = np.minimum((lengths - 1) * least + np.minimum.reduceat(others, starts), n_docs)

    level = np.zeros(len(owner), np.int64)
    for i in np.unique(owner[cost > 0]):
        at = slice(base[i], base[i] + m[i])
        level[at] = _levels(cost[at], but_one[at][: reserve[i]], bands.segments[band[i]])

    place = mix(band.astype(np.uint64)[owner] * np.uint64(1 << 32) + (np.arange(len(owner)) - base[owner]).astype(np.uint64) + np.uint64(1))
    fewer = np.flatnonzero(number < reserve[row])
    at = segment[fewer]
    key = mix(np.concatenate([content, content[at] - mix(found[fewer])]) + np.concatenate([place, place[at]]))
    left_out = np.arange(len(key)) >= len(owner)
    every = np.concatenate([np.arange(len(owner)), at])
    return owner[every], key, level[every], left_out, cost[every]


def _index(documents: DataFrame, distinct: Broadcast, popular: Broadcast, bands: Bands, n_docs: int) -> DataFrame:
    """All parts that documents may share: ``key``, ``doc_id``, ``typical`` and ``level``, plus 4 where a shingle is left out and 8 for hot parts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_slots(distinct.value, batch.column("hash").to_numpy())))
            ids = batch.column("doc_id").to_numpy()
            for w in words(batch.column("text")):
                row, found = shingle_sets(w)
                often = popular.value[(found >> np.uint64(64 - _COUNT_BITS)).astype(np.int64)]
                mean = np.bincount(row, often, w.rows) / np.maximum(np.bincount(row, minlength=w.rows), 1)
                for lower in (0, 1):
                    owner, key, level, left_out, cost = parts(row, found, w.rows, bands, lower, popular.value, n_docs)
                    kind = level + 1 + 4 * left_out + 8 * (cost > HOT * n_docs)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), pa.array(ids[w.first + owner]), pa.array(mean[owner].astype(np.int32)), pa.array(kind.astype(np.int8))],
                        ["key", "doc_id", "typical", "kind"],
                    )

    rows = documents.filter("doc_id is not null").select("doc_id", "text", F.xxhash64("doc_id").alias("hash"))
    return rows.mapInArrow(read, "key bigint, doc_id bigint, typical int, kind tinyint")


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those whose key others have too, and all hot ones, which lie in several tasks."""
    last, follows = None, False  # whether the last row has the key of the one before it
    for batch in batches:
        if last is not None:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        key, hot = batch.column("key").to_numpy(), batch.column("kind").to_numpy() >= 8
        same = np.concatenate([[follows], key[1:] == key[:-1]])
        keep = hot[:-1] | same[:-1] | same[1:]
        last, follows = batch.slice(len(key) - 1), bool(same[-1])
        yield batch.slice(0, len(key) - 1).filter(pa.array(keep))
    if last is not None and (follows or last.column("kind")[0].as_py() >= 8):
        yield last


def _may_link(a: str, b: str) -> Column:
    """Whether the sketches of two sets allow them to be linked: no two sets differ in fewer shingles than their sketches in bits."""
    differ = F.lit(0)
    for i in range(_SKETCH // 64):
        differ = differ + F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i]))
    room = (100 - SIMILAR) * (F.col(f"{a}.n") + F.col(f"{b}.n"))
    return ((100 + SIMILAR) * F.abs(F.col(f"{a}.n") - F.col(f"{b}.n")) <= room) & ((100 + SIMILAR) * differ <= room)


def _may_link_widely(a: str, b: str) -> Column:
    """The same by the wide sketches, where both sets have one; the wider of two is folded to the width of the other."""
    wide = [F.col(f"{x}.wide") for x in (a, b)]
    sizes = [F.coalesce(F.size(x), F.lit(0)) for x in wide]
    words = F.least(*sizes)

    def differ(i: Column) -> Column:
        folded = [F.get(x, i).bitwiseXOR(F.when(n > words, F.get(x, i + words)).otherwise(F.lit(0))) for x, n in zip(wide, sizes, strict=True)]
        return F.bit_count(folded[0].bitwiseXOR(folded[1]))

    total = F.aggregate(F.sequence(F.lit(0), words - 1), F.lit(0), lambda sum_, i: sum_ + differ(i))
    room = (100 - SIMILAR) * (F.col(f"{a}.n") + F.col(f"{b}.n"))
    return F.when(words > 0, (100 + SIMILAR) * total <= room).otherwise(True)


def _linked(pairs: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar enough; few others get as far as that."""
    pairs = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").filter(_may_link("x", "y") & _may_link_widely("x", "y"))
    pairs = stored(pairs.select("a", "b"), "pairs")
    texts = texts_of(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for w in words(texts):
            row, found = shingle_sets(w)
            ends = np.searchsorted(row, np.arange(w.rows + 1))
            yield from (found[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True))

    def compare(batch: pa.RecordBatch) -> list[pa.Array]:
        linked = []
        for a, b in zip(sets(batch.column("text_a")), sets(batch.column("text_b")), strict=True):
            common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            linked.append(100 * common >= SIMILAR * (len(a) + len(b) - common))
        return [pa.array(linked, pa.bool_())]

    return map_columns(both, ["a", "b"], {"linked": "boolean"}, compare).filter("linked").select("a", "b")


def _apart(members: DataFrame) -> DataFrame:
    """Pairs of a part's members in different groups that may link, dealt so that each meets some ``BLOCK`` others in one place."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    one = F.struct("doc_id", "class_id", "n", "sketch", (F.col("kind") % 4 - 1).alias("level"), F.col("kind").bitwiseAND(F.lit(4).cast("tinyint")).alias("left_out"))
    left = members.select("key", F.pmod(F.xxhash64("doc_id"), blocks).cast("int").alias("block"), one.alias("x"))
    right = members.select(F.col("key").alias("its_key"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("its_block"), one.alias("y"))
    left_out = F.col("x.left_out") + F.col("y.left_out")
    near = (left_out <= 4) & (F.greatest("x.level", "y.level") >= F.when(left_out > 0, 1).otherwise(0))
    together = (F.col("key") == F.col("its_key")) & (F.col("block") == F.col("its_block"))
    pairs = left.join(right, together & (F.col("x.class_id") < F.col("y.class_id")) & near & _may_link("x", "y"))
    return pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def link_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID that links lead to, for every row of ``documents``.

    Missing and empty texts have no shingles and link with nothing; texts of fewer than four words are one shingle.
    Rows that repeat an ID should have the same text.  Rows without an ID are in the group of those with equal shingles, if any.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sets = stored(_sets(documents), "shingle-sets")
    own = sets.filter(F.col("n").isNotNull()).drop("piece", "counts")
    same = ["n", "sum", "other_sum"]
    distinct = stored(own.filter("n > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "distinct-sets")
    n_docs, largest = own.count(), distinct.agg(F.max("n")).first()[0] or 0
    context = documents.sparkSession.sparkContext

    index = _index(documents, slot_bitmap(distinct, F.xxhash64("first")), context.broadcast(_popularity(sets)), Bands(largest), n_docs)
    salt = F.when(F.col("kind") >= 8, F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    index = stored(index.repartition("key", salt).sortWithinPartitions("key").mapInArrow(_repeated, index.schema), "shared-parts")

    sketches = own.select("doc_id", F.struct("n", "sketch", "wide").alias("set"))
    middle = index.groupBy("key").agg(F.max_by("doc_id", "typical").alias("other"))
    pairs = index.select("key", "doc_id").join(middle, "key").filter("doc_id <> other")
    pairs = pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
    links = stored(_linked(pairs, sketches, documents), "links")
    found = components(links)

    members = index.join(found, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    split = members.groupBy("key").agg(F.count("*").alias("members"), F.min("class_id").alias("least"), F.max("class_id").alias("most"))
    split = split.filter("members > 2 and least < most").select("key", "members")  # two have met already
    members = stored(members.join(split, "key").join(sketches, "doc_id").select("*", "set.n", "set.sketch"), "parts-apart")
    more = stored(_linked(_apart(members), sketches, documents), "links-apart")
    if not more.isEmpty():
        found = components(links.unionByName(more))

    groups = distinct.join(found.withColumnRenamed("doc_id", "first"), "first", "left").select(*same, F.coalesce("class_id", "first").alias("component_id"))
    return own.join(groups, same, "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def shingle_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the group of linked documents that each of ``documents`` belongs to."""
    return link_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
