"""The trie of conversations that begin alike: what a cache of shared prefixes saves.

Equal conversations are counted once, and all are sorted by their turns, so those
that share a beginning are neighbours.  Each pair of neighbours is an edge as deep as
the beginning they share.  Taking the deepest edges first, a union-find merges ever
larger groups; each merger is the node where their conversations part.

Sorted conversations are dealt out in ranges, and each task builds the forest of its
own range.  Only nodes on the beginnings that two ranges share are incomplete: at most
one for each range and turn.  Spark adds these up, since every figure of a node is a
sum over ranges, or a minimum.

A conversation is held by its turns' digests and word counts, some 20 bytes for each
turn, in one task.  The IDs that end at a node pass through one hash in their order,
as a hash must read them, but are never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import stored
from tidemark.sources.store import materialize

_TURN = 16
_FIGURES = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and its turns in order: ``path``, a digest of role and text each, and ``n_words``.

    Missing turn numbers come first and ties are in the order of their digests; a missing role or text is empty.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn"),
        F.md5(F.concat(F.md5(role), text)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("n_words"),
    )
    turns = conversations.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.n_words").alias("n_words"))


def with_shared_openings(sequences: DataFrame, every: int = 20, lengths: int = 4) -> DataFrame:
    """Conversations that open as the last one whose ID is a multiple of ``every`` does, if there is one.

    The CRC-32 of an ID's decimal text, modulo ``lengths``, says how many turns are taken over.
    """
    of = F.col("conv_id") - F.pmod("conv_id", F.lit(every))
    taken = (F.crc32(F.col("conv_id").cast("string")) % lengths).cast("int")
    heads = sequences.filter(F.pmod("conv_id", F.lit(every)) == 0)
    heads = heads.select(F.col("conv_id").alias("opening"), *[F.slice(c, 1, lengths - 1).alias(f"first_{c}") for c in ("path", "n_words")])
    both = sequences.withColumns({"opening": of, "taken": taken}).join(heads, "opening", "left")

    def rebuilt(column: str) -> Column:
        rest = F.slice(column, F.col("taken") + 1, F.greatest(F.size(column) - F.col("taken"), F.lit(0)))
        return F.concat(F.coalesce(F.slice(f"first_{column}", 1, F.col("taken")), F.slice(column, 1, 0)), rest).alias(column)

    return both.select("conv_id", rebuilt("path"), rebuilt("n_words"))


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by path and ID: how many IDs each path has, the least of them, and the hash of all."""
    key, n, first, ids = None, 0, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for path, conv in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
            if path != key:
                done.append((n, first, ids.hexdigest()))
                key, n, first, ids = path, 0, conv, hashlib.sha256()
            ids.update(f",{conv}".encode() if n else str(conv).encode())
            n += 1
        yield _ended(done)
    yield _ended([(n, first, ids.hexdigest())])


def _ended(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*[x for x in done if x[0]], strict=True)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], ["n", "conv_id", "ends"])


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))
    return int(differ[0] if len(differ) else n) // _TURN


class Forest:
    """Where the sorted distinct ``paths`` of one range end or part.

    The first nodes are the ends of the paths, in order; the others are mergers.
    ``before`` and ``after`` are the paths next to the range, if there are any.
    """

    def __init__(self, paths: list[bytes], before: bytes | None, after: bytes | None):
        self.depth = [len(p) // _TURN for p in paths]
        self.path = list(range(len(paths)))  # one of those that lead through the node
        self.parent = [-1] * len(paths)
        self.children: list[list[int]] = [[] for _ in paths]
        self._merge([_shared(a, b) for a, b in zip(paths, paths[1:], strict=False)])
        self.upwards = sorted(range(len(self.depth)), key=lambda x: -self.depth[x])

        self.left = -1 if before is None else _shared(before, paths[0])
        self.right = -1 if after is None else _shared(paths[-1], after)
        self.on_left, self.on_right = self._above(0), self._above(len(paths) - 1)
        self.digests = [self._prefixes(paths[0], self.left), self._prefixes(paths[-1], self.right)]

    def _merge(self, edges: list[int]) -> None:
        leader, top = list(range(len(self.depth))), list(range(len(self.depth)))

        def find(i: int) -> int:
            while leader[i] != i:
                leader[i] = leader[leader[i]]
                i = leader[i]
            return i

        for i in sorted(range(len(edges)), key=lambda i: (-edges[i], i)):
            a, b = find(i), find(i + 1)
            node = top[a]
            if self.depth[node] > edges[i]:
                self.parent[node] = len(self.depth)
                self.depth.append(edges[i])
                self.path.append(self.path[node])
                self.parent.append(-1)
                self.children.append([node])
                node = len(self.depth) - 1
            self.parent[top[b]] = node
            self.children[node].append(top[b])
            leader[b], top[a] = a, node

    def _above(self, node: int) -> set[int]:
        found = set()
        while node >= 0:
            found.add(node)
            node = self.parent[node]
        return found

    @staticmethod
    def _prefixes(path: bytes, depth: int) -> list[bytes]:
        running, found = hashlib.md5(), []
        for d in range(depth + 1):
            found.append(running.digest())
            running.update(path[d * _TURN : (d + 1) * _TURN])
        return found

    def known(self, node: int, depth: int) -> bool:
        """Whether an earlier range also holds the prefix of this depth that leads to the node."""
        return depth <= self.left and node in self.on_left

    def digest(self, node: int, depth: int) -> bytes | None:
        """Of the prefix of this depth that leads to the node, if other ranges hold it too."""
        if self.known(node, depth):
            return self.digests[0][depth]
        return self.digests[1][depth] if depth <= self.right and node in self.on_right else None


def _nodes(rows: list[dict], before: bytes | None, after: bytes | None) -> list[list]:
    """Every node above the sorted ``rows`` of one range, with the digests of itself and its parent where other ranges hold these."""
    forest = Forest([r["path"] for r in rows], before, after)
    totals: dict[int, list[int]] = {}
    nodes, waiting = [], []
    for x in forest.upwards:
        depth, children = forest.depth[x], forest.children[x]
        ends = rows[x] if x < len(rows) else {"n": 0, "conv_id": rows[forest.path[x]]["conv_id"], "ends": None}
        below = [totals[c] for c in children]
        n = ends["n"] + sum(t[0] for t in below)
        first = min([ends["conv_id"], *(t[1] for t in below)])
        childless = not children and not (x == len(rows) - 1 and forest.right == depth)
        leaves, saved = childless + sum(t[2] for t in below), sum(t[3] for t in below)
        n_children = sum(not forest.known(c, depth + 1) for c in children)
        words, above, end = rows[forest.path[x]]["n_words"], forest.parent[x], ends["ends"]
        for d in range(depth, forest.depth[above] if above >= 0 else -1, -1):
            new = not forest.known(x, d)
            saved += (n - new) * words[d - 1] if d else 0
            up = above if above >= 0 and d - 1 == forest.depth[above] else x
            if up != x:
                waiting.append((len(nodes), up))
            nodes.append([first, d, first if d else None, n, n_children, leaves, saved, end, forest.digest(x, d), forest.digest(up, d - 1) if d else None])
            n_children, end = int(new), None
        totals[x] = [n, first, leaves, saved]
    for i, up in waiting:
        nodes[i][2] = totals[up][1]
    return nodes


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the ``sequences`` (see ``turn_sequences``), down from the empty one.

    A node's members are the conversations that begin so.  ``conv_id`` is the least of them and
    ``parent_conv_id`` that of the node one turn shorter; ``ends_sha256`` is the hash of the sorted
    IDs of those that end there.  ``saved_tokens`` counts the words that members needn't read
    again if each node's last text is kept once, over all nodes below and the node itself.

    Without conversations there are no nodes, not even the empty one.
    """
    spark = sequences.sparkSession
    paths = sequences.select("conv_id", F.unhex(F.array_join("path", "")).alias("path"), "n_words")
    paths = stored(paths, "turn-paths")
    keyed = paths.select(F.unhex(F.md5("path")).alias("key"), "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    distinct = keyed.mapInArrow(_ends, "n bigint, conv_id bigint, ends string").join(paths, "conv_id")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = materialize(distinct.repartitionByRange(ranges, "path").sortWithinPartitions("path"))

    edges = distinct.groupBy(F.spark_partition_id().alias("range")).agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = sorted((r["range"], bytes(r["first"]), bytes(r["last"])) for r in edges.collect())  # two paths for each task
    beside = {
        own[0]: (edges[i - 1][2] if i else None, edges[i + 1][1] if i + 1 < len(edges) else None) for i, own in enumerate(edges)
    }
    beside = spark.sparkContext.broadcast(beside)
    names = [c.split()[0] for c in _FIGURES.split(", ")]
    types = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary()]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if rows:
            columns = zip(*_nodes(rows, *beside.value[TaskContext.get().partitionId()]), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*names, "node", "parent"])

    nodes = stored(distinct.mapInArrow(build, f"{_FIGURES}, node binary, parent binary"), "trie-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.filter(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256"), F.max("parent").alias("parent")
    )
    merged = stored(merged.withColumn("parent_conv_id", F.lit(None).cast("bigint")), "shared-nodes")
    whole = nodes.filter(F.col("node").isNull()).unionByName(merged)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent"))
    found = whole.join(F.broadcast(parents), "parent", "left")  # at most one for each range and turn
    found = found.withColumns({"parent_conv_id": F.coalesce("shared_parent", "parent_conv_id"), "ends_sha256": F.coalesce("ends_sha256", F.lit(_NO_ENDS))})
    return found.select(*names)


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trie of all ``conversations``, each with the opening that it shares with others."""
    conversations = spark.read.parquet(f"{data_dir}/conversations.parquet")
    return prefix_trie(with_shared_openings(turn_sequences(conversations)))
