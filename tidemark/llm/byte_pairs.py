"""Byte-level BPE: texts to token IDs and back.

Spark splits texts into words by the vocabulary's pattern.  Most of a text is
words that come again, hence each task merges the distinct words of many texts
once, all at the same time: a word starts as single bytes, and in every round the
two neighbours with the lowest rank become one piece, the first ones if several
are equal.  Rounds go on until no word has neighbours that form a token.  Long
words are merged by a queue of their neighbours instead, so that their cost doesn't
grow with the square of the length.

Null texts count as empty and have no tokens.  Rows that repeat stay.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The published split pattern of the vocabulary; (?U) gives \\s all Unicode white space.
PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words that a task looks up together, distinct ones that it merges together, and bytes from which a word is a long one.
LOOKED_UP, MERGED, LONG = 1 << 21, 1 << 15, 128
_NONE = 2**31 - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks in a tiktoken vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


class BytePairs:
    """A vocabulary, which needs a token for every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        by_id = [b""] * (max(ranks.values()) + 1)
        pairs = {}
        for token, rank in ranks.items():
            by_id[rank] = token
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.tokens = pa.array(by_id, pa.binary())
        self.single = np.array([ranks[bytes([i])] for i in range(256)])
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([*map(pairs.get, self.pairs.tolist())], np.int64)

    @cached_property
    def _by_token(self) -> dict[bytes, int]:
        return {token: i for i, token in enumerate(self.tokens.to_pylist()) if token}

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of neighbouring pieces as one token."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NONE)

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token IDs of words of some bytes each, and how many each word has."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
        ids = self.single[np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
        home, size = offsets[:-1] - offsets[0], np.diff(offsets)
        merged, sizes, word = np.full(len(ids), -1), size.copy(), np.arange(len(words))
        rank = np.full(len(ids), _NONE)
        rank[:-1] = self._joined(ids[:-1], ids[1:])
        rank[home + size - 1] = _NONE
        while len(word):
            start = _bounds(size)[:-1]
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), start)
            best, at = best >> 32, best & 0xFFFFFFFF
            more = best < _NONE
            kept = np.repeat(more, size)
            if not more.all():
                over = ~more
                merged[np.repeat(home[word[over]] - _bounds(size[over])[:-1], size[over]) + np.arange(size[over].sum())] = ids[~kept]
                sizes[word[over]] = size[over]
            ids[at[more]] = best[more]
            kept[at[more] + 1] = False
            within, word, size = (at - start)[more], word[more], size[more] - 1
            ids, rank = ids[kept], rank[kept]
            start = _bounds(size)[:-1]
            at = start + within
            rank[at] = _NONE
            left = np.concatenate([at[within > 0] - 1, at[within < size - 1]])
            rank[left] = self._joined(ids[left], ids[left + 1])
        return merged[merged >= 0], sizes

    def _merge_long(self, word: bytes) -> list[int]:
        """The same for one word, by a queue of neighbours."""
        n, rank = len(word), self._by_token.get
        end, before = list(range(1, n + 1)), list(range(-1, n))  # of the piece that starts at a byte: its end, and where the one before starts
        queue = [(r, i, i + 2) for i in range(n - 1) if (r := rank(word[i : i + 2])) is not None]
        heapify(queue)
        while queue:
            _, start, stop = heappop(queue)
            middle = end[start]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of them has become part of another piece
            end[start], end[middle], before[stop] = stop, 0, start
            for a, b in ((before[start], stop), (start, end[stop] if stop < n else 0)):
                if a >= 0 and b and (r := rank(word[a:b])) is not None:
                    heappush(queue, (r, a, b))
        ids, start = [], 0
        while start < n:
            ids.append(rank(word[start : end[start]]))
            start = end[start]
        return ids

    def encode(self, words: pa.Array) -> pa.ListArray:
        """The token IDs of each word."""
        each = words.cast(pa.binary()).dictionary_encode()
        distinct = each.dictionary
        whole = pc.index_in(distinct, self.tokens)
        length = pc.binary_length(distinct).to_numpy()
        ids, sizes = whole.fill_null(0).to_numpy().copy(), np.ones(len(distinct), np.int64)
        new = whole.is_null().to_numpy(zero_copy_only=False)
        parts = []
        for wanted, merge in ((new & (length < LONG), self._merge), (new & (length >= LONG), self._merge_all_long)):
            which = np.flatnonzero(wanted)
            for a in range(0, len(which), MERGED):
                own = which[a : a + MERGED]
                found, sizes[own] = merge(distinct.take(pa.array(own)))
                parts.append((own, found))
        starts = _bounds(sizes)
        flat = np.empty(starts[-1], np.int32)
        flat[starts[:-1]] = ids
        for own, found in parts:
            flat[np.repeat(starts[own] - _bounds(sizes[own])[:-1], sizes[own]) + np.arange(len(found))] = found
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(flat)).take(each.indices)

    def _merge_all_long(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [*map(self._merge_long, words.to_pylist())]
        return np.concatenate(ids), np.array([*map(len, ids)])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of token IDs stands for."""
        each = self.tokens.take(ids.flatten())
        ends = np.frombuffer(each.buffers()[1], np.int32) if len(each) else np.zeros(1, np.int32)
        return _binary(ends[ids.offsets.to_numpy() - ids.offsets[0].as_py()], each.buffers()[2])


def _binary(offsets: np.ndarray, data: pa.Buffer | None) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), data or pa.py_buffer(b"")])


def split(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PATTERN), F.lit(0))


def encoded(documents: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """``doc_id``, the token ``ids`` of every document, the same ``packed`` as little-endian 32-bit integers, and ``decoded``, the bytes that they stand for."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    schema = T.StructType([documents.schema["doc_id"], *T._parse_datatype_string("ids array<int>, packed binary, decoded binary").fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, a = batch.column("words").offsets.to_numpy(), 0
            while a < len(batch):
                b = max(a + 1, int(np.searchsorted(ends, ends[a] + LOOKED_UP, "right")) - 1)
                own = batch.slice(a, b - a)
                each = shared.value.encode(own.column("words").flatten())
                flat = each.flatten().to_numpy()
                bounds = each.offsets.to_numpy()[ends[a : b + 1] - ends[a]]
                ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))
                packed = _binary(bounds * 4, pa.py_buffer(flat.astype("<i4", copy=False)))
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), ids, packed, shared.value.decode(ids)], schema.names)
                a = b

    return documents.select("doc_id", split(F.col("text")).alias("words")).mapInArrow(encode, schema)


def token_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document, and give digests of the IDs and of the decoded bytes."""
    vocabulary = BytePairs(read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    return encoded(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
