"""Pack tokenised documents into as few fixed-length sequences as possible.

Every document is its tokens and an end token; only documents longer than a
sequence are cut.  How to fill sequences depends on nothing but how many pieces
of each length there are, so the plan is made from that histogram:

1. The configuration linear program (how often to use each way of filling a
   sequence) is solved by column generation: the simplex method prices the
   lengths, and a knapsack over the sequence's capacity finds fillings worth
   more than the sequence they take, until the sum is next to the least possible.
2. The solution is rounded down, and what remains is packed by best fit,
   longest pieces first.

Pieces then take their places by their rank among pieces of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tidemark.llm.frames import stored
from tidemark.llm.words import words
from tidemark.operators.ranking import rank_within

CAPACITY = 2048
CACHED_WORDS = 1_000_000
END = 0


class WordEncoder:
    """Token IDs of whole texts, encoding each distinct word once.

    The tokenizer never joins text across white space, so words can be encoded
    apart.  The memory of words is emptied when it is full.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts = np.array([END], np.uint32), np.array([0, 1])  # the first entry is the end token

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        if len(self.hashes) + len(hashes) > CACHED_WORDS:
            self._forget()
        ids, sizes = [self.ids], []
        for i in range(0, len(texts), 4096):  # an encoding takes far more memory than its IDs
            own = texts[i : i + 4096]
            encoding = self.tokenizer.encode(own, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(encoding.ids, np.uint32))
            sizes.append(np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(own)))
        place = len(self.starts) - 1 + np.arange(len(texts))
        self.ids = np.concatenate(ids)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))])
        at = np.searchsorted(self.hashes, hashes)  # both are sorted
        self.hashes, self.place = np.insert(self.hashes, at, hashes), np.insert(self.place, at, place)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.place[at], -1)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The IDs of each text, with the end token."""
        for w in words(texts, lower=False):
            distinct, first, inverse = np.unique(w.hashes, return_index=True, return_inverse=True)
            missing = np.flatnonzero(self._find(distinct) < 0)
            if len(missing):
                if len(self.hashes) + len(missing) > CACHED_WORDS:  # all of this slice must be known at once
                    self._forget()
                    missing = np.arange(len(distinct))
                self._learn(distinct[missing], w.texts(first[missing]))
            place = np.insert(self._find(distinct)[inverse], w.bounds[1:], 0)
            sizes = self.starts[place + 1] - self.starts[place]
            ends = np.cumsum(sizes)
            ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[place] - ends + sizes, sizes)]
            yield from np.split(ids, ends[w.bounds[1:-1] + np.arange(w.rows - 1)])


_ENCODERS: dict[str, WordEncoder] = {}


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Cut each document's tokens into pieces of at most ``capacity``; ``with_ids`` adds them as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _ENCODERS:
            _ENCODERS[tokenizer] = WordEncoder(tokenizer)
        for batch in batches:
            rows = []
            for row, ids in enumerate(_ENCODERS[tokenizer].encode(batch.column("text"))):
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity].astype("<u4").tobytes()
                    rows.append((row, piece, start, len(own) // 4, zlib.crc32(own), own if with_ids else None))
            row, *columns = zip(*rows, strict=True) if rows else [()] * 6
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row, pa.int64())), *arrays][: 5 + with_ids], names[: 5 + with_ids])

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def _longest_first(lengths: np.ndarray, left: np.ndarray, capacity: int, whole: bool = True) -> dict[int, int]:
    """Fill a sequence with the longest pieces that fit, by place in ``lengths``; unless ``whole``, one kind may fill it beyond its number."""
    chosen, room, end = {}, capacity, len(lengths)
    while end := np.searchsorted(lengths[:end], room, "right"):
        there = np.flatnonzero(left[:end])
        if not len(there):
            break
        end = k = int(there[-1])
        fits = room // int(lengths[k])
        chosen[k] = n = min(int(left[k]), fits) if whole else fits
        room -= n * int(lengths[k])
    return chosen


def _most_valuable(values: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[float, list[dict[int, int]]]:
    """The greatest value that a sequence can hold, and for each length the most valuable filling with it."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):  # a knapsack with repetition
        n = np.searchsorted(lengths, room, "right")
        total = best[room - lengths[:n]] + values[:n]
        k = int(np.argmax(total))
        best[room], last[room] = (total[k], k) if total[k] > best[room - 1] else (best[room - 1], -1)
    fillings = set()
    for k in range(len(lengths)):
        chosen, room = Counter([int(k)]), capacity - int(lengths[k])
        while room >= lengths[0]:
            if last[room] >= 0:
                chosen[int(last[room])] += 1
            room -= int(lengths[last[room]]) if last[room] >= 0 else 1
        fillings.add(tuple(sorted(chosen.items())))
    return float(best[capacity]), [dict(f) for f in sorted(fillings)]


def solve_fillings(lengths: np.ndarray, wanted: np.ndarray, capacity: int, tolerance: float = 1e-3) -> tuple[list[dict[int, int]], np.ndarray]:
    """Fillings and how often to use each, in fractions, so that every length is used as often as ``wanted``.

    The sum is less than one sequence, or than the share ``tolerance``, above the least possible.
    """
    size = len(lengths)
    # Equal numbers would let the simplex method turn in circles.
    wanted = wanted * (1 + 1e-7 * np.random.default_rng(0).random(size))
    fillings, open_, left = [], np.ones(size, bool), wanted.copy()
    while open_.any():  # each filling uses up one length, so together they are a basis
        chosen = _longest_first(lengths, open_, capacity, whole=False)
        kinds, each = np.array(list(chosen)), np.array(list(chosen.values()))
        used_up = int(np.argmin(left[kinds] / each))
        left[kinds] -= left[kinds[used_up]] / each[used_up] * each
        open_[kinds[used_up]] = False
        fillings.append(chosen)

    def matrix(columns: list[dict[int, int]]) -> np.ndarray:
        out = np.zeros((size, len(columns)))
        for j, chosen in enumerate(columns):
            out[list(chosen), j] = list(chosen.values())
        return out

    bound, steady = float(lengths @ wanted) / capacity, lengths / capacity
    while True:
        inverse = np.linalg.inv(matrix(fillings))
        times, prices = np.maximum(inverse @ wanted, 0), inverse.sum(0)
        if times.sum() - bound < max(1, tolerance * bound):
            return fillings, times
        for share in (0.1, 0.5, 1):  # prices swing much; those near the steady ones find better fillings
            values = share * np.maximum(prices, 0) + (1 - share) * steady
            most, better = _most_valuable(values, lengths, capacity)
            if float(values @ wanted) / most > bound:
                bound, steady = float(values @ wanted) / most, values / most
            columns = matrix(better)
            if (prices @ columns).max() > 1 + 1e-7:
                break
        else:
            return fillings, times
        while (worth := prices @ columns).max() > 1 + 1e-7:
            enters = int(np.argmax(worth))
            kinds = np.flatnonzero(columns[:, enters])
            change = inverse[:, kinds] @ columns[kinds, enters]
            ratio = np.full(size, np.inf)
            np.divide(times, change, out=ratio, where=change > 1e-9)
            leaves = int(np.argmin(ratio))
            row, moved = inverse[leaves] / change[leaves], np.flatnonzero(change)
            times = np.maximum(times - ratio[leaves] * change, 0)
            times[leaves] = ratio[leaves]
            prices = prices + (1 - worth[enters]) * row
            inverse[moved] -= np.outer(change[moved], row)
            inverse[leaves] = row
            fillings[leaves] = better[enters]


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """How many sequences to fill in each way, as ``(sequences, {length: pieces in each})``; together they use every piece once."""
    plan = [(histogram[capacity], {capacity: 1})] if histogram.get(capacity) else []
    lengths = np.array(sorted(x for x in histogram if x < capacity and histogram[x]), np.int64)
    if not len(lengths):
        return plan
    left = np.array([histogram[int(x)] for x in lengths])

    def take(chosen: dict[int, int], times: int) -> None:
        for k, n in chosen.items():
            left[k] -= n * times
        plan.append((times, {int(lengths[k]): n for k, n in chosen.items()}))

    for chosen, times in zip(*solve_fillings(lengths, left, capacity), strict=True):
        if whole := min(int(times + 1e-3), *(int(left[k]) // n for k, n in chosen.items())):
            take(chosen, whole)
    while left.any():
        chosen = _longest_first(lengths, left, capacity)
        take(chosen, int(min(left[k] // n for k, n in chosen.items())))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` must be from 1 to ``capacity``."""
    plan = plan_sequences({r.length: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)
    slots, taken, sequence = [], Counter(), 0
    for times, chosen in plan:
        offset = 0
        for length, each in chosen.items():
            slots.append((length, taken[length], each, sequence, offset))
            taken[length] += times * each
            offset += length * each
        sequence += times
    slots = np.array(sorted(slots), np.int64).reshape(-1, 5)

    ranked = rank_within(pieces, ["length"], ["doc_id", "piece"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_rank"))
            rank = rank - 1
            first = np.searchsorted(slots[:, 0], length)
            own = np.zeros(len(length), np.int64)
            for n in np.unique(length):
                mine = length == n
                last = np.searchsorted(slots[:, 0], n, "right")
                own[mine] = first[mine] + np.searchsorted(slots[first[mine][0] : last, 1], rank[mine], "right") - 1
            since = rank - slots[own, 1]
            sequence_id = slots[own, 3] + since // slots[own, 2]
            offset = slots[own, 4] + since % slots[own, 2] * length
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(sequence_id), pa.array(offset)], names)

    kept = pieces.columns
    names = [*kept, "sequence_id", "offset"]
    return ranked.mapInArrow(place, T.StructType([*pieces.schema, *(T.StructField(c, T.LongType()) for c in names[-2:])]))


def packed(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenise and pack ``documents``; null texts are empty and give the end token alone."""
    return pack(stored(token_pieces(documents, tokenizer), "token-pieces"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into training sequences."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return packed(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, "word_bpe_49k.json"))
