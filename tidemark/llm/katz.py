"""Score texts with a Katz back-off model of word pairs, learnt from a part of them.

A word after a word it was seen with has its Good-Turing discounted share; what
the discounts free is spread over all other words by the weight that makes the
probabilities add up to exactly one (Katz, 1987).  Below pairs, each word has its
share of the training text, less the share of words seen once, which goes to the
unknown word.

Words are counted first, in a stored table.  Then each part of the input sends its
pairs, with the texts they occur in, to the task that owns the second word; a frequent
word's pairs are dealt to many tasks by their first word.  So one task knows all
occurrences of a pair.  It returns each pair's count to the portion of texts that
sent the pair, whose answers meet in one task again.  What travels for a text thus
depends on its length, not on how many tasks own pairs.  A second stored table has

- for each text, sums over its pairs of logarithms of counts, and how many pairs
  were seen once, twice and so on;
- for each first word, how many different pairs were seen once, twice and so on;
- the pairs of texts that training didn't show.

The discounts, the same for the whole corpus, and the back-off weights follow from
these by plain aggregation, and turn the sums into probabilities.

Null texts count as empty: they consist of the end token.  Repeated rows count as
often as they occur.  Without training text every token is unknown, and certain to be so.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import starmap
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import held_out, stored
from tidemark.llm.words import mix, runs, words

START, END = np.uint64(1), np.uint64(2)
#: Counts up to this one are discounted by Good and Turing's rule, higher ones by ``RESERVED`` occurrences.
DISCOUNTED = 5
RESERVED = 0.1
#: A task works on so many tokens at once: fewer while it counts words, more while it deals out pairs, as fewer of these then repeat.
COUNTED_TOKENS, CHUNK_TOKENS, CHUNK_TEXTS = 1 << 20, 1 << 22, (1 << 16) - 1
PART_TOKENS = 1 << 21
BATCH_ROWS, BATCH_BLOCKS, BATCH_TOKENS = 1 << 14, 1 << 6, 1 << 18
#: From this share of all tokens on, a word's pairs go to several tasks; all tasks get the list of such words.
FREQUENT = 1e-6

#: The most common words travel as two-byte codes where they come first in a pair; ``RARE`` stands for any other word.
RARE = (1 << 16) - 1

_BLOCK = "part int, portion bigint, learnt int, keys binary, second binary, heads binary, codes binary, rare binary, starts binary, text binary"
_ANSWER = "target bigint, keys binary, counts binary, heads binary, seen binary, first binary, starts binary, text binary"
_TIMES = [f"times_{r}" for r in range(1, DISCOUNTED + 2)]
_SUMS = "kind string, key bigint, first bigint, texts bigint, known bigint, base double, logs double, new bigint, unknown bigint, more bigint, below bigint, " + ", ".join(
    f"{c} bigint" for c in _TIMES
)
_HISTORY = ["more", "below", *_TIMES]


def _chunks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Keys, training flags and sizes of some texts, and all their tokens; ``most`` at once, or those of one slice of texts."""
    held: list[tuple[np.ndarray, ...]] = []
    tokens = texts = 0

    def joined() -> tuple[np.ndarray, ...]:
        columns = [list(x) for x in zip(*held, strict=True)]
        held.clear()
        return tuple(np.concatenate(columns.pop(0)) for _ in range(4))  # a column's pieces go before the next is copied

    for batch in batches:
        keys, trained = batch.column("row_key").to_numpy(), batch.column("trained").to_numpy(zero_copy_only=False)
        for w in words(batch.column("text")):
            for a in range(0, w.rows, CHUNK_TEXTS):
                b = min(a + CHUNK_TEXTS, w.rows)
                bounds = w.bounds[a : b + 1]
                second = np.insert(w.hashes[bounds[0] : bounds[-1]], bounds[1:] - bounds[0], END)
                if held and (tokens + len(second) > most or texts + b - a > CHUNK_TEXTS):
                    yield joined()
                    tokens = texts = 0
                own = slice(w.first + a, w.first + b)
                held.append((keys[own], trained[own].astype(bool), np.diff(bounds) + 1, second))
                tokens, texts = tokens + len(second), texts + b - a
    if held:
        yield joined()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count(_: np.ndarray, trained: np.ndarray, sizes: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
        found, word = np.unique(second, return_inverse=True)
        n = [np.bincount(x, minlength=len(found)) for x in (word[np.repeat(trained, sizes)], word)]
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *map(pa.array, n)], ["word", "n", "n_all"])

    return starmap(count, _chunks(batches, COUNTED_TOKENS))


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` (its hash) with its number of tokens in training texts, ``n``, and in all texts, ``n_all``."""
    counts = documents.mapInArrow(_count_words, "word bigint, n bigint, n_all bigint")
    return stored(counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all")), "word-counts")


def _places(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value is, and whether it is there."""
    if not len(sorted_values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return at, sorted_values[at] == wanted


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as the largest needs: first the lowest byte of each, then the next, which compresses well."""
    kind = np.min_scalar_type(int(values.max()))
    return values.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T.tobytes()


def _unpacked(data: np.ndarray, n: int) -> np.ndarray:
    size = len(data) // n
    return np.ascontiguousarray(data.reshape(size, n).T).view(f"u{size}").ravel().astype(np.int64)


def _marks(places: np.ndarray, n: int) -> bytes:
    """A bit for each of ``n`` places, set where a run starts."""
    marks = np.zeros(n, bool)
    marks[places] = True
    return np.packbits(marks).tobytes()


def _read(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in table.column(name)]


def _unmarked(table: pa.Table, name: str, sizes: list[int]) -> list[np.ndarray]:
    return [np.unpackbits(bits, count=n).view(bool) for bits, n in zip(_read(table, name, np.uint8), sizes, strict=True)]


def _run_of(marks: list[np.ndarray]) -> np.ndarray:
    """The number of the run that each place belongs to."""
    return np.cumsum(np.concatenate(marks), dtype=np.int32) - np.int32(1)


def pair_sums(documents: DataFrame, parts: int, frequent: tuple[np.ndarray, np.ndarray], common: np.ndarray) -> DataFrame:
    """The rows of ``kind`` text, history and new that the module's description names.

    ``frequent`` holds the sorted hashes and the training counts of frequent words,
    ``common`` the sorted hashes of at most ``RARE`` words that have codes.
    """
    shared = documents.sparkSession.sparkContext.broadcast((*frequent, common))

    def deal(portion: int, keys: np.ndarray, trained: np.ndarray, sizes: np.ndarray, second: np.ndarray) -> Iterator[pa.RecordBatch]:
        hashes, _, coded = shared.value
        first = np.concatenate([[START], second[:-1]])
        first[np.cumsum(sizes) - sizes] = START
        order = np.argsort(~trained, kind="stable")  # texts to learn from come first, so that their number tells them apart
        place = np.empty(len(keys), np.uint16)
        place[order] = np.arange(len(keys))
        text, names = np.repeat(place, sizes), keys[order].tobytes()
        owner, often = second.copy(), _places(hashes, second)[1]
        owner[often] = mix(first[often] ^ mix(second[often]))
        part = (mix(owner) % np.uint64(parts)).astype(np.min_scalar_type(parts))
        del owner, often
        by_part = np.argsort(part, kind="stable")
        rows, held = [], 0
        for a, n in zip(*runs(part[by_part]), strict=True):
            own = by_part[a : a + n]
            own = own[np.lexsort((first[own], second[own]))]
            before, word = first[own], second[own]
            at, _ = runs(mix(before ^ mix(word)))
            before, word = before[at], word[at]
            heads, _ = runs(word)
            code, known = _places(coded, before)
            code = np.where(known, code, RARE).astype(np.uint16)
            arrays = (word[heads].tobytes(), _marks(heads, len(at)), code.tobytes(), before[~known].tobytes(), _marks(at, n), text[own].tobytes())
            rows.append((int(part[own[0]]), portion, int(trained.sum()), names, *arrays))
            names = b""  # one row has them for all
            held += n
            if held >= BATCH_TOKENS:
                yield _batch(rows, _BLOCK)
                rows, held = [], 0
        if rows:
            yield _batch(rows, _BLOCK)

    def deal_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for i, texts in enumerate(_chunks(batches, CHUNK_TOKENS)):
            yield from deal(task << 32 | i, *texts)

    def tally(table: pa.Table) -> pa.Table:
        hashes, counts, coded = shared.value
        texts, codes = _read(table, "text", np.uint16), _read(table, "codes", np.uint16)
        sizes = [len(x) for x in codes]
        learnt = np.concatenate([text < n for text, n in zip(texts, table.column("learnt").to_pylist(), strict=True)])
        own = np.bincount(_run_of(_unmarked(table, "starts", [len(x) for x in texts])), learnt, sum(sizes))
        heads = _unmarked(table, "heads", sizes)
        second = np.concatenate(_read(table, "second", np.uint64))[_run_of(heads)]
        codes = np.concatenate(codes)
        first = np.empty(len(codes), np.uint64)
        first[codes != RARE], first[codes == RARE] = coded[codes[codes != RARE]], np.concatenate(_read(table, "rare", np.uint64))

        _, at, pair = np.unique(mix(first ^ mix(second)), return_index=True, return_inverse=True)
        seen = np.bincount(pair, own, len(at)).astype(np.int64)
        found, word = np.unique(second[at], return_inverse=True)
        count = np.bincount(word, seen, len(found)).astype(np.int64)
        place, often = _places(hashes, found)
        count[often] = counts[place[often]]
        count = count[word]  # of each pair's second word

        rows = []
        ends = np.cumsum(sizes)
        same = [table.column(c).to_pylist() for c in ("portion", "keys", "heads", "starts", "text")]
        for a, b, head, portion, keys, *marks, text in zip(ends - sizes, ends, heads, *same, strict=True):
            times = seen[pair[a:b]]
            rows.append((portion, keys, _packed(count[pair[a:b][head]]), marks[0], _packed(times), first[a:b][times == 0].tobytes(), marks[1], text))

        old = seen > 0
        before, history = np.unique(first[at][old], return_inverse=True)
        total = lambda values: np.bincount(history, values[old], len(before)).astype(np.int64)
        sums = np.stack([total(seen > DISCOUNTED), total(count), *(total(seen == r) for r in range(1, DISCOUNTED + 2))])
        target = mix(before) % np.uint64(parts)
        order = np.argsort(target, kind="stable")
        for a, n in zip(*runs(target[order]), strict=True):
            own = order[a : a + n]
            rows.append((-1 - int(target[own[0]]), before[own].tobytes(), _packed(sums[:, own].ravel()), *[None] * 5))
        return pa.Table.from_batches([_batch(rows[i : i + BATCH_BLOCKS], _ANSWER) for i in range(0, len(rows), BATCH_BLOCKS)])

    dealt = documents.mapInArrow(deal_all, _BLOCK)
    answers = dealt.groupBy("part").applyInArrow(tally, _ANSWER)
    return stored(answers.groupBy("target").applyInArrow(_gather, _SUMS), "pair-sums")


def _gather(table: pa.Table) -> pa.Table:
    """Sums for the texts of one portion, or for some of the first words."""
    rows = _histories(table) if table.column("target")[0].as_py() < 0 else _texts(table)
    return pa.Table.from_batches(rows.to_batches(max_chunksize=BATCH_ROWS), rows.schema)


def _histories(table: pa.Table) -> pa.Table:
    keys = _read(table, "keys", np.int64)
    sums = [_unpacked(x, len(_HISTORY) * len(k)).reshape(len(_HISTORY), -1) for x, k in zip(_read(table, "counts", np.uint8), keys, strict=True)]
    found, history = np.unique(np.concatenate(keys), return_inverse=True)
    totals = [np.bincount(history, values, len(found)) for values in np.concatenate(sums, axis=1)]
    return _rows("history", {"key": found} | dict(zip(_HISTORY, totals, strict=True)))


def _texts(table: pa.Table) -> pa.Table:
    keys, text = np.concatenate(_read(table, "keys", np.int64)), _read(table, "text", np.uint16)
    starts = _unmarked(table, "starts", [len(x) for x in text])
    sizes = [np.count_nonzero(x) for x in starts]
    heads = _unmarked(table, "heads", sizes)
    seen = np.concatenate([_unpacked(x, n) for x, n in zip(_read(table, "seen", np.uint8), sizes, strict=True)])
    count = np.concatenate([_unpacked(x, np.count_nonzero(h)) for x, h in zip(_read(table, "counts", np.uint8), heads, strict=True)])[_run_of(heads)]
    text, pair = np.concatenate(text), _run_of(starts)

    with np.errstate(divide="ignore", invalid="ignore"):
        log_word = np.where(count > 0, np.log10(count), 0)
        logs = np.where(seen > DISCOUNTED, np.log10(seen - RESERVED), np.where(seen > 0, np.log10(seen), log_word))
    logs = logs - log_word  # the word is also what the next one follows, and texts start as often as they end
    total = lambda values: np.bincount(text, values[pair], len(keys))
    sums = {"key": keys, "texts": np.ones(len(keys)), "known": total(count > 0), "base": total(np.log10(count + 0.1)), "logs": total(logs)}
    sums |= {"new": total((seen == 0) & (count > 0)), "unknown": total(count == 0)}
    sums |= {c: total(seen == r) for r, c in enumerate(_TIMES[:DISCOUNTED], 1)}

    new = np.flatnonzero(seen[pair] == 0)
    new = new[np.argsort(text[new], kind="stable")]
    first = np.concatenate(_read(table, "first", np.int64))[np.cumsum(seen == 0)[pair[new]] - 1]
    return pa.concat_tables([_rows("text", sums), _rows("new", {"key": keys[text[new]], "first": first})])


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, types[of]) for c, (_, of) in zip(zip(*rows, strict=True), fields, strict=True)], [name for name, _ in fields])


def _rows(kind: str, columns: dict[str, np.ndarray]) -> pa.Table:
    n = len(columns["key"])
    types = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
    nulls, arrays = {name: pa.nulls(n, of) for name, of in types.items()}, {}
    for field in _SUMS.split(", "):
        name, of = field.split()
        arrays[name] = pa.array(columns[name]).cast(types[of]) if name in columns else nulls[of]
    return pa.table(arrays | {"kind": pa.array(np.full(n, kind), pa.string())})


def discounts(pairs: list[int]) -> list[float]:
    """What part of each count from 1 to ``DISCOUNTED`` stays, by Good and Turing; half an occurrence goes where they can't tell.

    ``pairs`` says how many different pairs were seen once, twice and so on, up to one time more.
    """
    n, r = np.array(pairs, float), np.arange(1, DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        beyond = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]
        stays = ((r + 1) * n[1:] / (r * n[:-1]) - beyond) / (1 - beyond)
    return np.where((stays > 0) & (stays < 1), stays, (r - 0.5) / r).tolist()


def scored(documents: DataFrame) -> DataFrame:
    """``row_key`` with ``n_known``, ``base`` (with ``mass`` for each token less, the score by single words) and ``score`` for rows of ``row_key``, ``text`` and ``trained``; also the model's ``train_tokens``."""
    counts = word_counts(documents)
    sums = counts.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1), F.sum("n_all"))
    tokens, types, once, everything = (x or 0 for x in sums.first())
    often = counts.where(F.col("n_all") >= max(FREQUENT * everything, PART_TOKENS // 16)).select("word", "n").toArrow()
    hashes, n = often.column(0).to_numpy().view(np.uint64), often.column(1).to_numpy()
    order = np.argsort(hashes)
    common = counts.orderBy(F.desc("n_all")).limit(RARE - 1).select("word").toArrow().column(0).to_numpy().view(np.uint64)
    found = pair_sums(documents, everything // PART_TOKENS + 1, (hashes[order], n[order]), np.sort(np.append(common, START)))

    histories = found.where("kind = 'history'")
    stays = discounts([x or 0 for x in histories.agg(*[F.sum(c) for c in _TIMES]).first()])
    unknown = min(max(once, 1) / tokens, 0.5) if tokens else 1.0
    share = (1 - unknown) / max(tokens, 1)
    total = lambda terms: reduce(add, terms)
    freed = total(F.sum(c) * (r * (1 - d)) for r, (c, d) in enumerate(zip(_TIMES, stays, strict=False), 1)) + F.sum("more") * RESERVED
    weights = histories.groupBy(F.col("key").alias("first")).agg(F.log10(freed / (1 - F.sum("below") * share)).alias("weight"))
    new = found.where("kind = 'new'").select("key", "first").join(weights, "first").select("key", F.col("weight").alias("logs"))

    rows = found.where("kind = 'text'").unionByName(new, allowMissingColumns=True)
    each = rows.groupBy(F.col("key").alias("row_key")).agg(*[F.sum(c).alias(c) for c in ("texts", "known", "base", "logs", "new", "unknown", *_TIMES[:DISCOUNTED])])
    log = lambda x: F.lit(float(np.log10(x)))
    seen: Column = total(F.col(c) * log(d) for c, d in zip(_TIMES, stays, strict=False))
    score = F.col("logs") + seen + F.col("new") * log(share or 1) + F.col("unknown") * log(unknown)
    return each.select(
        "row_key",
        (F.col("known") / F.col("texts")).cast("bigint").alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") / F.col("texts")).alias("base"),
        log(tokens + 0.1 * (types + 1)).alias("mass"),
        (score / F.col("texts")).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them, and with single words as the base to beat."""
    out = held_out("doc_id", 10, 0)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    scores = scored(documents.select("row_key", "text", (~out).alias("trained")))
    size = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda word: word != "")) + 1
    rows = documents.select("doc_id", "row_key", out.alias("held_out"), size.cast("bigint").alias("n_tokens"))
    return rows.join(scores, "row_key").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", (F.col("base") - F.col("n_tokens") * F.col("mass")).alias("base_score"), "score"
    )
