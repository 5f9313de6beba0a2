"""Learn a text classifier from trusted positives and unlabelled text.

The risk is the non-negative estimate of Kiryo et al. (2017): positives count
with the class prior, and the negatives' part, taken from unlabelled text less
the positives' share, may not fall below zero by more than its sampling error.
The score is the logistic function of a weighted sum.

Features are a text's distinct words, their first four and five bytes, and
coarse measures of style.  The ones that best tell positives from unlabelled
text are chosen first, so the weights stay few and can be sent to every task.
Labels, IDs and other columns are never features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import map_columns, stored
from tidemark.llm.words import Words, mix, words

STYLE_STEPS = 12
_FILTER_BITS = 22


def _style(w: Words) -> list[np.ndarray]:
    """Measures between 0 and 1 for each text: capitals, marks, digits, repeated and distinct words, line breaks."""
    data, size = w.data, np.bincount(w.row_of_word(), w.ends - w.starts, w.rows)
    at = np.append(w.starts, len(data))[w.bounds]

    def share(mask: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return np.diff(total[at]) / np.maximum(of, 1)

    letters = (data >= 97) & (data <= 122) | (data >= 128)
    capitals = (data >= 65) & (data <= 90)
    digits = (data >= 48) & (data <= 57)
    marks = (data > 32) & ~letters & ~capitals & ~digits
    row, n = w.row_of_word(), np.diff(w.bounds)
    again = np.concatenate([[False], (w.hashes[1:] == w.hashes[:-1]) & (row[1:] == row[:-1])]) if len(row) else np.zeros(0)
    repeated = np.bincount(row, again, w.rows) / np.maximum(n, 1)
    return [share(capitals, size), share(marks, size), share(digits, size), repeated, share(data == 10, n), 1 / (1 + n / 20)]


def features(w: Words, near: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every distinct feature, ordered by text.

    ``near`` says, by a hash's leading bits, which word features can matter.
    """
    row = w.row_of_word()
    rows, found = [], []
    for hashes in (w.hashes, w.prefixes(4), w.prefixes(5)):
        hit = slice(None) if near is None else near[_leading(hashes)]
        rows.append(row[hit])
        found.append(hashes[hit])
    for i, measure in enumerate(_style(w)):
        step = np.ceil(np.sqrt(np.minimum(measure, 1)) * STYLE_STEPS).astype(np.uint64)
        rows.append(np.arange(w.rows))
        found.append(mix(step + np.uint64(1000 * (i + 1))))
    row, found = np.concatenate(rows), np.concatenate(found)
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    return row[first], found[first]


def _leading(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def _positions(hashes: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``found`` are in the sorted ``hashes``, and where."""
    if not len(hashes):
        return np.zeros(len(found), bool), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
    known = hashes[at] == found
    return known, at[known]


@dataclass
class Model:
    """A logistic model over feature hashes, which are sorted."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float
    _near: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_near": None}

    def score(self, texts: pa.Array) -> np.ndarray:
        if self._near is None:  # most features aren't in the model; a small table tells so without a search
            self._near = np.zeros(1 << _FILTER_BITS, bool)
            self._near[_leading(self.hashes)] = True
        out = np.full(len(texts), self.bias)
        for w in words(texts):
            row, found = features(w, self._near)
            known, at = _positions(self.hashes, found)
            out[w.first : w.first + w.rows] += np.bincount(row[known], self.weights[at], w.rows)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit(documents: DataFrame, labels: DataFrame | None = None, positives: int = 5000, unlabelled: int = 10000, prior: float | None = None) -> Model:
    """Train on those of ``documents`` (``doc_id``, ``text``) that ``labels`` names, with a ``label`` of 1 for trusted positives.

    Without ``labels``, the documents have a ``label`` themselves.  At most ``positives``
    and ``unlabelled`` texts are drawn by a hash of their ID, before any text is read.
    Rows with another label or none are unlabelled text.  Unless ``prior`` is given, the
    share of positives is estimated over all rows with a label.  Without positives or
    text the model gives every text the prior.
    """
    ids = (documents if labels is None else labels).select("doc_id", "label")
    if prior is None:
        n, ones = ids.filter("label is not null").agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
        prior = (ones + 1) / (n + 2)
    chosen = (
        ids.filter("label = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(positives).select("doc_id", F.lit(True).alias("trusted"))
    ).unionByName(ids.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(unlabelled).select("doc_id", F.lit(False).alias("trusted")))
    sample = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id"), "training-texts")
    hashes = _telling_features(sample)

    def found(batch: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for w in words(batch.column("text")):
            row, all_hashes = features(w)
            known, at = _positions(hashes, all_hashes)
            out += [x.astype(np.int32) for x in np.split(at, np.searchsorted(row[known], np.arange(1, w.rows)))]
        return [pa.array(out, pa.list_(pa.int32()))]

    rows = map_columns(sample, ["trusted"], {"features": "array<int>"}, found).toArrow()
    return _train(hashes, [x.values.to_numpy() for x in rows.column("features")], np.array(rows.column("trusted").to_pylist(), bool), prior)


def _telling_features(sample: DataFrame, most: int = 4000) -> np.ndarray:
    """The ``most`` features, sorted, whose share of positives differs most from that of unlabelled texts, beyond chance."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trusted = batch.column("trusted").to_numpy(zero_copy_only=False)
            for w in words(batch.column("text")):
                row, hashes = features(w)
                every, place = np.unique(hashes, return_inverse=True)
                in_p = np.bincount(place, trusted[w.first + row], len(every)).astype(np.int64)
                columns = [every.view(np.int64), in_p, np.bincount(place, minlength=len(every)) - in_p]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["feature", "in_p", "in_u"])

    n_p, n_u = sample.agg(F.count_if("trusted"), F.count_if(~F.col("trusted"))).first()
    if not n_p or not n_u:
        return np.zeros(0, np.uint64)
    counts = sample.mapInArrow(count, "feature bigint, in_p bigint, in_u bigint").groupBy("feature").agg(F.sum("in_p").alias("in_p"), F.sum("in_u").alias("in_u"))
    both = (F.col("in_p") + F.col("in_u")) / (n_p + n_u)
    apart = F.abs(F.col("in_p") / n_p - F.col("in_u") / n_u) / F.sqrt(both * (1 - both) * (1 / n_p + 1 / n_u) + 1e-12)
    best = counts.filter("in_p + in_u >= 4").withColumn("apart", apart).filter("apart >= 3").orderBy(F.desc("apart"), "feature").limit(most)
    return np.sort(best.select("feature").toArrow().column(0).to_numpy().view(np.uint64))


def _train(hashes: np.ndarray, own: list[np.ndarray], trusted: np.ndarray, prior: float, steps: int = 400) -> Model:
    """A model of the features ``hashes``; ``own`` has the places there of each text's features."""
    bias = float(np.log(prior / (1 - prior)))
    n_p, n_u = int(trusted.sum()), int((~trusted).sum())
    if not n_p or not n_u:
        return Model(np.zeros(0, np.uint64), np.zeros(0), bias, prior)
    row, at = np.repeat(np.arange(len(own)), [len(x) for x in own]), np.concatenate(own)

    share = np.where(trusted, 1 / n_p, 1 / n_u)
    theta, mean, square = np.zeros(len(hashes) + 1), np.zeros(len(hashes) + 1), np.zeros(len(hashes) + 1)
    theta[-1] = bias
    for step in range(1, steps + 1):
        z = np.bincount(row, theta[at], len(own)) + theta[-1]
        positive = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        if step <= steps // 4:  # the convex loss finds the right side for every text, the bounded one then ignores outliers
            loss, rise, fall = np.logaddexp(0, z), positive, positive - 1
        else:
            loss, rise = positive, positive * (1 - positive)
            fall = -rise
        negative_risk = loss[~trusted].mean() - prior * loss[trusted].mean()
        error = np.sqrt(loss[~trusted].var() / n_u + prior**2 * loss[trusted].var() / n_p)
        slope = share * rise * np.where(trusted, -prior, 1)
        if negative_risk < -error:
            slope = -slope
        else:
            slope = slope + np.where(trusted, prior * share * fall, 0)
        gradient = np.append(np.bincount(at, slope[row], len(hashes)), slope.sum()) + 2e-5 * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(hashes, theta[:-1], float(theta[-1]), prior)


def score(documents: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """``documents``, or their ``keep`` columns, with ``score``: the probability of the positive class, also of empty texts."""
    return map_columns(documents, keep or documents.columns, {"score": "double"}, lambda batch: [pa.array(model.score(batch.column("text")))])
