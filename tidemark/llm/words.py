"""Hash the words of many texts at once, straight from Arrow's buffers.

A word is a run of bytes without space, tab, line or page breaks.  Its hash is
a polynomial in its bytes modulo 2**64, taken as a difference of prefix sums,
so a whole batch costs a few passes of numpy and no Python object per word.
Nothing is remembered between batches, hence memory is bounded by
``SLICE_BYTES`` or the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_RNG = np.random.default_rng(20240229)
_VALUES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS[0], _POWERS[1]


@dataclass
class Words:
    """Words of ``rows`` consecutive texts, the first being ``first`` in its batch."""

    first: int
    rows: int
    hashes: np.ndarray  # of every word, in reading order
    bounds: np.ndarray  # where each text's words start in ``hashes``; one more at the end
    data: np.ndarray  # the texts' bytes
    starts: np.ndarray  # of every word in ``data``
    ends: np.ndarray
    sums: np.ndarray  # of the hash, before each byte

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Hashes of the words' first ``n_bytes`` bytes, other than those of whole words."""
        to = np.minimum(self.starts + n_bytes, self.ends)
        return mix((self.sums[to] - self.sums[self.starts]) * _powers(len(self.sums))[1][self.starts] + np.uint64(n_bytes))

    def texts(self, which: np.ndarray) -> list[str]:
        """The words at these places, all decoded at once."""
        if not len(which):
            return []
        sizes = self.ends[which] - self.starts[which] + 1
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[which] - ends + sizes, sizes)
        joined = self.data[np.minimum(at, len(self.data) - 1)]
        joined[ends - 1] = 32  # words hold no spaces
        return joined[:-1].tobytes().decode().split(" ")

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))


def words(texts: pa.Array, lower: bool = True) -> Iterator[Words]:
    """Slices of a text column; nulls count as empty.  ``lower`` folds A-Z only."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        own = data[offsets[first] : offsets[last]]
        yield _hash(first, own, offsets[first : last + 1] - offsets[first], lower)
        first = last


def _hash(first: int, data: np.ndarray, texts: np.ndarray, lower: bool) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACES[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = texts[(texts > 0) & (texts < len(data))]  # words never run on into the next text
    begins[edges] |= inside[1:-1][edges]
    stops[edges - 1] |= inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _VALUES)[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(first, len(texts) - 1, hashes, np.searchsorted(starts, texts), data, starts, ends, sums)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal neighbours starts, and how long it is."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return starts, np.diff(np.append(starts, len(values)))
