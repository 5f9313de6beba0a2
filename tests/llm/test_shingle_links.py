"""All texts here are made up for the tests."""

import random
from itertools import combinations

import numpy as np

from tidemark.llm import shingle_links

SCHEMA = "doc_id bigint, text string, n bigint, key string, class_id string"


def _set(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))) if words else frozenset()


def _expected(texts):
    """Every pair compared, for texts without letters that change otherwise than A-Z do."""
    sets = {i: _set(text) for i, text in texts.items()}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {i: new if g == old else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


def _texts():
    """Chains of edits, many copies that are each like only the original, a passage that most documents share, and odd ones."""
    rng = random.Random(11)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts, shared = [None, "", " \n", "one", "One", "one two three", "one two three four", "x " * 900], prose(60)
    for size in (9, 60, 75, 130, 700, 1026, 2049):
        original = prose(size)
        texts.append(" ".join(original))
        for _ in range(60):
            copy = list(original)
            for _ in range(rng.choice([1, 1, 2, 4])):
                copy[rng.randrange(size)] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    chain = prose(200)
    for i in range(12):
        chain[i * 15] = "changed"
        texts.append(" ".join(chain))
    texts += [" ".join(shared + prose(rng.choice([5, 12, 40]))) for _ in range(150)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_groups_are_those_of_all_pairs(spark):
    texts = _texts()
    rows = [(i, text, 1, "k", None) for i, text in texts.items()]
    documents = spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None)], SCHEMA).repartition(4)
    got = [tuple(r) for r in shingle_links.link_groups(documents).collect()]
    assert {r for r in got if r[0] is not None} == _expected(texts)
    assert len(got) == len(texts) + 2


def test_no_documents(spark):
    assert shingle_links.link_groups(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_bands_hold_the_partners_of_every_size():
    bands = shingle_links.Bands(5000)
    for small in range(1, 4000):
        large = small * 100 // 85
        assert bands.of(np.array([large]))[0] - bands.of(np.array([small]))[0] in (0, 1)
        differ = max((small - i) + (n - i) for n in (small, large) for i in range(1, small + 1) if 100 * i >= 85 * (small + n - i)) if small < 60 else 0
        assert differ <= bands.differ[bands.of(np.array([small]))[0]]


def test_levels_add_up_at_the_least_cost():
    level = shingle_links._levels(np.array([5, 0, 0, 90]), np.array([7, 3]), 4)
    assert level.tolist() == [0, 1, 0, -1]
    assert shingle_links._levels(np.zeros(4, int), np.zeros(1, int), 4).tolist() == [0, 0, 0, 0]
