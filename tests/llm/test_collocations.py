"""All texts here are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from tidemark.llm import collocations

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n bigint"
_FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _expected(rows, least, keep, covered):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(_FOLD)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        parts = lambda p: {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        gone = {q for p, a in candidates.items() for q in parts(p) if 100 * a >= covered * f[q]}
        ranked = []
        for p, a in candidates.items():
            if p not in gone:
                score, cut = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        found += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:keep], 1)]
    return found


def _rows():
    rng = random.Random(4)
    some = ["New York", "new york city", "of the", "é À", "a", "B", "the", "b.c", "x\ty", "long  gap", "stop!", "two\nlines", "z" * 50]
    texts = [" ".join(rng.choices(some, k=rng.choice([1, 3, 40]))) for _ in range(200)]
    rows = [(i, text, rng.choice(["en", "fr", None, "und"]), None, 1) for i, text in enumerate(texts)]
    return [*rows, rows[0], (None, "new york " * 30, "en", "x", None), (900, None, "en", None, None), (901, "", "xx", None, None), (902, "go " * 3000, "de", None, 2)]


def test_phrases_are_those_of_a_plain_count(spark):
    rows = _rows()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least, keep, covered in ((30, 2000, 80), (4, 7, 50)):
        got = [tuple(r) for r in collocations.collocations(documents, least, keep, covered).collect()]
        assert sorted(got) == sorted(_expected(rows, least, keep, covered))
        assert got


def test_no_documents_have_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).isEmpty()
