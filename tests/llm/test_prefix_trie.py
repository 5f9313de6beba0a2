"""All conversations here are made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from tidemark.llm import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, path string, n bigint"


def _expected(sequences):
    members = defaultdict(list)
    for conv in sorted(sequences):
        for depth in range(len(sequences[conv]) + 1):
            members[tuple(sequences[conv][:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below, rows = {}, set()
    for node in sorted(members, key=len, reverse=True):
        n_words = len(re.findall(r"[^ \t-\r]+", node[-1][1])) if node else 0
        leaves = sum(below[c][0] for c in children[node]) or 1
        saved = sum(below[c][1] for c in children[node]) + (len(members[node]) - 1) * n_words
        below[node] = leaves, saved
        ends = ",".join(str(c) for c in members[node] if len(sequences[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.add((members[node][0], len(node), parent, len(members[node]), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _conversations():
    """Many begin alike; one is very long, some are equal, and turn numbers, roles or texts are missing."""
    rng = random.Random(7)
    rows = []
    for conv in range(0, 130):
        if conv % 7 == 3:
            continue
        turns = [("user", rng.choice(["hi there", "hi", ""])), *((rng.choice("ab"), rng.choice(["yes", "no  no", None])) for _ in range(rng.choice([0, 1, 2, 5])))]
        rows += [(conv, None if i == 0 and conv % 2 else i, role, text, "x", 1) for i, (role, text) in enumerate(turns)]
    return rows + [(999, i, None, f"turn {i}", None, None) for i in range(300)] + [(1000, i, None, f"turn {i}", None, None) for i in range(299)]


@pytest.mark.parametrize("ranges", ["1", "4", "23"])
def test_trie_is_that_of_plain_prefixes(spark, ranges):
    rows = _conversations()
    own = defaultdict(list)
    for conv, _, role, text, *_ in rows:
        own[conv].append((role or "", text or ""))
    sequences = {}
    for conv in own:
        taken = zlib.crc32(str(conv).encode()) % 4
        sequences[conv] = own.get(conv - conv % 20, [])[:taken] + own[conv][taken:]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        turns = prefix_trie.turn_sequences(spark.createDataFrame(rows, SCHEMA).repartition(3))
        got = [tuple(r) for r in prefix_trie.prefix_trie(prefix_trie.with_shared_openings(turns)).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len(set(got)) and set(got) == _expected(sequences)


def test_no_conversations_have_no_trie(spark):
    turns = prefix_trie.turn_sequences(spark.createDataFrame([], SCHEMA))
    assert prefix_trie.prefix_trie(turns).isEmpty()
