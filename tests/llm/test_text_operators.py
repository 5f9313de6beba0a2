"""All texts, credentials and addresses here are made up for the tests."""

import hashlib
import math
import os
import random
import tracemalloc
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import byte_pairs, classifiers, exact_copies, fingerprints, katz, near_copies, packing, positive_unlabelled, secrets, url_rules

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, _text string, digest string"
START = object()
_WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "té", "vo") for b in ("na", "rin", "sol", "t", "xu", "bel")]


def _prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(_WORDS) for _ in range(n))


ODD = [None, "", " \n", "one", "One", "ONE", "É", "é", "   x", _prose(1), _prose(1), _prose(1).upper(), _prose(2, 4000), "z" * 300]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty, short and long texts, copies, a repeated row, a missing ID, and columns named like the operators' own."""
    rows = [(i, text, None, "s", len(text or ""), "x", "y", None) for i, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[9], (None, _prose(3), None, None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, odd, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    odd.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (3, 0, 1), (3, 0, 1), (None, None, None)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_base_secrets_and_propagated_constants():
    text = 'x = "q7Gk2Vw9Tz4Lm8"\nAPI-KEY: none\npassword = x\n"Token" : \'abcd1234\' AKIA' + "B2" * 8 + " " + "0f" * 20
    found = secrets.find_secrets(text)
    assert [f.kind for f in found] == ["named", "assign", "access", "hex"]
    assert text[found[0].start : found[0].end] == "q7Gk2Vw9Tz4Lm8"
    assert not secrets.find_secrets(secrets.mask(text))
    assert secrets.find_secrets("password: token: abcdefgh") == []
    assert secrets.mask(None) is None and secrets.mask("plain: words") == "plain: words"


def test_keys_and_passphrases_are_read_to_their_end():
    # None of these credentials is real.
    body = "".join(random.Random(1).choices("ABCDEFGHabcdefgh01234567+/", k=6000))
    lines = "\n".join(body[i : i + 64] for i in range(0, 6000, 64))
    block = f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----\n"
    for name, literal in [
        ("private_key", block.replace("\n", "\\n")),
        ("private_key", block),
        ("private_key", body),
        ("private_key", lines),
        ("db_pwd", "correct horse battery staple"),
        ("db_pwd", 'correct \\"horse\\" battery staple'),
        ("password_" + "of_the_service_" * 9, "q7Gk2Vw9Tz4Lm8"),
    ]:
        for text in (f'{{"type": "x", "{name}": "{literal}", "id": 1}}', f'{name} = """{literal}"""\n'):
            assert secrets.mask(text) == text.replace(literal, secrets.MASK)
    assert secrets.mask("note: 'tis late\ndb_pwd = 'q7Gk2Vw9Tz4Lm8'\ndon't") == "note: 'tis late\ndb_pwd = '<secret>'\ndon't"
    assert secrets.find_secrets('title: "several plain words"') == []


def test_longest_rule_wins():
    trie = url_rules.RuleTrie(url_rules.PAGE_RULES)
    fit = lambda url: (rule := trie.match(*url_rules.split_url(url))) and rule.host + rule.path
    assert fit("HTTP://A.Example.COM/en/x?y#z") == "example.com/en/"
    assert fit("http://m.www.example.com/en/") == "www.example.com/en/"
    assert fit("http://example.com/english") == "com/"
    assert fit("http://shop.net/fr/a/b") == "net/fr/"
    assert [fit(u) for u in (None, "", "example.com/en/", "http://com", "http://xcom./", "http://shop.net/en/")] == [None] * 6


def _plain_katz(trained):
    """The probability of a word after another, with weights that are sums over the whole vocabulary."""
    follows = Counter(pair for text in trained for pair in zip([START, *text], text))
    single, histories = Counter(t for text in trained for t in text), Counter()
    for (before, _), n in follows.items():
        histories[before] += n
    unseen = min(max(sum(n == 1 for n in single.values()), 1) / single.total(), 0.5)
    lower = {t: (1 - unseen) * n / single.total() for t, n in single.items()} | {"<unknown>": unseen}
    stays = katz.discounts([sum(n == r for n in follows.values()) for r in range(1, 7)])
    kept = {pair: n * stays[n - 1] if n <= 5 else n - katz.RESERVED for pair, n in follows.items()}

    def after(before):
        if before not in histories:
            return lower
        seen = {t: kept[before, t] / histories[before] for t in lower if (before, t) in kept}
        rest = sum(p for t, p in lower.items() if t not in seen)
        own = {t: (1 - sum(seen.values())) * p / rest for t, p in lower.items()} | seen
        assert math.isclose(sum(own.values()), 1)
        return own

    after = cache(after)
    return lambda before, t: after(before).get(t, after(before)["<unknown>"])


@pytest.mark.parametrize("often", [1 << 21, 16])
def test_word_scores_match_plain_counts(spark, folder, tmp_path, monkeypatch, often):
    monkeypatch.setattr(katz, "PART_TOKENS", often)  # few tokens for each task make many words frequent ones
    texts = {i: text for i, text in enumerate(ODD)} | {i: _prose(i, 25) + f" only{i}" for i in range(100, 160)}
    more = [(i, texts[i]) for i in range(100, 160)]
    spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").union(spark.createDataFrame(more, "doc_id bigint, text string")).repartition(
        5
    ).write.parquet(f"{tmp_path}/documents.parquet")
    rows = katz.document_scores(spark, str(tmp_path)).collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    trained = [tokens(x) for i, x in [*texts.items(), (9, ODD[9]), (None, _prose(3))] if i is None or zlib.crc32(str(i).encode()) % 10]
    counts = Counter(t for text in trained for t in text)
    n, v = sum(counts.values()), len(counts)
    plain = _plain_katz(trained)
    assert len(rows) == len(texts) + 2 and sum(r.held_out for r in rows) > 3
    for r in rows:
        own = tokens(_prose(3) if r.doc_id is None else texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(plain(a, b)) for a, b in zip([START, *own], own)), rel_tol=1e-9)


def test_sums_of_pairs_have_as_many_rows_however_many_tasks_own_pairs(spark, folder, monkeypatch):
    found, pair_sums = [], katz.pair_sums
    monkeypatch.setattr(katz, "pair_sums", lambda *args: found.append(pair_sums(*args)) or found[-1])
    for tokens in (1 << 21, 64):
        monkeypatch.setattr(katz, "PART_TOKENS", tokens)
        katz.document_scores(spark, folder)
    one, many = ({r.kind: r["count"] for r in f.groupBy("kind").count().collect()} for f in found)
    assert one == many and one["text"] == len(ODD) + 2


def test_counting_words_needs_little_memory_however_many_there_are():
    rng = np.random.default_rng(4)
    texts = [" ".join(map(str, rng.integers(0, 1 << 20, 10_000))) for _ in range(400)]
    batch = pa.record_batch({"row_key": np.arange(400), "trained": np.arange(400) % 2 == 0, "text": texts})
    tracemalloc.start()
    tokens = sum(pc.sum(counts["n_all"]).as_py() for counts in katz._count_words(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tokens == 400 * 10_001 and peak < 120e6


def test_packing_is_whole_gapless_and_tight(spark, folder):
    rows = packing.packed_documents(spark, folder).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i in set(range(len(ODD))) - {9}:
        ids = np.array([*tokenizer.encode(ODD[i] or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[a : a + 2048].tobytes()) for a in range(0, len(ids), 2048)]
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048 and len(ends) <= sum(ends.values()) / 2048 + 1.5


def test_words_encoded_apart_give_the_ids_of_whole_texts(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", None, " \t\n", "One two, one TWO's 42", "a\u00a0b \u00a0 c", "<|endoftext|> x<|startoftext|>y", " \u0308x e\u0301 \x00 \x85 z", "東京都 " * 50, "w" * 5000]
    expected = [[*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, packing.END] for text in texts]
    for cached in (packing.CACHED_WORDS, 1):  # the second never has room for what it learnt
        monkeypatch.setattr(packing, "CACHED_WORDS", cached)
        encoder = packing.WordEncoder(path)
        for _ in range(2):
            assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_plan_uses_every_piece_once():
    rng = random.Random(3)
    histogram = Counter(rng.choice([1, 2, 30, 511, 700, 1025, 2047, 2048]) for _ in range(3000))
    used = Counter()
    for times, chosen in packing.plan_sequences(histogram):
        assert sum(length * n for length, n in chosen.items()) <= 2048
        used.update({length: n * times for length, n in chosen.items()})
    assert used == histogram


def test_plan_fills_sequences_that_longest_first_would_not():
    histogram = Counter()  # two kinds of full sequence for each i; taking the longest that fits breaks them up
    for i in range(1, 21):
        histogram.update({1024 + i: 600})
        histogram.update({512 + 2 * i: 600})
        histogram.update({512 + i: 600})
        histogram.update({512 - 2 * i: 1200})
    lengths = np.array(sorted(histogram))
    fillings, times = packing.solve_fillings(lengths, np.array([histogram[int(x)] for x in lengths]), 2048)
    assert all(sum(int(lengths[k]) * n for k, n in chosen.items()) <= 2048 for chosen in fillings)
    assert 18000 <= times.sum() + 0.01 and times.sum() < 18000 * 1.001 + 1
    plan = packing.plan_sequences(histogram)
    assert sum(n for n, _ in plan) <= 18000 * 1.002
    used = Counter()
    for n, chosen in plan:
        used.update({length: each * n for length, each in chosen.items()})
    assert used == histogram


def test_tokens_match_the_reference_library(spark, folder):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coder = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
    for r in byte_pairs.token_digests(spark, folder).filter("doc_id is not null").collect():
        text = ODD[r.doc_id] or ""
        ids = coder.encode_ordinary(text)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_distinct_words_are_merged_once_and_long_ones_quickly(monkeypatch):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coder = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(8)
    words = ["".join(rng.choice("thesaingoérß東") for _ in range(n)) for n in [*range(1, 150), 100_000]] + ["z" * 100_000]  # letters at random
    merged, merge = [], byte_pairs.BytePairs._merge
    monkeypatch.setattr(byte_pairs.BytePairs, "_merge", lambda self, some: merged.extend(some.to_pylist()) or merge(self, some))
    ids = byte_pairs.BytePairs(ranks).encode(pa.array(words * 3))
    assert ids.to_pylist() == [coder.encode_ordinary(word) for word in words] * 3
    assert 50 < len(merged) == len(set(merged))


def test_tokens_of_an_empty_table(spark):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string")
    vocabulary = byte_pairs.BytePairs(ranks)
    assert byte_pairs.encoded(empty.limit(0), vocabulary).collect() == []
    assert [(r.ids, r.packed, r.decoded) for r in byte_pairs.encoded(empty, vocabulary).collect()] == [([], b"", b"")] * 2


def test_fingerprints_estimate_similarity(spark, tmp_path):
    texts = [_prose(i, 300) for i in range(30)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    shingles = lambda text: (w := text.split()) and {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    errors = []
    for r in fingerprints.fingerprint_changes(spark, str(tmp_path)).collect():
        text, following = texts[r.doc_id], texts[(r.doc_id + 1) % 30]
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(text), shingles(edited)
        errors.append(r.near_edited - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.08


def test_fingerprints_of_odd_rows(spark, folder):
    rows = fingerprints.fingerprint_changes(spark, folder).collect()
    assert len(rows) == len(ODD) + 2
    by_id = {r.doc_id: r.fingerprint for r in rows}
    assert by_id[0] == by_id[1] and by_id[9] == by_id[10] != by_id[3]


def test_copies_are_dropped_within_and_across_batches(spark, odd):
    index = exact_copies.new_index(spark)
    first = exact_copies.decide(odd, index).collect()
    assert len(first) == len(ODD) + 2 and sum(r.kept for r in first) == len({r.text_sha256 for r in first})
    assert {r.keep_id for r in first if r.doc_id in (0, 1)} == {1} and {r.keep_id for r in first if r.doc_id in (3, 4, 5)} == {5}
    assert {r.doc_id: r.keep_id for r in first}[6] == 6  # only A-Z are folded
    again = exact_copies.decide(odd.withColumn("doc_id", F.col("doc_id") + 100), index)
    assert again.filter("kept").isEmpty() and again.filter("doc_id = 103").first().keep_id == 5


def test_near_copies_match_brute_force(spark):
    rng, texts = random.Random(7), []
    for i in range(40):
        base = _prose(i, 200).split()
        for _ in range(rng.randint(1, 4)):
            copy = list(base)
            copy[rng.randrange(200)] = "edited"
            texts.append(" ".join(copy))
    got = {r.doc_id: r.class_id for r in near_copies.grouped(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    none = (np.zeros(0, np.uint64), np.zeros(0))
    bags = list(near_copies._bags(pa.array(texts), none))
    for i in range(len(texts)):
        for j in range(i):
            assert (got[i] == got[j]) == (near_copies.similarity(bags[i], bags[j]) >= 0.8)


def test_copies_that_are_like_only_their_original_form_one_group(spark):
    rng, original = random.Random(11), _prose(500, 1000).split()
    texts = []
    for i in range(1000):
        copy = list(original)
        for at in rng.sample(range(5, 995), 5):
            copy[at] = f"edit{i}"
        texts.append(" ".join(copy))
    texts.insert(600, " ".join(original))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bags = list(near_copies._bags(pa.array(texts), near_copies.frequent_shingles(documents)))
    like = {i for i in range(len(texts)) if near_copies.similarity(bags[i], bags[600]) >= 0.8}
    assert len(like) > 990 and sum(near_copies.similarity(bags[i], bags[i + 1]) >= 0.8 for i in range(500)) < 5
    got = {r.doc_id: r.class_id for r in near_copies.grouped(documents).collect()}
    assert {got[i] for i in like} == {min(like)}


def test_blocks_have_the_similarities_of_single_pairs():
    rng, base = random.Random(3), _prose(900, 300).split()
    texts = [" ".join(base[: rng.randrange(100, 300)] + _prose(i, 20).split()) for i in range(40)] + ["", None, "one", "la la " * 3000, "la la " * 2900]
    outside = np.arange(len(texts)) % 3 == 0
    bags = list(near_copies._bags(pa.array(texts), (np.zeros(0, np.uint64), np.zeros(0))))
    got = near_copies._similarities(pa.array(texts), outside, (np.zeros(0, np.uint64), np.zeros(0)))
    want = [[near_copies.similarity(bags[i], bags[j]) for j in np.flatnonzero(~outside)] for i in np.flatnonzero(outside)]
    assert got == pytest.approx(np.array(want)) and (got >= 0.8).any()


def test_links_join_the_rows_and_columns_that_they_lead_to():
    linked = np.array([[0, 1, 1, 0, 0], [0, 0, 1, 1, 0], [0, 0, 0, 0, 0]], bool)
    row, column = near_copies._joined(linked)
    assert list(row) == [1, 1, -1] and list(column) == [0, 1, 1, 1, 4]
    for shape in ((3, 0), (0, 3)):
        row, column = near_copies._joined(np.zeros(shape, bool))
        assert list(row) == [-1] * shape[0] and list(column) == list(range(shape[1]))


def test_groups_in_a_crowded_band_are_those_of_all_pairs(spark):
    rng, passage = random.Random(21), _prose(700, 300).split()
    texts = []
    for i in range(700):  # pairs by chance a little more or a little less alike than near copies
        own = passage + [f"own{i}x{k}" for k in range(rng.randrange(4, 16))]
        texts.append(" ".join(own))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bags = list(near_copies._bags(pa.array(texts), near_copies.frequent_shingles(documents)))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and near_copies.similarity(bags[i], bags[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 20 < len(set(group)) < 680
    assert {r.doc_id: r.class_id for r in near_copies.grouped(documents).collect()} == dict(enumerate(group))


def test_only_frequent_shingles_leave_the_executors(spark, monkeypatch):
    texts = [_prose(i, 50) + (" one two three four five" if i % 10 == 0 else "") for i in range(300)]
    documents = spark.createDataFrame([(x,) for x in texts], "text string").repartition(20)
    received, to_arrow = [], type(documents).toArrow
    monkeypatch.setattr(type(documents), "toArrow", lambda self: received.append(to_arrow(self)) or received[-1])
    hashes, share = near_copies.frequent_shingles(documents)
    counts = Counter(x for w in map(str.split, texts) for x in {tuple(w[i : i + 5]) for i in range(len(w) - 4)})
    assert sorted(share * 300) == pytest.approx(sorted(n for n in counts.values() if n > 3))
    assert sum(len(x) for x in received) < 1000


def test_classifier_finds_hidden_positives(spark):
    rng = random.Random(5)
    rows = [(i, _prose(i) + (" grumblefoo" if i % 5 == 0 else ""), 1 if i % 5 == 0 and rng.random() < 0.5 else None) for i in range(900)]
    model = positive_unlabelled.fit(spark.createDataFrame(rows, "doc_id bigint, text string, label int"), prior=0.15)
    score = model.score(pa.array([_prose(10_000 + i) + (" grumblefoo" if i % 2 else "") for i in range(200)]))
    assert np.mean((score >= 0.5) == (np.arange(200) % 2 == 1)) > 0.95


def test_scores_of_odd_rows(spark, folder):
    for job in (classifiers.toxicity_scores, classifiers.quality_scores):
        rows = job(spark, folder).collect()
        assert len(rows) == len(ODD) + 2 and all(0 <= r.score <= 1 for r in rows)


def test_stages_keep_the_columns_and_survive_odd_and_empty_tables(spark, odd, folder):
    for docs in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, folder).checkpoint()
            assert name == "packing" or docs.columns == odd.columns, name


def test_a_batch_decided_again_keeps_the_same_documents(spark):
    index = exact_copies.new_index(spark)
    batch = spark.createDataFrame([(1, "One"), (2, "one"), (3, "two")], "doc_id bigint, text string")
    later = spark.createDataFrame([(9, "ONE"), (8, "four")], "doc_id bigint, text string")
    for _ in range(2):
        assert {r.doc_id for r in exact_copies.without_copies(batch, index).collect()} == {2, 3}
    assert [r.doc_id for r in exact_copies.without_copies(later, index).collect()] == [8]


def test_filters_leave_columns_of_any_name_as_they_were(spark):
    names = ["score", "_text", "_id", "_digest", "_own", "id", "own", "row", "label", "trusted", "known", "kept"]
    rows = [(i, _prose(i), *[f"{name} {i}" for name in names]) for i in range(8)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, " + ", ".join(f"{n} string" for n in names))
    labels = spark.createDataFrame([(i, 0) for i in range(8)], "doc_id bigint, toxic int")
    for kept in (
        classifiers.without_toxic(documents, labels),
        exact_copies.without_copies(documents, exact_copies.new_index(spark)),
        near_copies.without_near_copies(documents),
    ):
        assert sorted(map(tuple, kept.collect())) == rows and kept.columns == documents.columns
    assert [r[2:] for r in sorted(map(tuple, secrets.masked(documents).collect()))] == [r[2:] for r in rows]
