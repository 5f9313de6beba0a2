"""Whole queries beside short plain versions.  All texts, credentials and addresses are made up for the tests."""

import hashlib
import re
import zlib
from collections import defaultdict

from tidemark.llm import exact_copies, katz, secrets, url_rules

KEY = "AKIA" + "Q7" * 8
TEXTS = [
    None, "", "nothing here", f"Password = 'abcdefgh' {KEY} " + "0a" * 16, 'TOKEN":"short" token: longenough1', "api_key:=x api-key: 12345678",
    "passwd = token = abcdefghij", "é😀 secret:\tabcdefgh secret: abcd+/_.=-", f"AKIA12 {KEY[:15]} {KEY[:16]}", "f" * 31 + " " + "F" * 40 + " " + "e" * 33,
    "APIKEY=" + "z" * 50_000, "\u017fecret: abcdefgh", "secret: " + "ab12" * 10, f"secret={KEY}",
]


def _base_spans(text):
    found = []
    for m in re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text, re.ASCII):
        if m[1].isascii() and len(m[2]) >= 8:
            found.append((m.start(), 0, m.end()))
    for kind, pattern, least in ((1, "AKIA[A-Z0-9]+", 16), (2, "[0-9a-f]+", 32)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return sorted(found)


def test_base_secrets_match_a_plain_search(spark, tmp_path):
    rows = [*enumerate(TEXTS), (3, TEXTS[3])]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    out = secrets.secret_spans(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in out) == sorted(i for i, _ in rows)
    for r in out:
        base = _base_spans(TEXTS[r.doc_id] or "")
        spans = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in base]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(kind == k for _, kind, _ in base) for k in range(3))
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("named")] == spans


def test_verdicts_match_a_plain_search_of_all_rules(spark, tmp_path):
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "com", "xcom", "notexample.com", "shop.net", "net", "", ".com", "a..com", "example.com:80"]
    paths = ["", "/", "/en", "/en/", "/en/a/b", "//en/", "/EN/", "/es/x", "/fr/", "?en/", "#/en/", "/e?/en/", "/fr/?x#y"]
    urls = [None, "", "example.com/en/", "://net/es/", "http:/com/", "x://a://com/"] + [f"https://{h}{p}" for h in hosts for p in paths]
    spark.createDataFrame([*enumerate(urls), (1, "")], "page_id bigint, url string").write.parquet(f"{tmp_path}/pages.parquet")
    out = url_rules.page_verdicts(spark, str(tmp_path)).collect()
    assert len(out) == len(urls) + 1
    for r in out:
        _, found, rest = (urls[r.page_id] or "").partition("://")
        host = re.split("[/?#]", rest)[0] if found else ""
        path = re.split("[?#]", rest[len(host) :])[0] if found else ""
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fits = [x for x in url_rules.PAGE_RULES if f".{host}".endswith(f".{x.host}") and path.startswith(x.path)]
        best = max(fits, key=lambda x: len(x.host + x.path), default=None)
        assert (r.host, r.path) == (host, path)
        assert (r.rule, r.verdict) == ((best.host + best.path, best.verdict) if best else (None, "allow")), urls[r.page_id]


def test_copy_groups_match_a_plain_grouping(spark, tmp_path):
    texts = [None, "", " ", "One", "ONE", "one", "one ", "É", "é", "İ", "i̇", "x" * 100_000, "X" * 100_000, "K", "\u212a"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(i)  # of bytes, only A-Z have lower case
    expected = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text).hexdigest()) for text, ids in groups.items() for i in ids}
    out = exact_copies.copy_groups(spark, str(tmp_path)).collect()
    assert len(out) == len(texts)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in out} == expected


def test_an_empty_table_and_one_without_training_text_have_scores(spark, tmp_path):
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 10 == 0)
    for name, rows in (("empty", []), ("unlearnt", [(held, "a b")])):
        spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
    assert katz.document_scores(spark, f"{tmp_path}/empty").collect() == []
    (row,) = katz.document_scores(spark, f"{tmp_path}/unlearnt").collect()
    assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens, row.score) == (True, 3, 0, 0, 0)
