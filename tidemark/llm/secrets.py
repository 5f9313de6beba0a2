"""Find and mask credentials in source code, configuration and prose.

A small lexer reads ``name = literal`` pairs in the syntaxes that code and
configuration share: ``=``, ``:``, ``:=`` and ``=>``, quoted or bare, in JSON,
YAML, shell and most programming languages.  A name that is assigned another
name takes over that name's literal.  Each literal is scored by the words in
the names it reaches and by its own look; high scores are secrets of kind
``named``.  Three fixed token kinds are always reported: ``assign`` (a credential
word with a value), ``access`` (cloud access keys) and ``hex`` (long hex digests).

Null and empty texts have no findings.  Offsets are code points, end exclusive.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.frames import map_columns

KINDS = ("assign", "access", "hex", "named")
MASK = "<secret>"
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
# A name starts only where no other could, and repetitions never give back what they took: long runs are read once.
_PAIR = re.compile(
    r"""(?<![\w$.-])[\d.-]*+(?P<name>[A-Za-z_$][\w$.-]*+)["'\]]{0,2}[\x20\t]*+(?::=|=>|=(?!=)|:(?!//))[\x20\t]*+"""
    r"""(?:\"{3}(?P<long_double>(?:[^"\\]+|\\[\s\S]|"(?!""))++)\"{3}|'{3}(?P<long_single>(?:[^'\\]+|\\[\s\S]|'(?!''))++)'{3}"""
    r"""|"(?P<double>(?:[^"\\]+|\\[\s\S])++)"|'(?P<single>(?:[^'\\]+|\\[\s\S])++)'|(?P<bare>[^\s"',;(){}\[\]<>]+))""",
    re.ASCII,
)
_KEY_BLOCK = re.compile(r"\s*-----BEGIN [A-Z0-9 ]*PRIVATE KEY")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
#: How much each word of a name speaks for a credential.
NAME_SCORES = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "credentials": 3, "apikey": 3,
    "token": 2, "auth": 2, "private": 1, "access": 1, "api": 1, "key": 1, "signing": 1, "encryption": 1, "bearer": 2,
}
NAMED_FROM = 4.0


@dataclass(frozen=True)
class Finding:
    kind: str
    start: int
    end: int
    value_start: int  # what ``mask`` hides reaches from here to ``end``


def _name_score(name: str) -> float:
    return sum(NAME_SCORES.get(part.lower(), 0) for part in set(_NAME_PARTS.findall(name)))


def _literal_score(literal: str) -> float:
    """From 0 for words and short values to 3 for long random ones and private keys; 1 for several words, which may be a passphrase."""
    if len(literal) < 8 or literal.startswith(("$", "%", "http:", "https:")):
        return 0
    if _KEY_BLOCK.match(literal):
        return 3
    parts = literal.split()
    if len(parts) > 1 and len(literal) < 32 * len(parts):  # encoded keys have longer lines
        return 1
    literal = "".join(parts)
    n = len(literal)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(literal[:256]).values()) if n <= 256 else 4.0
    kinds = sum(any(test(c) for c in literal[:256]) for test in (str.isdigit, str.isupper, str.islower))
    return min(3.0, max(0.0, entropy - 2) + 0.5 * (kinds - 1))


def _named(text: str) -> list[Finding]:
    bound: dict[str, tuple[int, int]] = {}  # the literal that each name stands for
    reach: dict[tuple[int, int], float] = {}  # the best score of the names that a literal reaches
    after = 0
    while m := _PAIR.search(text, after):
        group = m.lastgroup
        at = m.span(group)
        after = m.end()
        if group in ("double", "single") and "\n" in m[group] and (_name_score(m["name"]) < 2 or text[after : after + 1].isalnum()):
            after = at[0]  # more likely an apostrophe or a stray quote than a literal
            continue
        if group == "bare":
            at = bound.get(m[group].rstrip("."), at)
        bound[m["name"]] = at
        reach[at] = max(reach.get(at, 0), _name_score(m["name"]))
    return [
        Finding("named", start, end, start)
        for (start, end), score in reach.items()
        if score >= 2 and (own := _literal_score(text[start:end])) >= 1 and score + own >= NAMED_FROM
    ]


def find_secrets(text: str | None) -> list[Finding]:
    """All findings in a text, by start and then kind."""
    if not text:
        return []
    found = [Finding("hex", *m.span(), m.start()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [Finding("access", *m.span(), m.start()) for m in _ACCESS.finditer(text)]
    if ":" in text or "=" in text:
        found += [Finding("assign", *m.span(), m.start(1)) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
        found += _named(text)
    return sorted(found, key=lambda f: (f.start, KINDS.index(f.kind), f.end))


def mask(text: str | None) -> str | None:
    """The text with the value of every finding replaced by ``MASK``."""
    out, done = [], 0
    for start, end in sorted((f.value_start, f.end) for f in find_secrets(text)):
        if start >= done:
            out += [text[done:start], MASK]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def masked(documents: DataFrame) -> DataFrame:
    """The documents with their secrets masked and ``n_chars`` counted anew; none is left out."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [mask(x) for x in batch.column("text").to_pylist()]
        return [pa.array(texts, pa.string()), pa.array([len(x or "") for x in texts], pa.int64())]

    return map_columns(documents, documents.columns, {"text": "string", "n_chars": "bigint"}, compute).select(*documents.columns)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secrets of every document and say where they are."""

    def joined(found: list[Finding]) -> str:
        return ",".join(f"{f.kind}:{f.start}:{f.end}" for f in found)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        each = [find_secrets(x) for x in batch.column("text").to_pylist()]
        counts = [pa.array([sum(f.kind == k for f in x) for x in each], pa.int64()) for k in KINDS]
        digests = [hashlib.sha256(joined([f for f in x if f.kind != "named"]).encode()).hexdigest() for x in each]
        return [*counts[:3], pa.array(digests, pa.string()), pa.array([joined(x) for x in each], pa.string()), counts[3]]

    new = {"n_assign": "bigint", "n_access": "bigint", "n_hex": "bigint", "base_sha256": "string", "spans": "string", "n_named": "bigint"}
    return map_columns(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), ["doc_id"], new, compute)
