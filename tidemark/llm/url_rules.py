"""Allow or block web addresses by host and path rules.

Rules form a trie over reversed host labels, and below each host over path
segments.  A rule fits its host, all subdomains, and every path that starts
with the rule's.  The longest fit decides: the one with most host labels, then
the one with the longest path.  The trie is as small as the rule list, which
the caller writes down, so every task gets a copy.

Addresses that are null or have no ``://`` have an empty host and path, which no
rule fits.  Without a fitting rule the default verdict holds.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.frames import map_columns


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


#: The rules that page selection applies.
PAGE_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
_PARTS = re.compile(r"[^/?#]*")
_PATH = re.compile(r"[^?#]*")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path."""
    if url is None or (at := url.find("://")) < 0:
        return "", ""
    host = _PARTS.match(url, at + 3)
    return host[0].translate(_LOWER), _PATH.match(url, host.end())[0]


class RuleTrie:
    """``""`` leads from a host's node to its paths; in a path, a rule's last segment may be the start of a longer one."""

    def __init__(self, rules: list[Rule]):
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault("", {"next": {}, "last": {}})
            *segments, last = rule.path.split("/")
            for segment in segments:
                node = node["next"].setdefault(segment, {"next": {}, "last": {}})
            node["last"][last] = rule

    def match(self, host: str, path: str) -> Rule | None:
        node, hosts = self.root, []
        for label in reversed(host.split(".")) if host else ():
            node = node.get(label) if label else None
            if node is None:
                break
            if "" in node:
                hosts.append(node[""])
        segments = path.split("/")
        return next((rule for node in reversed(hosts) if (rule := self._longest(node, segments))), None)

    @staticmethod
    def _longest(node: dict | None, segments: list[str]) -> Rule | None:
        best = None
        for segment in segments:
            starts = [last for last in node["last"] if segment.startswith(last)]
            best = node["last"][max(starts, key=len)] if starts else best
            node = node["next"].get(segment)
            if node is None:
                break
        return best


def judged(pages: DataFrame, rules: list[Rule], keep: list[str], default: str = "allow") -> DataFrame:
    """``keep`` columns of ``pages`` with the host, path, rule and verdict of each ``url``."""
    trie = RuleTrie(rules)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        parts = [split_url(url) for url in batch.column("url").to_pylist()]
        fits = [trie.match(*p) for p in parts]
        columns = [[p[0] for p in parts], [p[1] for p in parts], [f and f.host + f.path for f in fits], [f.verdict if f else default for f in fits]]
        return [pa.array(c, pa.string()) for c in columns]

    return map_columns(pages, keep, dict.fromkeys(("host", "path", "rule", "verdict"), "string"), compute)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Say for every page whether its address is allowed, and by which rule."""
    return judged(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"), PAGE_RULES, ["page_id"])
