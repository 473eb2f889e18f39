"""Allow and block rules for URLs, in a trie over reversed host labels and path segments.

A rule has a host and a path. It fits its host and all subdomains, for paths
that start with its path. The rule with the longest host wins, then the one with
the longest path; of an allow and a block rule for the same place, the block
rule wins. A URL costs one walk, whatever the number of rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: The trie goes to every task, so its size is checked.
MAX_RULES = 1_000_000

_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_JUDGED = StructType([StructField(name, StringType()) for name in ("host", "path", "rule", "verdict")])


class _Node:
    __slots__ = ("below", "ends", "paths")

    def __init__(self):
        self.below: dict[str, _Node] = {}
        self.ends: dict[str, tuple[str, str]] = {}  # the start of a further segment -> rule and verdict
        self.paths: _Node | None = None  # for a host: the paths that have rules there


class UrlTrie:
    """Rules as ``(verdict, host, path)``, with the verdict ``allow`` or ``block``. A path is empty or starts with ``/``."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._root, self._longest = _Node(), 0
        for count, (verdict, host, path) in enumerate(rules, start=1):
            if count > MAX_RULES:
                raise ValueError(f"more than {MAX_RULES} rules; join them by host instead of sending them to every task")
            if verdict not in ("allow", "block") or path and path[0] != "/":
                raise ValueError(f"not a rule: {verdict} {host}{path}")
            host = host.translate(_CAPITALS)
            node = self._root
            for label in reversed(host.split(".")) if host else ():
                node = node.below.setdefault(label, _Node())
            node.paths = node.paths or _Node()
            # An empty path fits every path; it lies above the first segment.
            node, end = node.paths, None
            if path:
                *whole, end = path[1:].split("/")
                node = node.below.setdefault("/", _Node())
                for segment in whole:
                    node = node.below.setdefault(segment + "/", _Node())
                self._longest = max(self._longest, len(end))
            if node.ends.get(end, ("", ""))[1] != "block":
                node.ends[end] = host + path, verdict

    def _by_path(self, node: _Node, path: str) -> tuple[str, str] | None:
        found = node.ends.get(None)
        node = node.below.get("/") if path else None
        rest = path[1:]
        while node:
            segment, slash, rest = rest.partition("/")
            for size in range(min(len(segment), self._longest), -1, -1):
                if segment[:size] in node.ends:
                    found = node.ends[segment[:size]]
                    break
            node = node.below.get(segment + "/") if slash else None
        return found

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """Text and verdict of the longest rule that fits, if any does."""
        node, found = self._root, None
        labels = reversed(host.split(".")) if host else iter(())
        while node:
            if node.paths:
                found = self._by_path(node.paths, path) or found
            node = node.below.get(next(labels, None))
        return found


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://``."""
    parts = _URL.search(url or "")
    return (parts[1].translate(_CAPITALS), parts[2]) if parts else ("", "")


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for the column ``url``.

    ``rule`` is the host and path of the rule that decided, or null;
    ``verdict`` is then ``otherwise``. A null or malformed URL has an empty
    host and path. Columns of these names are replaced; all others pass
    through.
    """
    trie = UrlTrie(rules)

    @F.arrow_udf(_JUDGED)
    def judge(urls: pa.Array) -> pa.Array:
        rows = []
        for url in urls.to_pylist():
            host, path = split_url(url)
            rows.append((host, path, *(trie.match(host, path) or (None, otherwise))))
        columns = zip(*rows) if rows else [[]] * 4
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], _JUDGED.names)

    judged = pages.withColumn("_judged", judge.asNondeterministic()("url"))
    return judged.withColumns({name: F.col(f"_judged.{name}") for name in _JUDGED.names}).drop("_judged")
