"""Allow and block lists for URLs: a trie over reversed host labels, then path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.common import lower_ascii


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"


@dataclass
class Node:
    below: dict[str, Node] = field(default_factory=dict)
    paths: Node | None = None  # of a host: the trie of its rules' path segments
    ends: dict[str, Rule] = field(default_factory=dict)  # of a path: rules by the beginning of their last segment


def build_trie(rules: Iterable[Rule]) -> Node:
    root = Node()
    for rule in rules:
        node = root
        for label in reversed(rule.host.split(".")):
            node = node.below.setdefault(label, Node())
        node.paths = node = node.paths or Node()
        *segments, last = rule.path.split("/")
        for segment in segments:
            node = node.below.setdefault(segment, Node())
        if last not in node.ends or rule.verdict == "block":
            node.ends[last] = rule
    return root


def longest_path(node: Node, path: str) -> Rule | None:
    found = None
    for segment in path.split("/"):
        for size in range(len(segment), -1, -1) if node.ends else ():
            if segment[:size] in node.ends:
                found = node.ends[segment[:size]]
                break
        node = node.below.get(segment)
        if node is None:
            break
    return found


def longest_match(root: Node, host: str, path: str) -> Rule | None:
    """The rule of the most specific host that has one for this path, and of those the one with the longest path."""
    found, node = None, root
    for label in reversed(host.split(".")):
        node = node.below.get(label)
        if node is None:
            break
        if node.paths and (rule := longest_path(node.paths, path)):
            found = rule
    return found


def split_url(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host`` (lower case) and ``path``; both are empty without a ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return pages.select("page_id", lower_ascii(part(1)).alias("host"), part(2).alias("path"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow", most: int = 200_000) -> DataFrame:
    """``page_id``, ``host``, ``path``, the longest matching ``rule`` and its ``verdict`` for every page.

    Without a matching rule, ``rule`` is null and the verdict is ``default``;
    that holds for null and malformed URLs too. If a host and path are both
    allowed and blocked, they are blocked. A trie is sent to the tasks with at
    most ``most`` rules; a longer list is split into several tries that are
    matched one after another, and the longest match of all wins.
    """

    def match(trie):
        def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.to_pylist()
                for row in rows:
                    new = longest_match(trie.value, row["host"], row["path"])
                    rank = [new.host.count(".") + 1, len(new.path), int(new.verdict == "block")] if new else []
                    if new and rank > (row["rank"] or []):
                        row |= {"rule": new.host + new.path, "verdict": new.verdict, "rank": rank}
                yield pa.RecordBatch.from_pylist(rows, batch.schema)

        return judge

    none = F.lit(None)
    judged = split_url(pages).withColumns(
        {"rule": none.cast("string"), "verdict": F.lit(default), "rank": none.cast("array<int>")})
    for start in range(0, len(rules), most):
        trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules[start:start + most]))
        judged = judged.mapInArrow(match(trie), judged.schema)
    return judged.drop("rank")
