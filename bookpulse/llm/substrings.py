"""Removing repeated passages of words with suffix automata.

A suffix automaton of a reference text tells for each word of another text how
many words up to there occur in the reference (matching statistics). The
reference for a corpus is the corpus itself, which has no size bound and can't
be sent to every task. So it is cut into shards: the passages around one
anchor. Each shard's automaton is built where its passages are, and later
documents stream through it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bookpulse.llm.common import slices
from bookpulse.llm.windows import Rule, columns, documents, repeated_spans, spans_of

# Words of an anchor.
ANCHOR = 8


class SuffixAutomaton:
    """All substrings of the word lists added to it."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _suffix(self, state: int, word: bytes) -> int:
        """The state for the longest string of ``state`` followed by ``word`` alone, split off if needed."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._suffix(last, word)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._suffix(state, word)
            last = new

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """After each word: how many words up to there occur together in the reference."""
        state = matched = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            yield matched


def repeated_passages(contexts: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, starts and stops of the windows of ``width`` words that these contexts share with smaller ids."""
    found: list[tuple[int, int, int]] = []
    gram, doc, start = (x.tolist() for x in columns(contexts, "gram", "doc_id", "start"))
    rows = zip(gram, doc, start, contexts.column("content").to_pylist())
    for _, shard in groupby(rows, key=lambda row: row[0]):
        automaton = SuffixAutomaton()
        for number, own in groupby(shard, key=lambda row: row[1]):
            new = []
            for _, _, first, content in own:
                words = content.split()
                ends = [i for i, n in enumerate(automaton.matches(words), first + 1) if n >= width]
                found += ((number, end - width, end) for end in ends)
                if len(ends) <= len(words) - width:  # something in here is new
                    new.append(words)
            for words in new:
                automaton.add(words)
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """``doc_id``, ``text`` without what repeats (words joined by one space), ``n_words`` and ``n_removed`` of every document.

    A word goes if it lies in a window of ``width`` words that also starts in
    a document with a smaller id. A null text has no words. Rows that repeat
    an id count as one document and lose the same words; rows without an id
    keep theirs.
    """

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), spans_of(batch)):
                words = text.split()
                edges = [0, *(edge for span in spans for edge in span), len(words)]
                left = [word for a, b in zip(edges[::2], edges[1::2]) for word in words[a:b]]
                rows.append((b" ".join(left), len(words), len(words) - len(left)))
            arrays = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", "text", "n_words", "n_removed"])

    rule = Rule(width, min(ANCHOR, -(-width // 2)), words=True, within=False)
    spans = repeated_spans(docs, rule, lambda contexts: repeated_passages(contexts, width), lambda contexts: contexts.repartition("gram"))
    return documents(docs).join(spans, "doc_id", "left").mapInArrow(remove, "doc_id long, text binary, n_words long, n_removed long")
