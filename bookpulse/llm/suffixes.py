"""Removing repeated byte strings with a sparse suffix array.

Suffixes are taken where an anchor of a repeated window lies. Spark samples
their leading bytes and splits the range of these into partitions. Suffixes
with the same leading bytes never lie on two sides of a splitter, so nothing
has to be compared across the boundaries. Each partition sorts the windows
around its suffixes by multikey quicksort, with characters of eight bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.common import slices, whole_text
from bookpulse.llm.windows import Rule, columns, group_starts, is_later, repeated_spans, spans_of

# Bytes of an anchor; the first eight of them lead its suffix.
ANCHOR = 16


def equal_strings(flat: np.ndarray, at: np.ndarray, group: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the strings that begin at ``at`` equal another one of their group, and in which new group they are.

    Every round splits all groups by their next eight bytes at once and drops
    the strings that are alone.
    """
    rows = np.arange(len(at))
    eight = np.lib.stride_tricks.sliding_window_view(np.append(flat, np.zeros(8, np.uint8)), 8)
    eight = np.ascontiguousarray(eight).view(">u8").ravel().astype(np.uint64)
    for depth in [*range(0, width - 8, 8), width - 8]:
        character = eight[at[rows] + depth]
        order = np.lexsort((character, group))
        rows, start = rows[order], group_starts(group[order], character[order])
        shared = np.bincount(start, minlength=len(start))[start] > 1
        rows, group = rows[shared], start[shared]
    return rows, group


def repeated_strings(contexts: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, starts and stops of the strings of ``width`` bytes that occur earlier in these contexts."""
    content = contexts.column("content").to_pylist()
    gram, doc, start, anchor = columns(contexts, "gram", "doc_id", "start", "anchor")
    size = np.fromiter(map(len, content), np.int64, len(content))
    number = size - width + 1
    context = np.repeat(np.arange(len(content)), number)
    inner = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    # Equal strings have the same anchor at the same place.
    group = np.unique(gram, return_inverse=True)[1][context] * width + anchor[context] - inner
    rows, group = equal_strings(np.frombuffer(b"".join(content), np.uint8), (np.cumsum(size) - size)[context] + inner, group, width)
    doc, start = doc[context[rows]], start[context[rows]] + inner[rows]
    order = np.lexsort((start, doc, group))
    doc, start, group = doc[order], start[order], group[order]
    later = is_later(doc, start, group_starts(group), within=True)
    return doc[later], start[later], start[later] + width


def whole_characters(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans without the characters that they cut in two."""
    inside = lambda i: i < len(text) and text[i] & 0xC0 == 0x80
    found = []
    for start, stop in spans:
        while inside(start):
            start += 1
        while inside(stop):
            stop -= 1
        found.append((start, stop))
    return found


def remove_repeated_bytes(docs: DataFrame, width: int = 100, characters: bool = False) -> DataFrame:
    """``left`` (the bytes that don't repeat), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document, with its columns in ``row``.

    A byte goes if it lies in a string of ``width`` bytes that also starts
    earlier: in a document with a smaller id or before in the same one. With
    ``characters``, a character goes only if all its bytes do. A null text
    counts as empty. Rows that repeat an id count as one document and lose the
    same bytes; rows without an id keep their text.
    """

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), spans_of(batch)):
                if characters:
                    spans = whole_characters(text, spans)
                edges = [0, *(edge for span in spans for edge in span), len(text)]
                left = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((left, len(text), len(text) - len(left), len(spans)))
            arrays = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.binary(), *[pa.int64()] * 3))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *arrays], ["row", "left", "n_bytes", "n_removed", "n_spans"])

    rule = Rule(width, min(ANCHOR, width // 2), words=False, within=True)
    lead = F.substring("content", F.col("anchor").cast("int") + 1, F.lit(min(8, rule.gram)))
    spans = repeated_spans(docs, rule, lambda contexts: repeated_strings(contexts, width), lambda contexts: contexts.repartitionByRange(lead))
    # The text goes beside the row, in bytes.
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), whole_text().cast("binary").alias("text"))
    joined = rows.join(spans, F.col("row.doc_id") == F.col("doc_id"), "left").drop("doc_id")
    schema = rows.select("row").schema.add("left", "binary")
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return joined.mapInArrow(remove, schema)
