"""Finding windows of tokens that occur more than once in a corpus, without comparing all of them.

In each window of ``width`` tokens the short token sequence (gram) with the
least hash is its anchor. Equal windows have equal anchors at equal places, so
only windows whose anchors are equal need to be compared. Neighbouring windows
mostly share their anchor; such a run, with the text it covers (its context),
is one row. Of runs with the same context all but the first are repeated as a
whole. Contexts that share an anchor but differ elsewhere may still share some
windows: their texts are brought together by anchor and compared by the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.common import held, slices, staged, whole_text

U = np.uint64
BASE, MIX = U(0x9E3779B97F4A7C15), U(0xBF58476D1CE4E5B9)
BLOCK = 1 << 20
# Random odd numbers that stand for the 256 bytes in hashes.
BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * U(2) + U(1)
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Rule(NamedTuple):
    """What counts as repeated: windows of ``width`` tokens, anchored by ``gram`` tokens.

    ``words``: tokens are words, else bytes. ``within``: a window may also
    repeat an earlier one of the same document.
    """

    width: int
    gram: int
    words: bool
    within: bool


class Texts:
    """The texts of a batch as tokens side by side; ``begin`` and ``end`` are the bytes that a token covers."""

    def __init__(self, texts: list[bytes], words: bool):
        self.content = b"\n".join([*texts, b""])
        flat = np.frombuffer(self.content, np.uint8)
        size = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        first = np.cumsum(size) - size
        if words:
            edges = np.flatnonzero(np.diff(~SPACES[flat], prepend=False))
            self.begin, self.end = edges[::2], edges[1::2]
            sums, (_, down) = prefix_sums(BYTES[flat]), powers(len(flat) + 1)
            hashed = (sums[self.end] - sums[self.begin]) * down[self.begin]
            self.tokens = (hashed ^ hashed >> U(29)) * MIX | U(1)
            self.start = np.searchsorted(self.begin, first)
            self.stop = np.append(self.start[1:], len(self.begin))
        else:
            self.begin = np.arange(len(flat))
            self.end = self.begin + 1
            self.tokens, self.start, self.stop = BYTES[flat], first, first + size - 1


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base and of its inverse, modulo 2 to the 64."""

    def table() -> tuple[np.ndarray, np.ndarray]:
        size, inverse = 1 << max(20, (n - 1).bit_length()), U(pow(int(BASE), -1, 1 << 64))
        return tuple(np.cumprod(np.append(U(1), np.full(size - 1, x)), dtype=U) for x in (BASE, inverse))

    return held("powers", table, lambda found: len(found[0]) >= n)


def prefix_sums(tokens: np.ndarray) -> np.ndarray:
    """Sums of which (sums[j] - sums[i]) / base^i is the hash of tokens i to j."""
    sums = np.zeros(len(tokens) + 1, U)
    np.cumsum(tokens * powers(len(tokens) + 1)[0][:len(tokens)], out=sums[1:])
    return sums


def slide(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every window."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def find_runs(texts: Texts, rule: Rule) -> tuple[np.ndarray, ...]:
    """The runs of windows with one anchor: first token, end token, tokens before the anchor, gram, context."""
    found = [(np.empty(0, np.int64),) * 3 + (np.empty(0, U),) * 2]
    stop = np.repeat(texts.stop, np.diff(texts.start, append=len(texts.tokens)))
    for offset in range(0, len(texts.tokens) - rule.width + 1, BLOCK):
        tokens = texts.tokens[offset:offset + BLOCK + rule.width - 1]
        sums, (_, down) = prefix_sums(tokens), powers(len(tokens) + 1)
        grams = (sums[rule.gram:] - sums[:-rule.gram]) * down[:len(tokens) - rule.gram + 1]
        grams = (grams ^ grams >> U(29)) * MIX
        grams ^= grams >> U(32)
        # The place in the lower bits: of equal grams the first is the anchor.
        place = U(2 * BLOCK - 1)
        ranked = (grams & ~place) | np.arange(len(grams), dtype=U)
        anchor = (slide(ranked, rule.width - rule.gram + 1) & place).astype(np.int64)
        # Windows that reach into the next text are none.
        ends = np.arange(offset + rule.width, offset + rule.width + len(anchor))
        anchor[ends > stop[offset:offset + len(anchor)]] = -1
        change = np.flatnonzero(np.diff(anchor, prepend=-2))
        last = np.append(change[1:], len(anchor)) - 1 + rule.width
        kept = anchor[change] >= 0
        first, last = change[kept], last[kept]
        at = anchor[first]
        context = (sums[last] - sums[first]) * down[first]
        context = (context ^ context >> U(31)) * MIX + (at - first).astype(U) * BASE + (last - first).astype(U)
        found.append((first + offset, last + offset, at - first, grams[at], context))
    return tuple(np.concatenate(x) for x in zip(*found))


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """For sorted keys: the row at which each row's group of equal keys begins."""
    new = np.zeros(len(keys[0]), bool)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def is_later(doc: np.ndarray, start: np.ndarray, first: np.ndarray, within: bool) -> np.ndarray:
    """Whether each row comes after the first row of its group, as far as the rule counts it."""
    later = doc > doc[first]
    return later | ((doc == doc[first]) & (start > start[first])) if within else later


def merge_spans(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each document that overlap or touch, joined."""
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    if not len(doc):
        return doc, start, stop
    # Later documents are moved up, so that one running maximum serves all.
    shift = np.cumsum(np.diff(doc, prepend=doc[0]) != 0) * (int(stop.max()) + 1)
    reach = np.maximum.accumulate(stop + shift)
    new = np.flatnonzero(np.append(True, (start + shift)[1:] > reach[:-1]) | (np.diff(shift, prepend=-1) != 0))
    last = np.append(new[1:], len(doc)) - 1
    return doc[new], start[new], reach[last] - shift[last]


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The sorted rows in tables that never part equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if not len(keys):
            continue
        cut = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1])
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [table.column(name).to_numpy() for name in names]


def repeated_spans(docs: DataFrame, rule: Rule, compare: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]],
                   shuffle: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``doc_id`` and ``spans`` (start and stop tokens) of the windows that also occur earlier.

    Earlier means in a document with a smaller id (ids are integers) or, if the
    rule says so, before in the same one. Rows that repeat an id count as the
    same document; rows without an id are not searched.

    ``compare`` gets contexts (gram, doc_id, start, anchor, content), always
    all that share a gram, and returns documents, starts and stops of what
    repeats. ``shuffle`` brings contexts with equal grams into one partition.
    """
    texts = documents(docs).where("doc_id IS NOT NULL")

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=2 << 20):
            tokens = Texts(batch.column("text").to_pylist(), rule.words)
            first, last, anchor, gram, context = find_runs(tokens, rule)
            text = np.searchsorted(tokens.start, first, side="right") - 1
            doc = batch.column("doc_id").to_numpy()[text]
            start, stop = first - tokens.start[text], last - tokens.start[text]
            order = np.lexsort((start, doc, context, gram))
            doc, start, stop, anchor, gram, context = (x[order] for x in (doc, start, stop, anchor, gram, context))
            later = is_later(doc, start, group_starts(gram, context), rule.within)
            # Copies within this slice are settled here; they travel by document, not with the frequent gram.
            settled = merge_spans(doc[later], start[later], stop[later])
            none = np.zeros(len(settled[0]), np.int64)
            new = [x[~later] for x in (gram.view(np.int64), context.view(np.int64), doc, start, stop, anchor)]
            old = [(settled[0].astype(U) * MIX).view(np.int64), none, *settled, none - 1]
            arrays = [pa.array(np.concatenate(x)) for x in zip(new, old)]
            yield pa.RecordBatch.from_arrays(arrays, ["gram", "context", "doc_id", "start", "stop", "anchor"])

    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "gram"):
            gram, context, doc, start, stop, anchor = columns(table, "gram", "context", "doc_id", "start", "stop", "anchor")
            settled = anchor < 0
            later = is_later(doc, start, group_starts(gram, context), rule.within) | settled
            group = group_starts(gram)
            differs = np.zeros(len(gram), bool)
            differs[group[(context != context[group]) & ~settled]] = True
            unsure = ~later & differs[group]
            kept = later | unsure
            yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (gram, doc, start, stop, anchor, unsure)],
                                             ["gram", "doc_id", "start", "stop", "anchor", "unsure"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=2 << 20):
            tokens, runs = Texts(batch.column("text").to_pylist(), rule.words), batch.column("runs")
            text = pc.list_parent_indices(runs).to_numpy()
            gram, start, stop, anchor = (pc.struct_field(runs.flatten(), i).to_numpy() for i in range(4))
            begin = tokens.begin[tokens.start[text] + start].tolist()
            end = tokens.end[tokens.start[text] + stop - 1].tolist()
            content = pa.array([tokens.content[a:b] for a, b in zip(begin, end)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(gram), batch.column("doc_id").take(pa.array(text)), pa.array(start), pa.array(anchor), content],
                                             ["gram", "doc_id", "start", "anchor", "content"])

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "gram"):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in merge_spans(*compare(table))], ["doc_id", "start", "stop"])

    found = texts.mapInArrow(runs, "gram long, context long, doc_id long, start long, stop long, anchor long")
    found = found.repartition("gram").sortWithinPartitions("gram", "context", "doc_id", "start")
    found = staged(found.mapInArrow(classify, "gram long, doc_id long, start long, stop long, anchor long, unsure boolean"), "runs")
    unsure = found.where("unsure").groupBy("doc_id").agg(F.collect_list(F.struct("gram", "start", "stop", "anchor")).alias("runs"))
    contexts = staged(texts.join(unsure, "doc_id").mapInArrow(cut, "gram long, doc_id long, start long, anchor long, content binary"), "contexts")
    settled = shuffle(contexts).sortWithinPartitions("gram", "doc_id", "start").mapInArrow(settle, "doc_id long, start long, stop long")
    spans = found.where("NOT unsure").select("doc_id", "start", "stop").unionByName(settled)
    return staged(spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")), "spans")


def documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``text`` in bytes, empty for null."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().cast("binary").alias("text"))


def spans_of(batch: pa.RecordBatch) -> Iterator[list[tuple[int, int]]]:
    """The joined spans of every row, in order."""
    spans = batch.column("spans")
    text = pc.list_parent_indices(spans).to_numpy()
    text, start, stop = merge_spans(text, *(pc.struct_field(spans.flatten(), i).to_numpy() for i in range(2)))
    pairs = list(zip(start.tolist(), stop.tolist()))
    edges = np.searchsorted(text, np.arange(batch.num_rows + 1)).tolist()
    for a, b in zip(edges, edges[1:]):
        yield pairs[a:b]
