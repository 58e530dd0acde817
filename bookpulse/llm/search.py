"""Ranked lexical search over an inverted index, by Block-Max MaxScore.

The index is made of shards, each the posting lists of some thousand documents.
A list is cut into blocks, stored as offsets from the block's first document
together with the greatest impact in the block. A search visits a shard's
documents in ranges. Lists whose greatest impacts together can't lift a document
into the result any more are non-essential: they don't bring in candidates, and
a candidate's block there is decoded only if the block's greatest impact could
still lift it high enough. The best documents of all shards are merged.

Scores are whole numbers, so that equal texts tie on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.llm.common import lower_ascii, slices, staged

# Postings of a block, documents of a range, and the text of a shard in bytes.
BLOCK, RANGE, SHARD = 128, 1024, 16 << 20
# Searches that visit a shard in one task.
TOGETHER = 500
# ASCII letters and digits and all longer characters form terms; only A-Z changes.
TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LISTS = "shard long, term string, df int, top int, first binary, greatest binary, offsets binary, impacts binary"


@dataclass
class SearchIndex:
    """Posting lists by shard and term, the ``place`` of each document in its shard, and the number of documents with terms."""

    lists: DataFrame
    documents: DataFrame
    size: int


def term_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased bytes of the texts side by side, their terms' lengths, and the number of terms in each text."""
    parts = pc.fill_null(texts, "").cast(pa.binary()).to_pylist()
    flat = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(TERM[flat], prepend=False))
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    return flat, edges[1::2] - edges[::2], np.diff(np.searchsorted(edges[::2], ends), prepend=0)


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """The number of documents with at least one term, and of all their terms."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms = term_spans(batch.column("text"))[2]
            yield pa.RecordBatch.from_arrays([pa.array([np.count_nonzero(terms)]), pa.array([terms.sum()])], ["docs", "terms"])

    row = docs.select("text").mapInArrow(count, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    return row[0] or 0, row[1] or 0


def binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The values cut at ``ends``, each piece as the bytes of its numbers."""
    offsets = np.concatenate(([0], ends)).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def posting_lists(texts: pa.Array, size: int, total: int) -> list[pa.Array]:
    """The lists of one shard, whose documents are numbered by their row; columns as in ``LISTS`` from ``term`` on, or none."""
    flat, lengths, counts = term_spans(texts)
    if not len(lengths):
        return []
    codes = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)),
                                                              pa.py_buffer(LOWER[flat[TERM[flat]]])]).dictionary_encode()
    key = codes.indices.to_numpy().astype(np.int64) << 16 | np.repeat(np.arange(len(counts)), counts)
    key, times = np.unique(key, return_counts=True)
    doc = key & 0xFFFF
    weight = 25 + 75 * counts * size // max(1, total)
    impact = (1_000_000_000 * times // (1000 * times + 8 * weight[doc])).astype(np.uint32)
    start = np.flatnonzero(np.diff(key >> 16, prepend=-1))
    df = np.diff(start, append=len(key))
    begins = (np.arange(len(key)) - np.repeat(start, df)) % BLOCK == 0
    block = np.flatnonzero(begins)
    first = doc[block].astype(np.uint16)
    offsets = (doc - first[np.cumsum(begins) - 1]).astype(np.uint16)
    blocks, postings = np.cumsum(-(-df // BLOCK)), np.cumsum(df)
    return [codes.dictionary.cast(pa.string()), pa.array(df.astype(np.int32)), pa.array(np.maximum.reduceat(impact, start).astype(np.int32)),
            binaries(first, blocks), binaries(np.maximum.reduceat(impact, block), blocks), binaries(offsets, postings), binaries(impact, postings)]


def build_index(docs: DataFrame) -> SearchIndex:
    """The index of all whole texts; a text that is null or has no term is never found."""
    size, total = corpus_size(docs)

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in slices(batches, limit=SHARD):
            for begin in range(0, batch.num_rows, 1 << 16):
                yield int(batch.column("row")[begin].as_py()), batch.slice(begin, 1 << 16)

    def invert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, batch in shards(batches):
            # Numbered by id, so that of equal scores the first is the one wanted.
            order = pc.sort_indices(batch.column("doc_id"))
            columns = posting_lists(batch.column("text").take(order), size, total)
            if columns:
                n, ids = len(columns[0]), pa.array([batch.column("doc_id").take(order).to_pylist()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, shard)), *columns, pa.nulls(n, ids.type)], names)
                yield pa.RecordBatch.from_arrays([pa.array([shard]), *(pa.nulls(1, c.type) for c in columns), ids], names)

    schema = LISTS + ", ids array<long>"
    names = [part.split()[0] for part in schema.split(", ")]
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    stored = staged(numbered.mapInArrow(invert, schema), "search-index")
    documents = stored.where("ids IS NOT NULL").select("shard", F.posexplode("ids").alias("place", "doc_id"))
    return SearchIndex(stored.where("term IS NOT NULL").drop("ids"), documents, size)


class PostingList:
    """One term's documents in a shard; blocks are decoded when they are first needed."""

    def __init__(self, row: dict):
        self.top = row["top"]
        self.first, self.greatest = np.frombuffer(row["first"], np.uint16).astype(np.int64), np.frombuffer(row["greatest"], np.uint32).astype(np.int64)
        self.offsets, self.impacts = np.frombuffer(row["offsets"], np.uint16), np.frombuffer(row["impacts"], np.uint32)
        self.decoded: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and their impacts."""
        if number not in self.decoded:
            part = slice(number * BLOCK, (number + 1) * BLOCK)
            self.decoded[number] = self.offsets[part] + self.first[number], self.impacts[part].astype(np.int64)
        return self.decoded[number]

    def between(self, begin: int, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The postings with a document from ``begin`` up to ``end``, block by block."""
        for number in range(max(0, int(np.searchsorted(self.first, begin, side="right")) - 1), int(np.searchsorted(self.first, end))):
            docs, impacts = self.block(number)
            low, high = np.searchsorted(docs, (begin, end))
            yield docs[low:high], impacts[low:high]


def best_documents(lists: list[tuple[PostingList, int]], n_docs: int, most: int) -> list[tuple[int, int]]:
    """``(document, score)`` of the ``most`` highest scores above 0 in a shard, for lists with their terms' weights."""
    lists = sorted(lists, key=lambda x: x[0].top * x[1])
    bounds = np.concatenate(([0], np.cumsum([posting.top * weight for posting, weight in lists])))
    best_docs, best_scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 0
    for begin in range(0, n_docs, RANGE):
        # What all lists before this one can add together is not enough.
        essential = int(np.searchsorted(bounds, least, side="right")) - 1
        if essential == len(lists):
            break
        scores = np.zeros(RANGE, np.int64)
        for posting, weight in lists[essential:]:
            for docs, impacts in posting.between(begin, begin + RANGE):
                scores[docs - begin] += weight * impacts
        found = np.flatnonzero(scores)
        for i in range(essential - 1, -1, -1):
            found = found[scores[found] + bounds[i + 1] > least]
            if not len(found):
                break
            posting, weight = lists[i]
            block = np.searchsorted(posting.first, found + begin, side="right") - 1
            reach = np.where(block >= 0, weight * posting.greatest[block], 0)
            stays = scores[found] + reach + bounds[i] > least
            found, block = found[stays], block[stays]
            for number in np.unique(block[block >= 0]).tolist():
                docs, impacts = posting.block(number)
                wanted = found[block == number]
                at = np.minimum(np.searchsorted(docs, wanted + begin), len(docs) - 1)
                scores[wanted] += np.where(docs[at] == wanted + begin, weight * impacts[at], 0)
        found = found[scores[found] > least]
        if len(found):
            best_docs, best_scores = np.append(best_docs, found + begin), np.append(best_scores, scores[found])
            order = np.lexsort((best_docs, -best_scores))[:most]
            best_docs, best_scores = best_docs[order], best_scores[order]
            least = int(best_scores[-1]) if len(order) == most else 0
    return list(zip(best_docs.tolist(), best_scores.tolist()))


def query_terms(queries: DataFrame, index: SearchIndex) -> DataFrame:
    """``query``, ``term`` and its ``weight`` for every term that the index knows, repeats added up."""
    terms = F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(TERM_PATTERN), F.lit(0)))
    # Written first, so that its size is known when Spark chooses how to join it with the index.
    used = staged(queries.select("query", terms.alias("term")).groupBy("query", "term").agg(F.count("*").alias("times")), "query-terms")
    known = index.lists.join(used.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * index.size + 2) / (2.0 * F.col("df") + 1)))
    return used.join(known, "term").select("query", "term", (weight * F.col("times")).alias("weight")).where("weight > 0")


def search(index: SearchIndex, queries: DataFrame, most: int = 10, item: str = "item_id") -> DataFrame:
    """The ``most`` highest-scoring documents of each row of ``queries``: its ``item``, ``rank``, ``doc_id`` and ``score``.

    A score adds up the impacts of the query's terms, each as often as it
    occurs there. Documents with score 0 are left out; of equal scores the
    smaller id comes first (null last). Queries without a known term find
    nothing. Rows that repeat an item are searched on their own.
    """

    def visit(rows: pa.Table) -> pa.Table:
        of_query: dict[int, list] = {}
        n_docs = 0
        for row in rows.to_pylist():
            posting = PostingList(row)
            last = posting.first[-1] + posting.offsets[-1]
            n_docs = max(n_docs, int(last) + 1)
            for use in row["uses"]:
                of_query.setdefault(use["query"], []).append((posting, use["weight"]))
        shard = rows.column("shard")[0].as_py()
        found = [(query, shard, doc, score) for query, lists in of_query.items() for doc, score in best_documents(lists, n_docs, most)]
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*found) if found else [[]] * 4)], ["query", "shard", "place", "score"])

    queries = staged(queries.select(F.col(item).alias("item"), "text").withColumn("query", F.monotonically_increasing_id()), "queries")
    # Searches are dealt into groups of bounded size; each group visits every shard.
    groups = max(1, -(-queries.count() // TOGETHER))
    uses = query_terms(queries, index).groupBy(F.pmod(F.xxhash64("query"), F.lit(groups)).alias("part"), "term").agg(
        F.collect_list(F.struct("query", "weight")).alias("uses"))
    cells = index.lists.join(staged(uses, "query-uses"), "term").groupBy("shard", "part")
    found = cells.applyInArrow(visit, "query long, shard long, place long, score long")
    named = found.join(index.documents, ["shard", "place"])
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "shard", "place")
    top = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return top.join(queries, "query").select(F.col("item").alias(item), "rank", "doc_id", "score")
