"""Packing tokenised documents into training sequences by best fit, longest pieces first.

Best-fit decreasing depends on the pieces' lengths alone, so it is planned
over the counts of each length, of which there are no more than a sequence has
tokens. Equal pieces that go to equally filled sequences are placed in one
step. The plan stays small whatever the number of documents, and each piece
finds its place by its running number among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bookpulse.llm.common import held, slices, staged, whole_text

END_ID = 1
# Words, and pieces of words, whose ids a task remembers, so that frequent ones are encoded once. Beyond
# this number it keeps those of the texts at hand.
REMEMBERED = 400_000


class OpenSequences:
    """Partly filled sequences by the room left in them, with a segment tree over the room."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.groups: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]

    def add(self, room: int, first: int, number: int) -> None:
        """Add ``number`` sequences, from ``first`` on, that have this room left."""
        if number:
            self.groups[room].append((first, number))
            self._count(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        self._count(room, -1)
        return self.groups[room].pop()

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length``, in logarithmic time."""
        node = self.leaves + length
        while not self.filled[node]:
            while node & 1:  # a right child: go up until there is something to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        return node - self.leaves

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.filled[node] += change
            node >>= 1


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go, longest first, each into the tightest sequence that holds it.

    Returns steps (length, nth, sequence, each, offset): from the nth piece of
    that length on, ``each`` pieces in a row go to a sequence, beginning with
    ``sequence`` at ``offset``.
    """
    steps, sequences, opened = [], OpenSequences(size), 0
    for length in sorted(counts, reverse=True):
        nth, left = 0, counts[length]
        while left:
            room = sequences.tightest(length)
            if room is None:
                room, first = size, opened
                number = -(-left // (size // length))
                opened += number
            else:
                first, number = sequences.take(room)
            # A sequence that took a piece is the tightest one until no other piece fits.
            each = min(room // length, left)
            used = min(number, left // each)
            steps.append((length, nth, first, each, size - room))
            sequences.add(room - each * length, first, used)
            sequences.add(room, first + used, number - used)
            nth, left = nth + used * each, left - used * each
    return steps


class WordIds:
    """The ids of words, for a tokenizer that drops separators, folds case and marks the last id of each piece.

    New words are split into pieces by the tokenizer's own pattern, and new
    pieces are encoded many at a time. Words that need more care (other
    scripts, combining marks, special tokens) are encoded whole.
    """

    PLAIN = re.compile("[!-;=-~\u00a1-\u024f]+")
    TOGETHER = 1000

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.content = content
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(content)
        self.split = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        vocabulary, suffix = self.tokenizer.get_vocab(), settings["model"]["end_of_word_suffix"]
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: set[bytes]) -> None:
        """Remember the ids of all these words, as little-endian unsigned 32-bit integers."""
        new = words.difference(self.words)
        if len(self.words) + len(new) > REMEMBERED:
            self.words = {word: self.words[word] for word in words.difference(new)}
        split, whole = {}, []
        for word in new:
            text = word.decode()
            if self.PLAIN.fullmatch(text):
                split[word] = self.split(text.lower())
            else:
                whole.append(word)
        needed = set().union(*split.values())
        pieces = list(needed.difference(self.pieces))
        if len(self.pieces) + len(pieces) > REMEMBERED:
            self.pieces = {piece: self.pieces[piece] for piece in needed.difference(pieces)}
        for i in range(0, len(pieces), self.TOGETHER):
            some = pieces[i:i + self.TOGETHER]
            ids = np.array(self.encode([" ".join(some)])[0], "<u4")
            stops = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            data = ids.tobytes()
            for piece, start, stop in zip(some, [0, *stops[:-1]], stops, strict=True):
                self.pieces[piece] = data[start:stop]
        ids_of = self.pieces.__getitem__
        for word, parts in split.items():
            self.words[word] = ids_of(parts[0]) if len(parts) == 1 else b"".join(map(ids_of, parts))
        for i in range(0, len(whole), self.TOGETHER):
            some = whole[i:i + self.TOGETHER]
            for word, ids in zip(some, self.encode([w.decode() for w in some])):
                self.words[word] = np.array(ids, "<u4").tobytes()


def cut_documents(docs: DataFrame, tokenizer_file: str, size: int) -> DataFrame:
    """Each document's ids and the end id, cut into pieces of at most ``size`` ids.

    ``part`` and ``nth`` number the pieces of a length within their task.
    Separators of this tokenizer are dropped, so words are encoded one by one
    and remembered.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()  # a vocabulary file, a few MB
    end = np.uint32(END_ID).tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = held("words", lambda: WordIds(content), lambda found: found.content == content)
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in slices(batches):
            texts = [text.split() for text in batch.column("text").to_pylist()]
            words.learn(set().union(*texts))
            columns: list[list] = [[] for _ in range(7)]
            for row, text in enumerate(texts):
                ids = b"".join(map(words.words.__getitem__, text)) + end
                for piece, start in enumerate(range(0, len(ids), 4 * size)):
                    cut_off = ids[start:start + 4 * size]
                    length = len(cut_off) // 4
                    values = (row, piece, start // 4, length, zlib.crc32(cut_off), part, seen[length])
                    seen[length] += 1
                    for column, value in zip(columns, values):
                        column.append(value)
            arrays = [batch.column("doc_id").take(pa.array(columns[0])),
                      *(pa.array(c, t) for c, t in zip(columns[1:], (pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64())))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    docs = docs.select("doc_id", whole_text().cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long")


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 4096) -> DataFrame:
    """Every document's pieces with their ``sequence_id`` and their ``offset`` in that sequence.

    Only documents of more than ``size`` ids are cut. A null or empty text
    still has its end id and so a piece of length 1; repeated rows are packed
    once each, and an empty table gives no pieces.
    """
    pieces = staged(cut_documents(docs, tokenizer_file, size), "pieces")
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    steps = np.array(best_fit(counts, size), np.int64).reshape(-1, 5)
    steps = steps[np.lexsort((steps[:, 1], steps[:, 0]))]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_of = np.searchsorted(steps[:, 0], np.arange(size + 2))
        for batch in batches:
            length, nth = (batch.column(c).to_numpy() for c in ("length", "nth"))
            at = np.empty(len(length), np.int64)
            for one in np.unique(length):
                rows, own = length == one, slice(first_of[one], first_of[one + 1])
                at[rows] = own.start + np.searchsorted(steps[own, 1], nth[rows], side="right") - 1
            _, before, sequence, each, offset = steps[at].T
            after = nth - before
            arrays = [*batch.columns[:5], pa.array(sequence + after // each), pa.array(offset + after % each * length)]
            yield pa.RecordBatch.from_arrays(arrays, names)

    order = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("nth"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return numbered.mapInArrow(
        place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
