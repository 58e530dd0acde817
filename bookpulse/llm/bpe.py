"""Byte-level byte-pair encoding and decoding, merged in numpy rounds.

Each text is split into pieces by the pattern of the byte-level tokenizers.
All new pieces of a slice lie side by side in one array of symbols. A round
finds the lowest-ranked pair of every piece by binary search over the sorted
pair keys and merges it wherever it occurs; a piece without a pair is done.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from bookpulse.llm.common import slices, whole_text

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Pieces whose ids a task remembers, so that frequent words are merged once.
REMEMBERED = 400_000
NO_PAIR = np.iinfo(np.int64).max


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class BytePairs:
    """A byte-level vocabulary with its merges, from the JSON text of a tokenizer file."""

    def __init__(self, tokenizer: str):
        content = json.loads(tokenizer)
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special = {text: np.uint32(i).tobytes() for text, i in special.items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        letters = byte_characters()
        self.first = np.array([vocabulary[letters[b]] for b in range(256)], np.int64)
        self.width = max([*vocabulary.values(), *special.values()]) + 1
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)[order]
        bytes_of = {c: b for b, c in letters.items()}
        self.bytes = [b""] * self.width
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(bytes_of[c] for c in token)
        for token, i in special.items():
            self.bytes[i] = token.encode()
        self.known: dict[str, bytes] = {}

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each (non-empty) piece, as little-endian unsigned 32-bit integers."""
        found = [b""] * len(pieces)
        symbols = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        while len(symbols):
            key = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            pair = (self.keys[at] == key) & (piece[:-1] == piece[1:])
            rank = np.append(np.where(pair, self.ranks[at], NO_PAIR), NO_PAIR)
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            sizes = np.diff(starts, append=len(piece))
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NO_PAIR
            for i in np.flatnonzero(done).tolist():
                a = starts[i]
                found[piece[a]] = symbols[a:a + sizes[i]].astype("<u4").tobytes()
            hit = (rank == np.repeat(lowest, sizes)) & (rank != NO_PAIR)
            # In "aaa" the pairs overlap: of neighbouring hits every other one merges, from the left.
            places = np.flatnonzero(hit)
            first_of_run = np.diff(places, prepend=-2) != 1
            run_start = places[np.maximum.accumulate(np.where(first_of_run, np.arange(len(places)), 0))] if len(places) else places
            places = places[(places - run_start) % 2 == 0]
            symbols[places] = self.merged[at[places]]
            keep = np.repeat(~done, sizes)
            keep[places + 1] = False
            symbols, piece = symbols[keep], piece[keep]
        return found

    def learn(self, pieces: set[str]) -> None:
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(pieces)
        self.known.update(zip(new, self.merge([p.encode() for p in new])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; the strings of special tokens become their ids."""
        split = []
        for text in texts:
            parts = self.at_special.split(text) if self.at_special else [text]
            split.append([p if i % 2 else PIECES.findall(p) for i, p in enumerate(parts)])
        self.learn(set().union(*(p for parts in split for p in parts[::2])))
        ids = self.known.__getitem__
        return [b"".join(self.special[p] if i % 2 else b"".join(map(ids, p)) for i, p in enumerate(parts))
                for parts in split]

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (binary, unsigned 32-bit little-endian) and ``decoded`` of every document.

    A null text counts as empty and has no ids. Rows keep their ids whatever
    those are (null or repeated), and other columns are left out.
    """
    return _map(docs, tokenizer_file, "doc_id {id}, ids binary, decoded string", lambda ids, text: (ids, text))


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document the number of ids and the SHA-256 of the ids and of the text decoded from them."""
    return _map(docs, tokenizer_file, "doc_id {id}, n_tokens long, ids_sha256 string, decoded_sha256 string",
                lambda ids, text: (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))


def _map(docs: DataFrame, tokenizer_file: str, schema: str, row) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()  # a vocabulary file, a few MB

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(tokenizer)
        for batch in slices(batches):
            columns = zip(*(row(ids, pairs.decode(ids)) for ids in pairs.encode(batch.column("text").to_pylist())))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names)

    docs = docs.select("doc_id", whole_text())
    schema = schema.format(id=docs.schema["doc_id"].dataType.simpleString())
    names = [part.split()[0] for part in schema.split(", ")]
    return docs.mapInArrow(encode, schema)
