"""A hidden Markov language model, trained by Baum-Welch over all partitions.

Every word of the training texts, and the end of a text, has a probability of
its own in each state, however many words there are. Texts are kept in blocks
of bounded size. Words are dealt to buckets by a checksum: a block sends each
bucket the counts of its words there as one packed array, the bucket adds up
what all blocks sent, and each block gets the sums for its own words back. So no
task holds the whole vocabulary, and a frequent word is one number per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bookpulse.llm.common import discard, slices, staged, whole_text

# Three bits of a document's first guess.
STATES = 8
# The end of a text in the table of words; no word is empty.
END = b""
# A block ends with the text that reaches this many tokens.
BLOCK = 1 << 22
# Bytes of text for each bucket of words, and the buckets that any table has.
BUCKET, LEAST_BUCKETS = 1 << 25, 8
# The words of a block in one bucket, or a row with sums over many words (``total``).
PARTS = "block long, bucket long, places binary, numbers binary, n binary, sums binary, total array<double>"


@dataclass
class Words:
    """The words of a block."""

    n: np.ndarray  # count in all texts to learn from
    sums: np.ndarray  # expected counts by state


@dataclass
class Model:
    start: np.ndarray  # by state
    move: np.ndarray  # by state and next state
    emit: np.ndarray  # by word of a block and state


@dataclass
class Totals:
    """What holds for all words: sizes of the training texts, and sums over them by state."""

    tokens: int
    types: int
    lean: np.ndarray  # mean sign of a token, by bit of the first guess
    sums: np.ndarray | None = None  # rows for the states before, for the first state and for all tokens

    def prior(self, words: Words) -> np.ndarray:
        """Each word's share by its count alone; one more share is left for a word that was never seen."""
        return (words.n + 1.0) / (self.tokens + self.types + 1)

    def model(self, words: Words) -> Model:
        """The model for the words of a block.

        A state's counts are joined by as many tokens, spread like all words,
        as there are different words. So rare and new words keep a share in
        every state.
        """
        extra = max(1, self.types)
        emit = words.sums + extra * self.prior(words)[:, None]
        move, start = self.sums[:STATES] + 0.1 / STATES, self.sums[STATES] + 1.0
        return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / (self.sums[-1] + extra))


class Lanes:
    """Sequences side by side, longest first, so that one step serves all that are long enough."""

    def __init__(self, sequences: list[np.ndarray]):
        size = np.fromiter(map(len, sequences), np.int64, len(sequences))
        self.order = np.argsort(-size, kind="stable")
        size = size[self.order]
        self.active = np.searchsorted(-size, -np.arange(size[0]), side="left")
        self.offset = np.cumsum(self.active) - self.active
        lane = np.repeat(np.arange(len(size)), size)
        step = np.arange(len(lane)) - np.repeat(np.cumsum(size) - size, size)
        self.symbols = np.empty(len(lane), np.int64)
        self.symbols[self.offset[step] + lane] = np.concatenate([sequences[i] for i in self.order])

    def steps(self) -> list[tuple[int, int]]:
        return list(zip(self.offset.tolist(), (self.offset + self.active).tolist()))


def likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """The log10 probability of each sequence, by the scaled forward recursion."""
    lanes, total, before = Lanes(sequences), np.zeros(len(sequences)), None
    for a, b in lanes.steps():
        now = (model.start if before is None else before[:b - a] @ model.move) * model.emit[lanes.symbols[a:b]]
        scale = now.sum(axis=1)
        total[:b - a] += np.log10(scale)
        before = now / scale[:, None]
    found = np.empty(len(sequences))
    found[lanes.order] = total
    return found


def expected_counts(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """How often each state is expected to emit each word, to follow each state and to come first."""
    lanes = Lanes(sequences)
    steps, symbols = lanes.steps(), lanes.symbols
    start, move, emit = (x.astype(np.float32) for x in (model.start, model.move, model.emit))
    state, scale = np.empty((len(symbols), STATES), np.float32), np.empty((len(symbols), 1), np.float32)
    before = None
    for a, b in steps:
        now = (start if before is None else before[:b - a] @ move) * emit[symbols[a:b]]
        scale[a:b] = now.sum(axis=1, keepdims=True)
        before = state[a:b] = now / scale[a:b]
    moves, after = np.zeros((STATES, STATES)), None
    for a, b in reversed(steps):
        now = np.ones((b - a, STATES), np.float32)
        if after is not None:
            moves += state[a:a + len(after)].T @ after
            now[:len(after)] = after @ move.T
        after = now * emit[symbols[a:b]] / scale[a:b]
        state[a:b] *= now
    emitted = np.stack([np.bincount(symbols, state[:, k], len(emit)) for k in range(STATES)], axis=1)
    return np.concatenate([emitted, moves * move, state[:lanes.active[0]].sum(axis=0, dtype=np.float64)[None]])


def first_counts(signs: np.ndarray, sequences: list[np.ndarray]) -> np.ndarray:
    """A first guess: each document stays in one state, given by how its words differ from the average.

    Random projections of the word frequencies give the state's bits, so
    documents with similar words get the same state.
    """
    size = np.fromiter(map(len, sequences), np.int64, len(sequences))
    symbols = np.concatenate(sequences)
    leans = np.add.reduceat(signs[symbols], np.cumsum(size) - size) > 0
    state = leans @ (1 << np.arange(signs.shape[1]))
    emitted = np.bincount(symbols * STATES + np.repeat(state, size), minlength=len(signs) * STATES).reshape(-1, STATES)
    return np.concatenate([emitted, np.diag(np.bincount(state, size - 1, STATES)), np.bincount(state, minlength=STATES)[None]])


def packed(values: np.ndarray) -> bytes:
    """An array as compressed bytes; the bytes of equal weight stand together."""
    flat = np.ascontiguousarray(values).reshape(-1)
    return pa.compress(flat.view(np.uint8).reshape(len(flat), flat.itemsize).T.tobytes(), codec="zstd", asbytes=True) + len(flat).to_bytes(8, "little")


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[-8:], "little"), np.dtype(kind).itemsize
    flat = np.frombuffer(pa.decompress(data[:-8], size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(width, size).T).reshape(-1).view(kind)


def packed_counts(counts: np.ndarray) -> bytes:
    """Expected counts with 12 significant bits, which is closer than training ever gets them."""
    return packed(((counts.astype(np.float32).view(np.uint32) + 0x800) & 0xFFFFF000).view(np.float32))


def rows_of(schema: pa.Schema, rows: int, **columns: list | pa.Array) -> list[pa.Array]:
    """The columns of ``rows`` rows in the schema's order; those not given are null."""
    return [pa.array(columns[f.name], f.type) if isinstance(columns.get(f.name), list) else columns.get(f.name, pa.nulls(rows, f.type)) for f in schema]


def number_words(docs: DataFrame, held: str, buckets: int) -> DataFrame:
    """Blocks of texts with the words of each block numbered by place.

    A row is either a text with its words' places (``symbols``), or those
    ``words`` of a block that fall into one ``bucket``, with their ``places``
    and their counts in the texts to learn from (``n``).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"block long, doc_id {kind}, held_out boolean, symbols binary, bucket long, places binary, words binary, n binary"

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, places, learned = TaskContext.get().partitionId() << 12, 0, {}, [np.zeros(0, np.uint32)]

        def words() -> pa.RecordBatch:
            n = np.bincount(np.concatenate(learned), minlength=len(places))
            own, bucket = np.array(list(places), object), np.fromiter(map(crc32, places), np.int64, len(places)) % buckets
            order = np.argsort(bucket, kind="stable")
            parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
            return pa.RecordBatch.from_arrays(rows_of(
                fields, len(parts), block=[block] * len(parts), bucket=[int(bucket[x[0]]) for x in parts], places=[packed(x.astype(np.uint32)) for x in parts],
                words=[b" ".join(own[x]) for x in parts], n=[packed(n[x]) for x in parts]), schema=fields)

        for batch in slices(batches):
            blocks, found = [], []
            for text, out in zip(batch.column("text").to_pylist(), batch.column("held_out").to_pylist()):
                own = [*text.lower().split(), END]
                symbols = np.fromiter((places.setdefault(word, len(places)) for word in own), np.uint32, len(own))
                blocks.append(block)
                found.append(packed(symbols))
                size += len(own)
                if out is False:
                    learned.append(symbols)
                if size >= BLOCK:
                    yield words()
                    block, size, places, learned = block + 1, 0, {}, learned[:1]
            yield pa.RecordBatch.from_arrays(rows_of(fields, len(found), block=blocks, doc_id=batch.column("doc_id"),
                                                     held_out=batch.column("held_out"), symbols=found), schema=fields)
        if places:
            yield words()

    docs = docs.select("doc_id", F.col(held).alias("held_out"), whole_text().cast("binary").alias("text"))
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return docs.mapInArrow(number, schema)


def column(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [unpacked(x, kind) for x in table.column(name).to_pylist()]


def known_words(parts: DataFrame) -> DataFrame:
    """The parts with each word's ``number`` in its bucket, its count in all blocks and its first guess.

    A row more per bucket has the ``total`` of tokens, of different words and of the guess's signs.
    """

    def know(own: pa.Table) -> pa.Table:
        words = [x.split(b" ") for x in own.column("words").to_pylist()]
        ends = np.cumsum([len(x) for x in words])[:-1]
        known = pa.array([word for part in words for word in part], pa.binary()).dictionary_encode()
        numbers = known.indices.to_numpy()
        n = np.bincount(numbers, np.concatenate(column(own, "n", np.int64))).astype(np.int64)
        guess = np.fromiter((crc32(word, 1) >> 16 & STATES - 1 for word in known.dictionary.to_pylist()), np.uint8, len(n))
        total = [float(n.sum()), float((n > 0).sum()), *(float(n @ signs) for signs in signs_of(guess).T)]
        return pa.Table.from_arrays(rows_of(
            fields, own.num_rows + 1, block=[*own.column("block").to_pylist(), None], bucket=[*own.column("bucket").to_pylist(), None],
            places=[*own.column("places").to_pylist(), None], numbers=[*(packed(x) for x in np.split(numbers, ends)), None],
            n=[*(packed(x) for x in np.split(n[numbers], ends)), None], sums=[*(packed(x) for x in np.split(guess[numbers], ends)), None],
            total=[None] * own.num_rows + [total]), schema=fields)

    fields = to_arrow_schema(StructType.fromDDL(PARTS))
    return parts.groupBy("bucket").applyInArrow(know, PARTS)


def signs_of(guess: np.ndarray) -> np.ndarray:
    """The bits of each word's guess as -1 or 1."""
    return (guess[:, None] >> np.arange(STATES.bit_length() - 1) & 1) * 2.0 - 1


def totals_of(parts: DataFrame) -> np.ndarray:
    """The sum of all rows' ``total``."""
    rows = parts.where("total IS NOT NULL").select(F.posexplode("total")).groupBy("pos").agg(F.sum("col")).collect()
    return np.array([value for _, value in sorted(rows)])


def words_of(known: pa.Table, kind: type = np.float32) -> Words:
    """The words of a block by place, from its parts."""
    places, n, sums = np.concatenate(column(known, "places", np.uint32)), np.concatenate(column(known, "n", np.int64)), np.concatenate(column(known, "sums", kind))
    order = np.argsort(places)
    return Words(n[order], sums.reshape(len(places), -1)[order])


def symbol_lists(texts: pa.Table) -> list[np.ndarray]:
    return [x.astype(np.int64) for x in column(texts, "symbols", np.uint32)]


def summed_counts(texts: DataFrame, parts: DataFrame, counts_of: Callable[[pa.Table, list[np.ndarray]], np.ndarray]) -> tuple[DataFrame, np.ndarray]:
    """The parts with ``counts_of`` each block summed by word over all blocks, and the sums by state over all words."""

    def count(own: pa.Table, known: pa.Table) -> pa.Table:
        places = column(known, "places", np.uint32)
        n = sum(map(len, places))
        counts = counts_of(known, symbol_lists(own)) if own.num_rows else np.zeros((n + STATES + 1, STATES))
        total = np.concatenate([counts[n:], counts[:n].sum(axis=0)[None]]).ravel().tolist()
        block, kept = known.column("block")[0].as_py(), {c: [*known.column(c).to_pylist(), None] for c in ("places", "numbers", "n")}
        return pa.Table.from_arrays(rows_of(
            fields, len(places) + 1, block=[block] * (len(places) + 1), bucket=[*known.column("bucket").to_pylist(), -1 - block], **kept,
            sums=[*(packed_counts(counts[x]) for x in places), None], total=[None] * len(places) + [total]), schema=fields)

    def add(own: pa.Table) -> pa.Table:
        if own.column("total").null_count == 0:
            return own
        numbers = column(own, "numbers", np.int32)
        ends, flat = np.cumsum([len(x) for x in numbers])[:-1], np.concatenate(numbers)
        counts = np.concatenate(column(own, "sums", np.float32)).reshape(-1, STATES)
        sums = np.stack([np.bincount(flat, counts[:, k]) for k in range(STATES)], axis=1).astype(np.float32)
        return own.set_column(own.schema.get_field_index("sums"), "sums", pa.array([packed_counts(x) for x in np.split(sums[flat], ends)], pa.binary()))

    fields = to_arrow_schema(StructType.fromDDL(PARTS))
    found = texts.select("block", "symbols").groupBy("block").cogroup(parts.where("total IS NULL").groupBy("block")).applyInArrow(count, PARTS)
    found = staged(found.groupBy("bucket").applyInArrow(add, PARTS), "counts")
    return found, totals_of(found).reshape(-1, STATES)


def score_documents(docs: DataFrame, held: str, rounds: int = 3) -> DataFrame:
    """Every document's log10 probability under the model (``score``) and under word counts alone (``base_score``).

    The column ``held`` (boolean) marks documents that nothing is learned from.
    Words are in lower case (A-Z) and end with one token for the end of the
    text, which is all that a null or empty text has. With nothing to learn
    from, every token is equally unlikely. Repeated rows are scored alike.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    rows = staged(number_words(docs, held, LEAST_BUCKETS + size // BUCKET), "blocks")
    texts = rows.where("words IS NULL").select("block", "doc_id", "held_out", "symbols")
    found = staged(known_words(rows.where("words IS NOT NULL").select("block", "bucket", "places", "words", "n")), "words")
    counted = totals_of(found)
    tokens, types, *lean = counted if len(counted) else np.zeros(1 + STATES.bit_length())
    totals = Totals(int(tokens), int(types), np.array(lean) / max(1, tokens))
    learned = texts.where("NOT held_out")

    def guess(known: pa.Table, sequences: list[np.ndarray]) -> np.ndarray:
        return first_counts(signs_of(words_of(known, np.uint8).sums[:, 0]) - totals.lean, sequences)

    for step in range(rounds + 1):
        before, now = found, replace(totals)
        found, sums = summed_counts(learned, before, guess if step == 0 else lambda known, x, now=now: expected_counts(now.model(words_of(known)), x))
        totals.sums = sums if len(sums) else np.zeros((STATES + 2, STATES))
        discard(before)

    def score(own: pa.Table, known: pa.Table) -> pa.Table:
        known, sequences = words_of(known), symbol_lists(own)
        seen, logs = known.n > 0, np.log10(totals.prior(known))
        found = own.select(["doc_id", "held_out"])
        for name, values in {"n_tokens": [len(x) for x in sequences], "n_known": [int(seen[x].sum()) for x in sequences],
                             "base_score": [float(logs[x].sum()) for x in sequences], "score": likelihoods(totals.model(known), sequences)}.items():
            found = found.append_column(name, pa.array(values))
        return found.append_column("train_tokens", pa.array(np.full(len(sequences), totals.tokens))).select(names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("block").cogroup(found.where("total IS NULL").groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
