"""A quality classifier: Naive Bayes features under a linear support vector machine.

A text is the set of its n-grams: single tokens and pairs of neighbours, hashed.
Each n-gram gets the logarithm of how much likelier it is in documents labelled
good than in bad ones. Scaled by these ratios, the sets are separated by a
linear machine with hinge loss, fitted by dual coordinate descent. Both learn
from a sample with a fixed bound. Documents left out of the fit turn its
margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.llm.common import slices, staged
from bookpulse.llm.windows import BASE, BYTES, MIX, U, prefix_sums, powers

# Hashed n-grams, 2 to the power of this.
BITS = 18
# 0 separates tokens, 1 belongs to a word, 2 is a token of its own.
KINDS = np.array([0 if b in b" \t\n\x0b\f\r" else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
# A pair of tokens that occurred so many tokens before counts as an n-gram of its own, whatever the tokens are.
REPEATS = (1, 2, 3, 4)


@dataclass
class QualityModel:
    """Weights by n-gram, already multiplied with ``ratios``; a margin becomes a probability by ``slope`` and ``shift``."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    shift: float


def indicators(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of the texts side by side, and where each text's begin; an empty text has none."""
    flat = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    size = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    kind = KINDS[flat]
    before = np.concatenate(([0], kind[:-1]))
    begin = np.flatnonzero((kind == 2) | ((kind == 1) & (before != 1)))
    end = begin + 1
    wide = kind[begin] == 1
    end[wide] = np.flatnonzero((np.append(kind[1:], 0) != 1) & (kind == 1)) + 1
    sums, (_, down) = prefix_sums(BYTES[flat]), powers(len(flat) + 1)
    token = (sums[end] - sums[begin]) * down[begin]
    doc = np.searchsorted(np.cumsum(size), begin, side="right").astype(U)
    near = np.flatnonzero(doc[1:] == doc[:-1])
    pairs = token[near] * BASE + token[near + 1]
    again = [near[back:][(pairs[back:] == pairs[:-back]) & (doc[near[back:]] == doc[near[:-back]])] for back in REPEATS]
    grams = np.concatenate((token, pairs, *(np.full(len(at), back, U) for at, back in zip(again, REPEATS))))
    grams = (grams ^ grams >> U(31)) * MIX >> U(64 - BITS)
    found = np.sort(np.concatenate((doc, doc[near], *(doc[at] for at in again))) << U(BITS) | grams)
    found = found[np.append(True, found[1:] != found[:-1])[:len(found)]]
    return (found & U((1 << BITS) - 1)).astype(np.uint32), np.searchsorted(found, np.arange(len(texts) + 1, dtype=U) << U(BITS))


def labelled_examples(docs: DataFrame, labels: DataFrame, per_class: int) -> tuple[np.ndarray, DataFrame]:
    """The numbers of bad and good documents, and ``good``, ``hash`` and ``grams`` of ``per_class`` of each.

    Ids are chosen by hash before any text is read, so that no text moves. A
    document labelled twice has its lower quality.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=2 << 20):
            grams, start = indicators(batch.column("text").cast(pa.binary()).to_pylist())
            packed = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(start * 4), pa.py_buffer(grams)])
            yield pa.RecordBatch.from_arrays([batch.column("good"), batch.column("hash"), packed.cast(pa.binary())], ["good", "hash", "grams"])

    quality = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    known = staged(quality.join(docs.select("doc_id"), "doc_id", "left_semi"), "labelled")
    found = {row["good"]: row["count"] for row in known.groupBy("good").count().collect()}
    totals = np.array([found.get(False, 0), found.get(True, 0)])
    # A quarter more than needed pass by their hash, so that few rows are ranked.
    bad, good = (int(min(1.0, 1.25 * per_class / max(1, n)) * 1_000_000) for n in totals)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    some = known.where(place < F.when(F.col("good"), good).otherwise(bad))
    order = Window.partitionBy("good").orderBy(place, "doc_id")
    chosen = some.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_class).drop("rank")
    # At most two times ``per_class`` ids, whatever the corpus.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    return totals, texts.select("good", F.xxhash64("doc_id", "text").alias("hash"), "text").mapInArrow(extract, "good boolean, hash long, grams binary")


def class_counts(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many bad and good documents there are, and how many of each have every n-gram."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros((2, 1 << BITS), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            good = batch.column("good").to_numpy(zero_copy_only=False)
            for side in (0, 1):
                texts = batch.column("grams").filter(pa.array(good == side))
                rows[side] += len(texts)
                counts[side] += np.bincount(np.frombuffer(b"".join(texts.to_pylist()), np.uint32), minlength=1 << BITS)
        gram = np.flatnonzero(counts.any(axis=0))
        # The numbers of documents travel as one more n-gram.
        yield pa.RecordBatch.from_arrays([pa.array(np.append(gram, 1 << BITS)), *(pa.array(np.append(c[gram], n)) for c, n in zip(counts, rows))],
                                         ["gram", "bad", "good"])

    sums = examples.mapInArrow(count, "gram long, bad long, good long").groupBy("gram").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()
    table = np.zeros((2, (1 << BITS) + 1))
    for side, name in enumerate(("bad", "good")):
        table[side, sums.column("gram").to_numpy()] = sums.column(name).to_numpy()
    return table[:, -1], table[:, :-1]


def descend(rows: list[np.ndarray], ratios: np.ndarray, signs: np.ndarray, cost: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """A linear machine with hinge loss, by dual coordinate descent: weights by n-gram and a bias.

    Each step solves the dual problem exactly for one document. ``cost`` is
    the most that a document can add to the weights.
    """
    weights, bias, dual = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    values = [scaled(ratios[row]) for row in rows]
    order = np.random.default_rng(5)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)).tolist():
            row, value, sign = rows[i], values[i], signs[i]
            short = 1 - sign * (weights[row] @ value + bias)
            new = min(max(dual[i] + short / (1 + value @ value), 0.0), cost[i])
            if step := (new - dual[i]) * sign:
                weights[row] += step * value
                bias += step
                dual[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights, bias


def scaled(ratios: np.ndarray) -> np.ndarray:
    """A text's ratios with length 1, so that long texts weigh as much as short ones."""
    return ratios / max(float(np.sqrt(ratios @ ratios)), 1e-9)


def calibrate(margins: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the margins best, by Newton steps; a weak pull to slope 1."""
    at = np.array([1.0, 0.0])
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ at, -50, 50)))
        slope = inputs.T @ (weight * (chance - good)) + 0.1 * (at - [1, 0])
        curve = (inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(2)
        at = at - np.linalg.solve(curve, slope)
    return max(float(at[0]), 1e-6), float(at[1])


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 50_000, fitted: int = 4000, most_grams: int = 8_000_000,
                cost: float = 1.0) -> QualityModel:
    """Learn from the labelled documents what tells ``quality`` above 0 from the rest, by text alone.

    The ratios come from at most ``per_class`` documents of each class. The
    machine is fitted on the first ``fitted`` of them by hash, as far as they
    have ``most_grams`` n-grams together. Labels without an id or a quality,
    and labels of no document, teach nothing. If one class has no document,
    every text gets the same score.
    """
    totals, examples = labelled_examples(docs, labels, per_class)
    examples = staged(examples, "quality-examples")
    sampled, counts = class_counts(examples)
    share = (counts + 1) / (sampled[:, None] + 2)
    ratios = np.log(share[1] / share[0])
    bad, good = (int(min(1.0, 1.25 * fitted / max(1, n)) * 1_000_000) for n in sampled)
    some = examples.where(F.pmod("hash", F.lit(1_000_000)) < F.when(F.col("good"), good).otherwise(bad))
    order = Window.partitionBy("good").orderBy("hash", "grams")
    sample = some.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= fitted)
    size = F.sum(F.length("grams") / 4).over(order.rowsBetween(Window.unboundedPreceding, 0))
    table = sample.withColumn("size", size).where(F.col("size") <= most_grams).orderBy("good", "rank").toArrow()
    good = table.column("good").to_numpy().astype(bool)
    prior = float((totals[1] + 1) / (totals.sum() + 2))
    if good.all() or not good.any():
        return QualityModel(np.zeros(1 << BITS), ratios, 0.0, 1.0, float(np.log(prior / (1 - prior))))
    rows = [np.frombuffer(grams, np.uint32) for grams in table.column("grams").to_pylist()]
    # A class of which a part was chosen counts as the whole class.
    weight = np.where(good, totals[1] / good.sum(), totals[0] / (~good).sum())
    weight /= weight.min()
    aside = np.arange(len(rows)) % 4 == 3
    part = np.flatnonzero(~aside) if (~aside & good).any() and (~aside & ~good).any() else np.arange(len(rows))
    weights, bias = descend([rows[i] for i in part], ratios, np.where(good[part], 1.0, -1.0), cost * weight[part])
    margins = np.array([weights[row] @ scaled(ratios[row]) + bias for row in rows])
    judged = aside if aside.any() else ~aside
    slope, shift = calibrate(margins[judged], good[judged].astype(float), weight[judged])
    return QualityModel(weights * ratios, ratios, bias, slope, shift)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``score`` (0 to 1, higher is better) of every document from its whole text, with its columns in ``row``.

    A null text counts as empty; an empty text is scored as one without
    n-grams. Repeated rows are judged alike.
    """
    weights, squares = model.weights.astype(np.float32), (model.ratios ** 2).astype(np.float32)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (batch.append_column("text", pc.struct_field(batch.column("row"), "text")) for batch in batches)
        for batch in slices(texts, limit=2 << 20):
            grams, start = indicators(pc.fill_null(batch.column("text"), "").cast(pa.binary()).to_pylist())
            total = [np.diff(np.concatenate(([0], np.cumsum(values[grams], dtype=np.float64)))[start]) for values in (weights, squares)]
            margin = total[0] / np.maximum(np.sqrt(np.maximum(total[1], 0)), 1e-9) + model.bias
            score = 1 / (1 + np.exp(-np.clip(model.slope * margin + model.shift, -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(score)], ["row", "score"])

    docs = docs.select(F.struct("*").alias("row"))
    return docs.mapInArrow(judge, docs.select("row").schema.add("score", "double"))
