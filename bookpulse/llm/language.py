"""Language identification in two steps: first the language family, then the language within it.

Linear support vector machines vote one against one, first between families
and then between the languages of the winning family, over hashed letter
trigrams of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.llm.common import held, slices

UNKNOWN = "und"
# Language families; a language that is not listed forms a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
# Hashed trigrams, 2 to the power of this.
BITS = 13
# Letters in lower case; other ASCII characters separate words. Bytes of longer characters stay.
LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


@dataclass
class Vote:
    """A linear machine between two names: positive for the first."""

    first: str
    second: str
    weights: np.ndarray
    bias: float


@dataclass
class LanguageModel:
    families: dict[str, list[str]]
    votes: list[Vote]


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed trigram at every byte of the texts laid side by side, and where each text starts.

    Every text is framed by spaces, so even an empty one has two trigrams.
    """
    parts = [b" " + text + b"  " for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()]
    flat = LETTERS[np.frombuffer(b"".join(parts) + b"  ", np.uint8)]
    grams = (flat[:-2] << 16 | flat[1:-1] << 8 | flat[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
    return grams, np.cumsum([0, *(len(p) for p in parts[:-1])])


def separate(features: np.ndarray, labels: np.ndarray, steps: int = 150, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by accelerated gradient steps."""
    weights = previous = np.zeros(features.shape[1] + 1, np.float32)
    share = np.where(labels > 0, 0.5 / max(1, (labels > 0).sum()), 0.5 / max(1, (labels < 0).sum())).astype(np.float32)
    rate = 0.5 / (float((share * ((features ** 2).sum(axis=1) + 1)).sum()) + penalty)
    for step in range(steps):
        ahead = weights + step / (step + 3) * (weights - previous)
        short = np.maximum(0, 1 - labels * (features @ ahead[:-1] + ahead[-1])) * labels * share
        slope = np.append(-2 * (short @ features), -2 * short.sum()) + 2 * penalty * ahead
        weights, previous = (ahead - rate * slope).astype(np.float32), weights
    return weights[:-1], float(weights[-1])


def trigram_shares(sample: DataFrame) -> DataFrame:
    """The ``grams`` that each text has and their ``shares`` of it, which stay small however long the text is."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, shares = [], []
            for text in batch.column("text"):
                found, _ = trigrams(pa.array([text.as_py()]))
                counts = np.bincount(found, minlength=1 << BITS)
                grams.append(np.flatnonzero(counts).astype(np.uint16).tobytes())
                shares.append((counts[counts > 0] / len(found)).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(grams, pa.binary()), pa.array(shares, pa.binary())], [*kept, "grams", "shares"])

    kept = [c for c in sample.columns if c != "text"]
    return sample.mapInArrow(count, sample.drop("text").schema.add("grams", "binary").add("shares", "binary"))


def chosen_texts(usable: DataFrame, counts: dict[str, int], per_language: int) -> DataFrame:
    """The trigrams of at most ``per_language`` rows of each language, those with the least hashes of id and text."""
    # A quarter more than needed, so that few texts are read and hardly a language gets too few.
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 1.25 * per_language / n))))
    hashed = usable.withColumn("hash", F.xxhash64("doc_id", "text"))
    some = trigram_shares(hashed.where(F.pmod("hash", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000))
    least = Window.partitionBy("lang").orderBy(F.pmod("hash", F.lit(1_000_000)), "hash")
    return some.withColumn("rank", F.row_number().over(least)).where(F.col("rank") <= per_language)


def fit_languages(docs: DataFrame, per_language: int = 800) -> LanguageModel:
    """Learn from at most ``per_language`` labelled documents of each language, chosen by a hash of id and text.

    Texts of any length are chosen. Rows without a text or a language teach
    nothing.
    """
    usable = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel({}, [])
    # The hash decides who is in; the order makes the sums the same on every run.
    table = chosen_texts(usable, counts, per_language).orderBy("lang", "rank").toArrow().combine_chunks()
    names = np.array(table.column("lang").to_pylist())
    features = np.zeros((table.num_rows, 1 << BITS), np.float32)
    for row, (grams, shares) in enumerate(zip(table.column("grams").to_pylist(), table.column("shares").to_pylist())):
        features[row, np.frombuffer(grams, np.uint16)] = np.frombuffer(shares, np.float32)
    # Rare trigrams count more, as in tf-idf; the factor then goes into the weights.
    scale = (30 / np.sqrt(features.mean(axis=0) + 1e-5)).astype(np.float32) if len(features) else np.ones(1 << BITS)
    features *= scale
    family_of = {lang: next((f for f, members in FAMILIES.items() if lang in members), lang) for lang in languages}
    families = {f: [x for x in languages if family_of[x] == f] for f in sorted(set(family_of.values()))}
    votes = []
    for groups in (families, *({x: [x] for x in members} for members in families.values())):
        for first, second in combinations(groups, 2):
            own, other = np.isin(names, groups[first]), np.isin(names, groups[second])
            rows = own | other
            weights, bias = separate(features[rows], np.where(own[rows], 1, -1).astype(np.float32))
            votes.append(Vote(first, second, weights * scale, bias))
    return LanguageModel(families, votes)


def elect(names: list[str], margins: dict[tuple[str, str], np.ndarray], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The name with most votes in each row (then the largest margins) and how sure the vote is, 0 to 1."""
    total, least = np.zeros((len(names), rows)), np.full((len(names), rows), np.inf)
    for i, name in enumerate(names):
        for other in names:
            if other != name:
                margin = margins[name, other] if (name, other) in margins else -margins[other, name]
                total[i] += (margin > 0) + 0.5 * np.tanh(margin) / len(names)
                least[i] = np.minimum(least[i], margin)
    best = total.argmax(axis=0)
    return best, 1 / (1 + np.exp(-4 * np.clip(least[best, np.arange(rows)], -50, 50)))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every document, from its whole text alone, with its columns in ``row``.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language. Repeated rows are judged alike.
    """

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held("languages", lambda: None)  # frees what other operators left in this worker
        # The texts are sent once, within their rows; their trigrams take many times their size.
        texts = (batch.append_column("text", pc.struct_field(batch.column("row"), "text")) for batch in batches)
        for batch in slices(texts, limit=2 << 20):
            n = batch.num_rows
            grams, starts = trigrams(pc.fill_null(batch.column("text"), ""))
            sizes = np.diff(starts, append=len(grams))
            margins = {(v.first, v.second): np.add.reduceat(v.weights[grams], starts, dtype=np.float64) / sizes + v.bias
                       for v in model.votes}
            families = list(model.families)
            family, sure = elect(families, margins, n)
            lang, score = np.full(n, UNKNOWN, object), np.zeros(n)
            for i, name in enumerate(families):
                members, rows = model.families[name], np.flatnonzero(family == i)
                best, sure_within = elect(members, {k: m[rows] for k, m in margins.items()}, len(rows))
                lang[rows] = np.array(members, object)[best]
                score[rows] = sure[rows] * sure_within
            readable = batch.column("readable").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(np.where(readable, lang, UNKNOWN), pa.string()),
                 pa.array(np.where(readable, score, 0.0))], ["row", "lang_pred", "score"])

    docs = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable"))
    if not model.families:
        return docs.select("row", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = docs.select("row").schema.add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(predict, schema)
