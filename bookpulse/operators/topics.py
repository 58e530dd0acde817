"""Topic modelling: online LDA over raw term counts, mixtures and keywords."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.functions import mixtures
from bookpulse.functions.collections import argmax_index
from bookpulse.functions.mixtures import blocks, exp_digamma, settle, term_shares, trigamma

# Topic model defaults.
NUM_TOPICS = 15
MAX_ITERATIONS = 20
SEED = 42
KEYWORDS_PER_TOPIC = 7
KEYWORD_SEPARATOR = ", "
NO_KEYWORDS = "N/A"
NO_TOPIC = -1
# How fast the online updates slow down: step i has the weight (DELAY + i) ** -DECAY.
DELAY, DECAY = 1024, 0.51
# Tasks carry these functions with them, so executors need not have this package.
cloudpickle.register_pickle_by_value(mixtures)


@dataclass
class FittedTopics:
    """A topic model: the weight of every term in each topic, and the prior weight of each topic."""

    terms: np.ndarray
    prior: np.ndarray

    def likely(self) -> np.ndarray:
        """exp(E[log probability]) of every term in each topic."""
        return exp_digamma(self.terms) / exp_digamma(self.terms.sum(axis=1, keepdims=True))


def term_vectors(docs: DataFrame, vocabulary: DataFrame, col: str = "terms",
                 out: str = "features") -> DataFrame:
    """Sparse raw term counts per document over the vocabulary (no IDF).

    The vocabulary is bounded by its configured size, so collecting it to
    build the vectoriser is safe.
    """
    terms = [r["term"] for r in vocabulary.orderBy("term_index").select("term").collect()]
    model = CountVectorizerModel.from_vocabulary(terms, inputCol=col, outputCol=out)
    return model.transform(docs)


def topic_counts(vectors: DataFrame, model: FittedTopics, features: str = "features") -> tuple[np.ndarray, np.ndarray, int]:
    """What one pass over the count vectors tells about the model.

    Returns how often each term was used for each topic, the sum over documents
    of the expected log share of each topic, and the number of documents with
    terms. Tasks send one sum per topic and term, whatever the number of documents.
    """
    (k, size), likely, prior = model.terms.shape, model.likely(), model.prior

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, logs, documents = np.zeros((k, size)), np.zeros(k), 0
        for batch in batches:
            terms, counts = batch.column("indices"), batch.column("values")
            for docs, *block in blocks(terms.offsets.to_numpy(), terms.values.to_numpy(), counts.values.to_numpy()):
                weights = settle(*block, likely, prior)
                used += term_shares(*block, likely, weights)
                logs += np.log(exp_digamma(weights) / exp_digamma(weights.sum(axis=0))).sum(axis=1)
                documents += len(docs)
        sums = np.concatenate([(used * likely).ravel(), logs, [documents]])
        cell = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(sums[cell])], ["cell", "total"])

    counts = vectors.select(F.unwrap_udt(features).alias("counts")).select("counts.indices", "counts.values")
    found = counts.mapInArrow(count, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(k * size + k + 1)
    sums[found.column("cell").to_numpy()] = found.column("total").to_numpy()
    return sums[:k * size].reshape(k, size), sums[k * size:-1], int(sums[-1])


def moved_prior(prior: np.ndarray, logs: np.ndarray, documents: int, weight: float) -> np.ndarray:
    """The topics' prior weights after a part (``weight``) of a Newton step; unchanged if one would not stay positive."""
    slope = documents * (np.log(exp_digamma(prior.sum()) / exp_digamma(prior))) + logs
    own, shared = -documents * trigamma(prior), documents * trigamma(prior.sum())
    common = (slope / own).sum() / (1 / shared + (1 / own).sum())
    moved = prior - weight * (slope - common) / own
    return moved if (moved > 0).all() else prior


def fit_topics(vectors: DataFrame, k: int = NUM_TOPICS, max_iter: int = MAX_ITERATIONS,
               seed: int = SEED, subsampling_rate: float = 1.0, features: str = "features") -> FittedTopics:
    """Latent Dirichlet allocation by online variational Bayes on sparse count vectors.

    Each of the ``max_iter`` steps infers the mixture of every document anew
    (or of the asked share of them) and moves the model towards the terms that
    they use for each topic. Tasks work on many documents at a time.
    """
    size = vectors.select(features).first()[0].size
    model = FittedTopics(np.random.default_rng(seed).gamma(100, 1 / 100, (k, size)), np.full(k, 1 / k))
    for step in range(1, max_iter + 1):
        batch = vectors if subsampling_rate == 1 else vectors.sample(subsampling_rate, seed + step)
        used, logs, documents = topic_counts(batch, model, features)
        if documents:
            weight = (DELAY + step) ** -DECAY
            terms = (1 - weight) * model.terms + weight * (used / subsampling_rate + 1 / k)
            model = FittedTopics(terms, moved_prior(model.prior, logs, documents, weight))
    return model


def topic_mixtures(vectors: DataFrame, model: FittedTopics, features: str = "features") -> DataFrame:
    """Adds ``topic_distribution`` (array of k doubles) and ``dominant_topic``.

    A document with no vocabulary term gets all zeros and so topic 0.
    """
    likely, prior = model.likely(), model.prior

    def mix(terms: pa.Array, counts: pa.Array) -> pa.Array:
        shares = np.zeros((len(terms), len(prior)))
        for docs, *block in blocks(terms.offsets.to_numpy(), terms.values.to_numpy(), counts.values.to_numpy()):
            weights = settle(*block, likely, prior)
            shares[docs] = (weights / weights.sum(axis=0)).T
        return pa.ListArray.from_arrays(np.arange(len(terms) + 1, dtype=np.int32) * len(prior), shares.ravel())

    counts = F.unwrap_udt(features)
    mixed = vectors.withColumn("topic_distribution", F.arrow_udf(mix, "array<double>")(counts["indices"], counts["values"]))
    return mixed.withColumn("dominant_topic", argmax_index("topic_distribution"))


def dominant_topic(df: DataFrame, col: str = "embedding", out: str = "dominant_topic") -> DataFrame:
    """0-based index of the largest element (first on ties, NaN largest, NULLs
    ignored); -1 for a NULL, empty or all-NULL vector."""
    return df.withColumn(out, argmax_index(col))


def keywords_from_weights(topic_terms: DataFrame, n: int = KEYWORDS_PER_TOPIC,
                          topic: str = "topic", term: str = "term", weight: str = "weight") -> DataFrame:
    """The ``n`` heaviest terms of each topic (ties by term), joined by ', '.
    A term listed twice for a topic counts once, with its largest weight.

    ``row_number() <= n`` lets Spark limit each topic before the shuffle, and
    the regroup handles at most ``n`` rows per topic.
    """
    w = Window.partitionBy(topic).orderBy(F.col(weight).desc(), F.col(term).asc())
    unique = topic_terms.groupBy(topic, term).agg(F.max(weight).alias(weight))
    top = unique.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
    grouped = top.groupBy(topic).agg(F.sort_array(F.collect_list(F.struct("_rank", term))).alias("_items"))
    return grouped.select(
        F.col(topic).cast("int").alias("topic"),
        F.array_join(F.transform("_items", lambda x: x[term]), KEYWORD_SEPARATOR).alias("topic_keywords"),
    )


def model_topic_terms(model: FittedTopics, vocabulary: DataFrame, n: int = KEYWORDS_PER_TOPIC) -> DataFrame:
    """(topic, term, weight) rows of the ``n`` heaviest terms of each fitted topic."""
    shares = model.terms / model.terms.sum(axis=1, keepdims=True)
    heaviest = [(topic, int(term), float(row[term])) for topic, row in enumerate(shares)
                for term in np.argsort(-row, kind="stable")[:n]]
    rows = vocabulary.sparkSession.createDataFrame(heaviest, "topic int, term_index int, weight double")
    return rows.join(F.broadcast(vocabulary.select("term_index", "term")), "term_index").select(
        "topic", "term", "weight"
    )


def attach_topic_keywords(df: DataFrame, keywords: DataFrame) -> DataFrame:
    """Left-join ``dominant_topic`` to its keyword string; 'N/A' when absent."""
    lookup = F.broadcast(keywords.select(F.col("topic").alias("dominant_topic"), "topic_keywords"))
    return df.join(lookup, "dominant_topic", "left").withColumn(
        "topic_keywords", F.coalesce(F.col("topic_keywords"), F.lit(NO_KEYWORDS))
    )
