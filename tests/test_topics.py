"""Topic mixtures against plain repeated updates, and a fit on documents with two clear themes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T

from bookpulse.functions.mixtures import blocks, exp_digamma, settle, trigamma
from bookpulse.operators.topics import fit_topics, model_topic_terms, topic_mixtures

# Made-up documents: even ones use the terms 0 to 3, odd ones 4 to 7, and the last has none.
DOCUMENTS = [{4 * (i % 2) + j: float(1 + (i + j) % 3) for j in range(4) if (i // 2 + j) % 4} for i in range(200)] + [{}]


def test_gamma_functions():
    euler = 0.5772156649015329
    assert np.log(exp_digamma(np.array([1.0, 2.0, 0.5]))) == pytest.approx([-euler, 1 - euler, -euler - 2 * np.log(2)])
    assert trigamma(np.array([1.0, 0.5])) == pytest.approx([np.pi ** 2 / 6, np.pi ** 2 / 2])


def test_mixtures_settle_where_plain_updates_do():
    random = np.random.default_rng(1)
    likely, prior = random.dirichlet(np.full(30, 0.1), 5) + 1e-6, np.full(5, 0.2)
    sizes = random.integers(0, 12, 80)
    terms = np.concatenate([random.choice(30, n, replace=False) for n in sizes])
    counts, starts = random.integers(1, 5, len(terms)).astype(float), np.append(0, np.cumsum(sizes))
    seen, same = [], 0
    for docs, *block in blocks(starts, terms, counts):
        found = settle(*block, likely, prior)
        for doc, weights in zip(docs, found.T):
            own = slice(starts[doc], starts[doc + 1])
            plain = prior + counts[own].sum() / 5
            for _ in range(2000):
                theta = exp_digamma(plain)
                plain = prior + theta * (likely[:, terms[own]] @ (counts[own] / (theta @ likely[:, terms[own]])))
            assert weights.sum() == pytest.approx(prior.sum() + counts[own].sum())
            same += np.abs(weights - plain).max() < 0.1
        seen.extend(docs)
    assert sorted(seen) == list(np.flatnonzero(sizes))
    # A few documents have two places to settle.
    assert same >= 0.95 * len(seen)


def test_fit_tells_two_themes_apart(spark):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("features", VectorUDT())])
    vectors = spark.createDataFrame([(i, Vectors.sparse(8, d)) for i, d in enumerate(DOCUMENTS)], schema)
    model = fit_topics(vectors, k=2, max_iter=20)
    rows = {r.id: r for r in topic_mixtures(vectors, model).collect()}
    assert list(rows[200].topic_distribution) == [0.0, 0.0] and rows[200].dominant_topic == 0
    assert all(sum(rows[i].topic_distribution) == pytest.approx(1) for i in range(200))
    sides = [{rows[i].dominant_topic for i in range(start, 200, 2)} for start in (0, 1)]
    assert sorted(map(len, sides)) == [1, 1] and sides[0] != sides[1]
    vocabulary = spark.createDataFrame([(i, f"t{i}") for i in range(8)], "term_index int, term string")
    heaviest = {(r.topic, r.term) for r in model_topic_terms(model, vocabulary, 4).collect()}
    assert heaviest == {(side, f"t{4 * i + j}") for i, (side,) in enumerate(sides) for j in range(4)}
