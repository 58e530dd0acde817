"""The dense core, fair ratings and returning reviewers against plain versions over all supplied reviews."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import data_dir

from bookpulse.jobs import curated, silver
from bookpulse.jobs.common import Run
from bookpulse.operators.returning import return_probabilities
from bookpulse.operators.tastes import dense_core, fair_ratings

REVIEW = "user_id string, asin string, parent_asin string, rating float, review_time timestamp"


def plain_core(rows: list, k: int) -> set:
    rows = {(r.user_id, r.asin, r.parent_asin) for r in rows if r.parent_asin is not None}
    while True:
        users, parents = defaultdict(set), defaultdict(set)
        for user, _, parent in rows:
            users[user].add(parent)
            parents[parent].add(user)
        left = {(u, a, p) for u, a, p in rows if len(users[u]) >= k and len(parents[p]) >= k}
        if left == rows:
            return {(u, a) for u, a, _ in rows}
        rows = left


def exact_ratings(rows: list, pull: float) -> dict:
    """The normal equations of all leniencies and qualities, solved at once."""
    users, parents = ({key: i for i, key in enumerate(sorted({r[c] for r in rows}))} for c in ("user_id", "parent_asin"))
    size, mean = len(users) + len(parents), sum(r.rating for r in rows) / len(rows)
    matrix, right = np.eye(size) * pull, np.zeros(size)
    for r in rows:
        own = [users[r.user_id], len(users) + parents[r.parent_asin]]
        matrix[np.ix_(own, own)] += 1
        right[own] += r.rating - mean
    found = np.linalg.solve(matrix, right)
    return {parent: mean + found[len(users) + i] for parent, i in parents.items()}


def test_core_equals_repeated_filtering(spark):
    found = curated.core_reviews(spark, data_dir("sf0.1"))
    rows = Run(spark, data_dir("sf0.1"), "test-core").silver_frames.silver.select("user_id", "asin", "parent_asin").collect()
    assert {(r.user_id, r.asin) for r in found.collect()} == plain_core(rows, 5)


def test_core_needs_several_rounds_and_keeps_variants(spark):
    square = [(u, p + v, p) for u in "abc" for p in "xyz" for v in "12"]
    chain = [("d", "x1", "x"), ("d", "w1", "w"), ("e", "w1", "w"), ("e", "v1", "v"), ("f", "v1", None)]
    rows = spark.createDataFrame([(*r, 5.0, None) for r in square + chain], REVIEW)
    core = dense_core(rows, 3)
    assert {(r.user_id, r.asin) for r in core.collect()} == {r[:2] for r in square} and core.columns == rows.columns
    assert dense_core(core, 3).count() == len(square)
    assert dense_core(rows, 4).count() == 0


def test_fair_ratings_equal_the_exact_solution(spark):
    found = {r.parent_asin: r for r in curated.fair_product_ratings(spark, data_dir("sf0.01")).collect()}
    rows = Run(spark, data_dir("sf0.01"), "test-fair").silver_frames.silver.filter("parent_asin IS NOT NULL").select("user_id", "parent_asin", "rating").collect()
    expected, n = exact_ratings(rows, 5.0), Counter(r.parent_asin for r in rows)
    assert set(found) == set(expected)
    for parent, r in found.items():
        assert r.total_reviews == n[parent] and r.fair_rating == pytest.approx(expected[parent], abs=1e-3)


def test_fair_ratings_of_busy_equal_and_no_reviewers(spark):
    busy = [(f"u{i % 30}", str(i), f"p{i * i % 7 + i % 3}", float(1 + i * 7 % 5), None) for i in range(3000)]
    busy.append(("u1", "x", None, 1.0, None))
    rows = spark.createDataFrame(busy, REVIEW)
    expected = exact_ratings(rows.filter("parent_asin IS NOT NULL").collect(), 5.0)
    assert {r.parent_asin: r.fair_rating for r in fair_ratings(rows).collect()} == pytest.approx(expected, abs=1e-3)
    for r in fair_ratings(rows.withColumn("rating", F.lit(4.0))).collect():
        assert r.fair_rating == pytest.approx(r.avg_rating)
    assert fair_ratings(rows.limit(0)).collect() == []


def test_returning_reviewers_rank_above_others(spark):
    found = {r.user_id: r.return_probability for r in silver.predict_returning_reviewers(spark, data_dir("sf0.1")).collect()}
    valid = Run(spark, data_dir("sf0.1"), "test-returning").silver_frames.valid
    later = {r.user_id for r in valid.filter("review_time > '2023-01-01'").select("user_id").collect()}
    assert set(found) == {r.user_id for r in valid.filter("review_time <= '2023-01-01'").select("user_id").collect()}
    assert all(0 <= p <= 1 for p in found.values())
    back, away = (np.array([p for user, p in found.items() if (user in later) == side]) for side in (True, False))
    assert len(back) >= 1000 and len(away) >= 1000
    better = (np.searchsorted(np.sort(away), back, "left") + np.searchsorted(np.sort(away), back, "right")) / 2
    assert better.mean() / len(away) > 0.55


def test_returning_with_nothing_to_learn_from(spark):
    day = datetime(2022, 12, 1)
    rows = spark.createDataFrame([("a", "x", "x", 5.0, day), ("b", "x", "x", 5.0, day + timedelta(days=90))], REVIEW)
    assert [tuple(r) for r in return_probabilities(rows, datetime(2023, 1, 1), timedelta(days=273)).collect()] == [("a", 0.5)]
    assert return_probabilities(rows.limit(0), datetime(2023, 1, 1), timedelta(days=273)).collect() == []
