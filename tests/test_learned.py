"""Recommendations and trained sentiment, judged by what they must beat."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F
from support import data_dir

from bookpulse.jobs import curated, enrichment
from bookpulse.jobs.common import Run
from bookpulse.operators.sampling import outside_sample, purposeful_sample
from bookpulse.operators.sentiment import train_sentiment
from bookpulse.plans.silver import silver_frames
from bookpulse.sources.readers import parse_review_lines


def test_recommendations_are_new_ranked_and_better_than_chance(spark):
    run = Run(spark, data_dir("sf0.1"), "test-recommend")
    seen = defaultdict(set)
    for row in run.silver_frames.silver.filter("parent_asin IS NOT NULL").select("user_id", "parent_asin").collect():
        seen[row.user_id].add(row.parent_asin)
    parents = set().union(*seen.values())
    found = defaultdict(list)
    for row in curated.recommend_products(spark, data_dir("sf0.1")).orderBy("user_id", "rank").collect():
        found[row.user_id].append(row)
    assert set(found) == set(seen)
    for user, rows in found.items():
        own = [r.parent_asin for r in rows]
        assert [r.rank for r in rows] == list(range(1, min(10, len(parents - seen[user])) + 1))
        assert len(set(own)) == len(own) and not seen[user] & set(own)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    later = silver_frames(parse_review_lines(run.source("review_lines"), run.lake.staging("lines")), run.as_of).valid
    pairs = {(r.user_id, r.parent_asin) for r in later.select("user_id", "parent_asin").collect()}
    pairs = [(u, p) for u, p in pairs if u in seen and p in parents and p not in seen[u]]
    hits = sum(p in {r.parent_asin for r in found[u]} for u, p in pairs)
    assert len(pairs) > 1000 and hits > 5 * sum(10 / len(parents - seen[u]) for u, _ in pairs)


def test_sample_and_the_rest_share_no_row(spark):
    base = Run(spark, data_dir("sf0.01"), "test-outside").lazy_base
    keys = lambda rows: {(r.user_id, r.asin) for r in rows.select("user_id", "asin").collect()}
    sampled, rest = keys(purposeful_sample(base)), keys(outside_sample(base))
    assert sampled and rest and not sampled & rest
    assert sampled | rest == keys(base.filter(F.col("rating").isin(1.0, 2.0, 4.0, 5.0)))


def test_trained_sentiment_beats_the_more_common_side(spark):
    rows = enrichment.enrich_with_trained_classifier(spark, data_dir("sf0.01")).select("rating", "sentiment_label", "sentiment_score").collect()
    sure = [r for r in rows if r.sentiment_label != "neutral"]
    assert all(r.sentiment_score >= 0.6 for r in sure) and all(r.sentiment_score == 0 for r in rows if r.sentiment_label == "neutral")
    right = sum((r.sentiment_label == "positive") == (r.rating >= 4) for r in sure)
    assert right > max(Counter(r.rating >= 4 for r in sure).values())


def test_sentiment_training_draws_its_sample_once(spark):
    # Made-up reviews that count how often their text is worked out.
    seen = spark.sparkContext.accumulator(0)

    def text_of(number):
        seen.add(1)
        return "great fun" if number % 2 else "poor thing"

    reviews = spark.range(200).select(
        F.col("id").cast("string").alias("user_id"), F.lit("A").alias("asin"), F.when(F.col("id") % 2 == 1, 5.0).otherwise(1.0).alias("rating"),
        F.udf(text_of, "string")("id").alias("text_processed"))
    assert {(r.label, r.predicted_label) for r in train_sentiment(reviews).collect()} == {("positive",) * 2, ("negative",) * 2}
    assert seen.value <= 2 * 200  # writing a checkpoint works the rows out at most twice
