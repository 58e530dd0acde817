"""Properties of the fitted models and sketches, which have no fixed output."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from support import data_dir

from bookpulse.jobs import enrichment, sketches, text
from bookpulse.jobs.common import Run

FOLDER = "sf0.01"


def test_topic_mixtures_are_distributions(spark):
    mixtures = text.review_topic_mixtures(spark, data_dir(FOLDER)).collect()
    assert mixtures
    for row in mixtures:
        assert len(row.topic_distribution) == 15
        total = sum(row.topic_distribution)
        assert math.isclose(total, 1.0, abs_tol=1e-6) or total == 0.0
        assert all(v >= 0 for v in row.topic_distribution)
        assert 0 <= row.dominant_topic < 15


def test_enriched_sample_laws(spark):
    folder = data_dir(FOLDER)
    enriched = enrichment.build_enriched_sample(spark, folder)
    rows = enriched.collect()
    terms = text.review_terms(spark, folder).count()
    assert len(rows) == terms
    assert all(-1 <= r.dominant_topic <= 14 for r in rows)
    assert all(r.sentiment_label in ("positive", "negative", "neutral") for r in rows)
    assert all(r.topic_keywords.count(", ") == 6 for r in rows)
    share = enrichment.topic_share_monthly(spark, folder)
    assert share.agg(F.sum("review_count")).collect()[0][0] == len(rows)


def test_sentiment_model_beats_majority(spark):
    rows = text.train_sentiment_model(spark, data_dir(FOLDER)).collect()
    assert rows
    accuracy = sum(r.label == r.predicted_label for r in rows) / len(rows)
    majority = max(sum(r.label == "positive" for r in rows), sum(r.label == "negative" for r in rows)) / len(rows)
    assert accuracy > majority
    assert all(0.0 <= r.positive_probability <= 1.0 for r in rows)


def test_embedding_has_fixed_length(spark):
    rows = text.embed_review_text(spark, data_dir("sf0.001")).collect()
    assert rows and {len(r.embedding) for r in rows} == {256}


def test_distinct_estimates_within_tolerance(spark):
    folder = data_dir(FOLDER)
    base = Run(spark, folder, "test-exact").lazy_base
    exact = {r[0]: r[1] for r in base.groupBy("parent_asin").agg(F.count_distinct("user_id")).collect()}
    for row in sketches.approx_distinct_reviewers_per_parent(spark, folder).collect():
        assert abs(row.approx_reviewers - exact[row.parent_asin]) <= 0.05 * exact[row.parent_asin]
    exact_m = {(r[0], r[1]): r[2] for r in base.groupBy("year", "month").agg(F.count_distinct("user_id")).collect()}
    for row in sketches.approx_monthly_distinct_users(spark, folder).collect():
        assert abs(row.approx_users - exact_m[(row.year, row.month)]) <= 0.02 * exact_m[(row.year, row.month)]


def test_vote_quantiles_within_rank_error(spark):
    folder = data_dir(FOLDER)
    base = Run(spark, folder, "test-votes").lazy_base
    votes: dict = {}
    for r in base.select("parent_asin", "helpful_vote").collect():
        votes.setdefault(r.parent_asin, []).append(r.helpful_vote)
    for row in sketches.approx_helpful_vote_quantiles(spark, folder).collect():
        values = votes[row.parent_asin]
        n = len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_top_terms_within_error(spark):
    folder = data_dir(FOLDER)
    docs = text.review_terms(spark, folder)
    exact = {r.term: r["count"] for r in docs.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    total = sum(exact.values())
    got = {r.term: r.approx_count for r in sketches.approx_top_terms(spark, folder).collect()}
    assert len(got) <= 100
    for term, count in got.items():
        assert abs(count - exact[term]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    for term, count in exact.items():
        if count > kth + 0.002 * total:
            assert term in got


def test_no_vocabulary_gives_topic_defaults(spark):
    from bookpulse.plans.enrichment import enrich_sample

    # Made-up sample rows: too few reviews for any term to reach five documents.
    sample = spark.createDataFrame(
        [("P1", f"B{i}", f"U{i}", 2023, 5, "2023-05-01", 5.0, 0, True, f"word{i} great", "T", "M", "C", [])
         for i in range(3)],
        "parent_asin string, asin string, user_id string, year int, month int, date_str string, rating float, "
        "helpful_vote int, verified_purchase boolean, text_processed string, parent_title string, "
        "main_category string, parent_category string, images array<string>",
    ).withColumn("review_time", F.current_timestamp())
    lemmas = spark.createDataFrame([("x", "y")], "form string, lemma string")
    words = spark.createDataFrame([("the",)], "word string")
    weights = spark.createDataFrame([("great", 2.0)], "term string, weight double")
    enriched, topics = enrich_sample(spark, sample, lemmas, words, weights)
    rows = enriched.collect()
    assert topics.model is None and len(rows) == 3
    assert {(r.dominant_topic, r.topic_keywords, r.sentiment_label) for r in rows} == {(-1, "N/A", "positive")}
