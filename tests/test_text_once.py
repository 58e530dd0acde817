"""Fits read the review text once, and words come out the same in one step or in several."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from bookpulse.operators.sentiment import apply_sentiment_model, fit_sentiment_model
from bookpulse.operators.text import terms_of
from bookpulse.plans.enrichment import fit_review_topics


def counted_reviews(spark, n: int = 40):
    """Made-up reviews, and a counter of how often the text of one was read."""
    reads = spark.sparkContext.accumulator(0)

    def read(text: str) -> str:
        reads.add(1)
        return text

    rows = [(f"U{i}", ("good fine book", "bad dull book")[i % 2], ("positive", "negative")[i % 2]) for i in range(n)]
    reviews = spark.createDataFrame(rows, "user_id string, raw string, label string")
    return reviews.select("user_id", F.udf(read)("raw").alias("text_processed"), "label"), reads


def test_classifier_reads_the_text_once(spark):
    reviews, reads = counted_reviews(spark)
    model = fit_sentiment_model(reviews, features=64)
    assert reads.value == 40
    assert isinstance(model.stages[-1], LogisticRegressionModel)
    fresh = spark.createDataFrame([("a GOOD one!",), ("so bad",)], "text_processed string")
    good, bad = apply_sentiment_model(fresh, model).collect()
    assert good.positive_probability > 0.5 > bad.positive_probability


def test_topic_fit_reads_the_text_once_and_leaves_out_reviews_without_terms(spark):
    reviews, reads = counted_reviews(spark)
    reviews = reviews.unionByName(spark.createDataFrame([("U40", "!!", "positive")], reviews.schema))
    lemmas = spark.createDataFrame([("books", "book")], "form string, lemma string")
    words = spark.createDataFrame([("the",)], "word string")
    topics = fit_review_topics(spark, terms_of(reviews, lemmas, words), k=2, max_iter=2)
    assert topics.vectors.count() == 40
    assert reads.value == 40


def test_terms_of_unusual_text(spark):
    # Made-up text with other scripts, a no-break space, control characters and punctuation.
    texts = ["İstanbul naïve café", "one word \x1c\x0btab\tx_Y!", " !! -- ", "", None, "don't re-read 3.5"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text_processed string")
    none = spark.createDataFrame([], "form string, lemma string")
    found = {r.id: r.terms for r in terms_of(rows, none, none.select(F.col("form").alias("word"))).collect()}
    assert found == {0: ["istanbul", "nave", "caf"], 1: ["oneword", "tab", "x_y"], 2: [], 3: [], 4: None, 5: ["dont", "reread", "35"]}
