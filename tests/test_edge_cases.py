"""Hand-built rows for the cleaning, validation, dedup and summary rules.

All rows here are made up for the tests. The base review is valid: rating 5,
a 10-character asin, no votes and 2020-09-13 12:26:40 UTC.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bookpulse.functions.collections import argmax_index
from bookpulse.operators import products, quality, reports, sampling, text
from bookpulse.operators.sentiment import label_sentiment
from bookpulse.plans.silver import silver_frames
from bookpulse.sources.schemas import REVIEW_SCHEMA

AS_OF = dt.datetime(2023, 10, 1, tzinfo=dt.timezone.utc)
BASE_TS = 1600000000000


def review(**changes):
    row = {
        "rating": 5.0, "title": "Nice", "text": "good book", "images": [], "asin": "B000000001",
        "parent_asin": "P000000001", "user_id": "U1", "timestamp": BASE_TS,
        "verified_purchase": True, "helpful_vote": 0,
    }
    row.update(changes)
    return tuple(row[f.name] for f in REVIEW_SCHEMA.fields)


def frames(spark, rows):
    return silver_frames(spark.createDataFrame(rows, REVIEW_SCHEMA), AS_OF)


def test_incomplete_rows_are_dropped_not_quarantined(spark):
    rows = [
        review(user_id="A", text=None), review(user_id="B", text="   "), review(user_id="C", asin=None),
        review(user_id="D", asin="  "), review(user_id="E", rating=None), review(user_id=" "),
        review(user_id="F", text="\t"),
    ]
    f = frames(spark, rows)
    assert [r.user_id for r in f.silver.collect()] == ["F"]
    assert f.quarantine.count() == 0


def test_defaults_and_trimming(spark):
    rows = [review(user_id="A", title=None, helpful_vote=None, images=None),
            review(user_id="B", title="   ", asin="  B000000001 ")]
    got = {r.user_id: r for r in frames(spark, rows).silver.collect()}
    assert got["A"].title_processed == "[no title]"
    assert got["A"].helpful_vote == 0 and got["A"].images == []
    assert got["B"].title_processed == "" and got["B"].asin == "B000000001"


def test_event_time_truncates_and_guards_range(spark):
    rows = [review(user_id="A", timestamp=1600000000999), review(user_id="B", timestamp=None),
            review(user_id="C", timestamp=9000000000000000000), review(user_id="D", timestamp=631151999000),
            review(user_id="E", timestamp=631152000000), review(user_id="F", timestamp=1767225600000)]
    got = {r.user_id: r for r in frames(spark, rows).silver.collect()}
    assert sorted(got) == ["A", "E"]
    assert got["A"].review_time == dt.datetime(2020, 9, 13, 12, 26, 40)
    assert (got["A"].year, got["A"].month, got["A"].day, got["A"].date_str) == (2020, 9, 13, "2020-09-13")


@pytest.mark.parametrize(
    "changes, rule",
    [
        ({"rating": 0.5}, quality.INVALID_RATING),
        ({"rating": 6.0}, quality.INVALID_RATING),
        ({"rating": float("nan")}, quality.INVALID_RATING),
        ({"rating": 6.0, "helpful_vote": -1}, quality.NEGATIVE_HELPFUL_VOTE),
        ({"helpful_vote": -1, "asin": "B00000001"}, quality.INVALID_ASIN_LENGTH),
        ({"asin": "B00000001", "timestamp": 1700000000000}, quality.FUTURE_TIMESTAMP),
    ],
)
def test_last_broken_rule_names_the_row(spark, changes, rule):
    f = frames(spark, [review(**changes)])
    assert [r.validation_error for r in f.quarantine.collect()] == [rule]
    assert f.silver.count() == 0


def test_latest_valid_review_wins(spark):
    rows = [
        review(user_id="A", timestamp=1600000000000, rating=1.0),
        review(user_id="A", timestamp=1610000000000, rating=2.0),
        review(user_id="B", timestamp=1600000000000, rating=1.0),
        review(user_id="B", timestamp=1610000000000, rating=6.0),
        review(user_id="C", timestamp=1600000000100, rating=1.0),
        review(user_id="C", timestamp=1600000000900, rating=2.0),
    ]
    f = frames(spark, rows)
    got = {r.user_id: r.rating for r in f.silver.collect()}
    assert got == {"A": 2.0, "B": 1.0, "C": 2.0}
    assert f.quarantine.count() == 1


def test_dedup_ignores_partitioning(spark):
    rows = [review(user_id=f"U{i % 7}", asin=f"B00000000{i % 3}", timestamp=BASE_TS + i * 1000) for i in range(60)]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    one = silver_frames(df.repartition(1), AS_OF).silver.collect()
    many = silver_frames(df.repartition(7), AS_OF).silver.collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    assert len(one) == 21


def test_products_leaf_category_and_padded_keys(spark):
    raw = spark.createDataFrame(
        [("Books", "T1", ["a", "b"], "P1"), ("Books", "T0", ["a", "c"], " P1 "), (None, None, [], "P2"),
         ("Books", "T3", None, "P3"), ("Books", "T4", ["a"], "   ")],
        "main_category string, title string, categories array<string>, parent_asin string",
    )
    got = {r.parent_asin: r for r in products.clean_products(raw).collect()}
    assert sorted(got) == ["P1", "P2", "P3"]
    assert (got["P1"].parent_title, got["P1"].parent_category) == ("T0", "c")
    assert got["P2"].parent_category == products.UNKNOWN_PARENT_CATEGORY
    assert got["P2"].main_category == products.UNKNOWN_MAIN_CATEGORY
    assert got["P3"].parent_category == products.UNKNOWN_PARENT_CATEGORY


def test_join_keeps_every_review_with_defaults(spark):
    rows = [review(user_id="A", parent_asin="P1"), review(user_id="B", parent_asin=None),
            review(user_id="C", parent_asin="P9")]
    silver = frames(spark, rows).silver
    prods = spark.createDataFrame([("P1", "T", "M", "C")], "parent_asin string, parent_title string, "
                                  "main_category string, parent_category string")
    got = {r.user_id: r for r in products.enrich_with_products(silver, prods).collect()}
    assert len(got) == 3
    assert got["A"].parent_title == "T"
    assert got["B"].parent_title == products.UNKNOWN_PARENT_TITLE
    assert got["C"].main_category == products.UNKNOWN_MAIN_CATEGORY


def test_sample_needs_twenty_polar_recent_reviews(spark):
    ts_2023 = 1680000000000
    rows = ([review(user_id=f"A{i}", parent_asin="P19", timestamp=ts_2023) for i in range(19)]
            + [review(user_id=f"B{i}", parent_asin="P20", timestamp=ts_2023) for i in range(20)]
            + [review(user_id=f"C{i}", parent_asin=None, timestamp=ts_2023) for i in range(20)]
            + [review(user_id=f"D{i}", parent_asin="P19", timestamp=ts_2023, rating=3.0) for i in range(5)])
    base = products.enrich_with_products(frames(spark, rows).silver, spark.createDataFrame(
        [], "parent_asin string, parent_title string, main_category string, parent_category string"))
    sample = sampling.purposeful_sample(base)
    assert {r.parent_asin for r in sample.collect()} == {"P20"}
    assert sample.count() == 20
    eligible = {r.parent_asin for r in sampling.eligible_parents(base).collect()}
    assert eligible == {"P20", None}


@pytest.mark.parametrize("n, verdict", [(74, "too small"), (75, "within"), (125, "within"), (126, "too large")])
def test_sample_size_verdict(spark, n, verdict):
    df = spark.range(n)
    row = sampling.assess_sample_size(df, target=100).collect()[0]
    assert row.verdict == verdict and row.is_empty is False and row.under_minimum is True


def test_category_counts_threshold(spark):
    items = spark.createDataFrame(
        [("A", f"P{i}", "x") for i in range(50)] + [("B", f"P{i}", "x") for i in range(51)],
        "main_category string, parent_asin string, cat_path string",
    )
    assert [tuple(r) for r in reports.category_product_counts(items).collect()] == [("B", 51)]


def test_terms_pipeline_examples(spark):
    docs = spark.createDataFrame(
        [("U1", "B1", "The books, the BOOKS!"), ("U2", "B2", "the !!!"), ("U3", "B3", "café 5/5 can't well_written ｗｏｗ")],
        "user_id string, asin string, text_processed string",
    )
    lemmas = spark.createDataFrame([("books", "book")], "form string, lemma string")
    words = spark.createDataFrame([("the",)], "word string")
    got = {r.user_id: r.terms for r in text.terms_of(docs, lemmas, words).collect()}
    assert got["U1"] == ["book", "book"]
    assert got["U2"] == []
    assert got["U3"] == ["caf", "55", "cant", "well_written"]
    assert sorted(r.user_id for r in text.with_terms(text.terms_of(docs, lemmas, words)).collect()) == ["U1", "U3"]


@pytest.mark.parametrize("most", [200_000, 1])
def test_dictionaries_of_any_size(spark, monkeypatch, most):
    from bookpulse.functions import lookup
    from bookpulse.functions.lookup import drop_tokens, replace_tokens, sum_token_weights

    monkeypatch.setattr(lookup, "MOST_ENTRIES", most)  # a larger dictionary is joined
    in_order = lambda rows: sorted(rows, key=lambda r: r.place)

    # A NULL key, repeated keys, repeated rows and a row without keys.
    docs = spark.createDataFrame([("U1", ["a", "b", "a", "c", None]), ("U2", []), (None, ["c"]), (None, ["c"]), ("U3", None)],
                                 "user_id string, tokens array<string>").coalesce(1).withColumn("place", F.monotonically_increasing_id())
    docs = docs.checkpoint()
    for size in (0, 30_000):
        more = [(f"word{i}", "z") for i in range(size)]
        table = spark.createDataFrame([("a", "x"), ("c", "y"), ("a", "zz"), (None, "q"), *more], "form string, lemma string")
        rows = in_order(replace_tokens(docs, "tokens", table, "form", "lemma").collect())
        assert [r.tokens for r in rows] == [["x", "b", "x", "y", None], [], ["y"], ["y"], None]
        rows = in_order(drop_tokens(docs, "tokens", "terms", table, "form").collect())
        assert [r.terms for r in rows] == [["b", None], [], [], [], None]
        weights = table.select("form", F.when(F.col("form") == "a", 1.5).otherwise(-0.5).alias("weight"))
        rows = in_order(sum_token_weights(docs, "tokens", "total", weights, "form", "weight").collect())
        assert [r.total for r in rows] == [2.5, 0.0, -0.5, -0.5, None]


def test_sentiment_labels(spark):
    df = spark.createDataFrame([(0.9, 0.1), (0.1, 0.9), (0.55, 0.45), (None, None)],
                               "positive_probability double, negative_probability double")
    got = [(r.sentiment_label, r.sentiment_score) for r in label_sentiment(df).collect()]
    assert got == [("positive", 0.9), ("negative", 0.9), ("neutral", 0.0), ("neutral", 0.0)]


def test_dominant_index(spark):
    df = spark.createDataFrame([([0.2, 0.4, 0.4],), ([0.0, 0.0],), (None,), ([],), ([None, 0.1, None],),
                                ([1.0, float("nan")],)], "v array<double>")
    assert [r.i for r in df.select(argmax_index("v").alias("i")).collect()] == [1, 0, -1, -1, 1, 1]


def test_partition_overwrite_leaves_other_partitions(spark, tmp_path):
    from bookpulse.sources.sinks import overwrite_partitions, write_partitioned

    path = str(tmp_path / "t")
    write_partitioned(spark.createDataFrame([(1, "a"), (2, "b")], "month int, v string"), path, ["month"])
    overwrite_partitions(spark.createDataFrame([(2, "c")], "month int, v string"), path, ["month"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("month", "v").collect())
    assert got == [(1, "a"), (2, "c")]
