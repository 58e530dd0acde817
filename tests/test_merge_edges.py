"""Hand-built merges: rows that move between months and partitions left empty.

All reviews and feed lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from support import data_dir

from bookpulse.jobs.merge import incremental_review_merge, refresh_summaries_after_merge
from bookpulse.plans.lake import new_lake
from bookpulse.plans.merge import merge_reviews, partition_filter
from bookpulse.plans.silver import QUARANTINE_PARTITIONS, build_silver
from bookpulse.sources.schemas import PRODUCT_SCHEMA, REVIEW_SCHEMA

AS_OF = dt.datetime(2023, 10, 1, tzinfo=dt.timezone.utc)
MAY_2020 = 1589000000000      # 2020-05-09
SEPT_2023 = 1694569199904     # 2023-09-13


def review(user, ts, rating=5.0, asin="B000000001"):
    return {"rating": rating, "title": "t", "text": "fine book", "images": [], "asin": asin,
            "parent_asin": "P1", "user_id": user, "timestamp": ts, "verified_purchase": True,
            "helpful_vote": 0}


def lines(spark, rows):
    return spark.createDataFrame(
        [("landing/reviews/dt=2023-09-14/feed-00-000.jsonl", i + 1, json.dumps(r)) for i, r in enumerate(rows)],
        "file_name string, line_no bigint, line string",
    )


def test_superseded_row_leaves_its_old_month(spark):
    lake = new_lake(spark, "test-merge-edges")
    raw = spark.createDataFrame(
        [tuple(r[f.name] for f in REVIEW_SCHEMA.fields)
         for r in [review("U1", MAY_2020), review("U2", MAY_2020 + 86400000, asin="B000000002")]],
        REVIEW_SCHEMA,
    )
    build_silver(spark, raw, lake, AS_OF)
    # U1's edit moves to September 2023; U2 is re-sent with its old time and a
    # lower rating, so it must not win.
    batch = lines(spark, [review("U1", SEPT_2023, rating=2.0),
                          review("U2", MAY_2020 + 86400000, rating=1.0, asin="B000000002")])
    result = merge_reviews(spark, lake, batch, AS_OF)
    rows = {(r.user_id, r.year, r.month, r.rating) for r in result.silver.collect()}
    assert rows == {("U1", 2023, 9, 2.0), ("U2", 2020, 5, 5.0)}
    assert set(result.changed_partitions) == {(2020, 5), (2023, 9)}
    again = merge_reviews(spark, lake, batch, AS_OF)
    assert again.changed_partitions == []


def test_month_emptied_by_a_merge_is_cleared(spark):
    lake = new_lake(spark, "test-merge-empty")
    raw = spark.createDataFrame([tuple(review("U1", MAY_2020)[f.name] for f in REVIEW_SCHEMA.fields)],
                                REVIEW_SCHEMA)
    build_silver(spark, raw, lake, AS_OF)
    result = merge_reviews(spark, lake, lines(spark, [review("U1", SEPT_2023)]), AS_OF)
    assert [(r.year, r.month) for r in result.silver.collect()] == [(2023, 9)]
    assert spark.table(f"{lake.processed_db}.reviews").filter("year = 2020").count() == 0


def raw_reviews(spark, *rows):
    return spark.createDataFrame([tuple(r[f.name] for f in REVIEW_SCHEMA.fields) for r in rows], REVIEW_SCHEMA)


def test_rejects_join_the_quarantine_once(spark):
    lake = new_lake(spark, "test-merge-rejects")
    build_silver(spark, raw_reviews(spark, review("U1", MAY_2020), review("U2", MAY_2020, rating=9.0)), lake, AS_OF)
    batch = lines(spark, [review("U3", SEPT_2023, rating=7.0), review("U3", SEPT_2023, rating=7.0), review("U4", SEPT_2023)])
    quarantine = f"{lake.processed_db}.reviews_validation_failures"
    for _ in range(2):
        merge_reviews(spark, lake, batch, AS_OF)
        assert sorted(r.user_id for r in spark.table(quarantine).collect()) == ["U2", "U3", "U3"]


def test_ties_are_broken_by_the_original_text(spark):
    lake = new_lake(spark, "test-merge-ties")
    build_silver(spark, raw_reviews(spark, review("U1", MAY_2020) | {"text": "Zebra"}), lake, AS_OF)
    result = merge_reviews(spark, lake, lines(spark, [review("U1", MAY_2020) | {"text": "apple"}]), AS_OF)
    assert [r.text_processed for r in result.silver.collect()] == ["apple"]


def test_summary_forgets_a_year_emptied_by_a_merge(spark, tmp_path):
    raw_reviews(spark, review("U1", MAY_2020)).write.parquet(f"{tmp_path}/reviews_raw.parquet")
    spark.createDataFrame([], PRODUCT_SCHEMA).write.parquet(f"{tmp_path}/products_raw.parquet")
    lines(spark, [review("U1", SEPT_2023)]).write.parquet(f"{tmp_path}/review_lines.parquet")
    rows = refresh_summaries_after_merge(spark, str(tmp_path)).collect()
    assert [(r.year, r.month, r.total_reviews) for r in rows] == [(2023, 9, 1)]


def test_partition_filter_takes_every_month_and_rule_at_once(spark):
    places = [(year, month, f"Rule {rule}") for year in range(1990, 2026) for month in range(1, 13) for rule in range(4)]
    rows = spark.createDataFrame(places, "year int, month int, validation_error string")
    assert rows.filter(partition_filter(places, QUARANTINE_PARTITIONS)).count() == len(places)
    listed = places[::3]
    assert sorted(map(tuple, rows.filter(partition_filter(listed, QUARANTINE_PARTITIONS)).collect())) == listed
    assert rows.filter(partition_filter([], QUARANTINE_PARTITIONS)).count() == 0


def test_merge_needs_no_broadcast(spark):
    # Large batches exceed what Spark broadcasts, so every join then shuffles.
    key = "spark.sql.autoBroadcastJoinThreshold"
    before, merged = spark.conf.get(key), []
    try:
        for threshold in (before, "-1"):
            spark.conf.set(key, threshold)
            merged.append(Counter(map(str, incremental_review_merge(spark, data_dir("sf0.001")).collect())))
    finally:
        spark.conf.set(key, before)
    assert merged[0] and merged[0] == merged[1]
