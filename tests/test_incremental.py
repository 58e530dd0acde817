"""Laws of the jobs that fold the landed feed into the zones."""

from __future__ import annotations

from pyspark.sql import functions as F
from support import assert_same_rows, data_dir

from bookpulse.jobs import merge, streaming
from bookpulse.jobs.common import Run
from bookpulse.operators.products import clean_products, enrich_with_products
from bookpulse.plans.merge import merge_reviews
from bookpulse.plans.silver import silver_columns, silver_frames
from bookpulse.sources.readers import parse_review_lines
from bookpulse.sources.schemas import REVIEW_FIELDS

FOLDER = "sf0.001"


def _silver_over_raw_and_feed(spark, run):
    both = run.source("reviews_raw").select(*REVIEW_FIELDS).unionByName(
        parse_review_lines(run.source("review_lines"), run.lake.staging("lines")).select(*REVIEW_FIELDS))
    return silver_frames(both, run.as_of).silver


def test_merge_equals_rebuild_and_is_idempotent(spark):
    folder = data_dir(FOLDER)
    run = Run(spark, folder, "test-merge")
    run.publish_silver()
    first = merge_reviews(spark, run.lake, run.source("review_lines"), run.as_of)
    rows = silver_columns(first.silver).collect()
    expected = silver_columns(_silver_over_raw_and_feed(spark, run)).collect()
    assert_same_rows(rows, expected)
    again = merge_reviews(spark, run.lake, run.source("review_lines"), run.as_of)
    assert again.changed_partitions == []
    assert_same_rows(silver_columns(again.silver).collect(), rows)
    assert silver_columns(again.silver).groupBy("user_id", "asin").count().filter("count > 1").count() == 0


def test_refresh_recent_partitions_touches_only_the_latest_month(spark):
    folder = data_dir(FOLDER)
    got = merge.refresh_recent_partitions(spark, folder)
    run = Run(spark, folder, "test-refresh-expected")
    products = clean_products(run.source("products_raw"))
    first = enrich_with_products(run.silver_frames.silver, products)
    rebuilt = enrich_with_products(_silver_over_raw_and_feed(spark, run), products)
    recent = (F.col("year") == merge.RECENT_YEAR) & (F.col("month") == merge.RECENT_MONTH)
    expected = first.filter(~recent).unionByName(rebuilt.filter(recent))
    cols = got.columns
    assert_same_rows(got.collect(), expected.select(*cols).collect())


def test_stream_ingest_equals_batch_merge(spark):
    folder = data_dir(FOLDER)
    streamed = streaming.streaming_review_ingest(spark, folder).collect()
    run = Run(spark, folder, "test-stream-expected")
    assert_same_rows(streamed, silver_columns(_silver_over_raw_and_feed(spark, run)).collect())
