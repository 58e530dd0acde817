"""Jobs that fold the landed review feed into the stored zones."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.functions.strings import trim_spaces
from bookpulse.jobs.common import Run
from bookpulse.operators.cleaning import lowercase_text, project_silver
from bookpulse.operators.dedup import latest_review
from bookpulse.operators.products import enrich_with_products
from bookpulse.operators.summaries import product_monthly
from bookpulse.plans.curated import BASE_PARTITIONS, PARENT_SUMMARY_TABLE, PRODUCT_MONTHLY_PARTITIONS, PRODUCT_MONTHLY_TABLE
from bookpulse.plans.erasure import erase_from_lake
from bookpulse.plans.merge import empty_partitions, merge_reviews, release_quarantined
from bookpulse.plans.refresh import refresh_lake
from bookpulse.plans.silver import silver_columns, silver_frames
from bookpulse.sources.catalog import read_table
from bookpulse.sources.readers import parse_review_lines, read_partitioned
from bookpulse.sources.schemas import REVIEW_FIELDS
from bookpulse.sources.sinks import delete_scratch, overwrite_partitions, stored_schema

# The later date as of which quarantined reviews are judged again.
RELEASE_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)

# The month that the recent-partition refresh rebuilds.
RECENT_YEAR = 2023
RECENT_MONTH = 9


def incremental_review_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the landed review batch into silver; returns silver read back."""
    run = Run(spark, source_dir, "merge")
    run.publish_silver()
    merged = merge_reviews(spark, run.lake, run.source("review_lines"), run.as_of)
    return silver_columns(merged.silver)


def recent_month_base(valid: DataFrame, products: DataFrame, year: int, month: int) -> DataFrame:
    """Base rows of one month, rebuilt from valid reviews.

    A key can only keep a row in the month if it has a candidate there, so
    deduplication runs over those keys only (all their months), not over the
    whole history.
    """
    in_month = (F.col("year") == year) & (F.col("month") == month)
    keys = valid.filter(in_month).select("user_id", "asin").distinct()
    relevant = valid.join(keys, ["user_id", "asin"], "left_semi")
    winners = project_silver(lowercase_text(latest_review(relevant)))
    return enrich_with_products(winners.filter(in_month), products)


def refresh_recent_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the base, then rebuild only the latest month's partition from raw
    reviews plus the landed feed; returns the partitioned base read back."""
    run = Run(spark, source_dir, "refresh-recent")
    path = run.base_only.base_path
    raw_plus_feed = run.source("reviews_raw").select(*REVIEW_FIELDS).unionByName(
        parse_review_lines(run.source("review_lines"), run.lake.staging("review-lines")).select(*REVIEW_FIELDS)
    )
    batch = recent_month_base(silver_frames(raw_plus_feed, run.as_of).valid, run.base_only.products,
                              RECENT_YEAR, RECENT_MONTH)
    overwrite_partitions(batch, path, BASE_PARTITIONS)
    return read_partitioned(spark, path, stored_schema(batch, BASE_PARTITIONS))


def refresh_summaries_after_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """After merging the feed into silver, rewrite only the changed years of the
    variant-month summary; returns the summary read back."""
    run = Run(spark, source_dir, "refresh-summaries")
    run.publish_silver()
    curated = run.curated
    merged = merge_reviews(spark, run.lake, run.source("review_lines"), run.as_of)
    changed_years = sorted({year for year, _ in merged.changed_partitions})
    path = run.lake.curated(PRODUCT_MONTHLY_TABLE)
    if changed_years:
        merged_base = enrich_with_products(merged.silver.filter(F.col("year").isin(changed_years)),
                                           curated.products)
        overwrite_partitions(product_monthly(merged_base), path, PRODUCT_MONTHLY_PARTITIONS)
        left = {r["year"] for r in merged.silver.select("year").distinct().collect()}
        empty_partitions(spark, run.lake.table(run.lake.curated_db, PRODUCT_MONTHLY_TABLE),
                         [(year,) for year in changed_years if year not in left],
                         curated.product_monthly, PRODUCT_MONTHLY_PARTITIONS)
    return read_partitioned(spark, path, curated.product_monthly.schema)


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the lake once, then refresh it from its own tables with the landed
    reviews and catalogue updates; returns the parent summary read back."""
    run = Run(spark, source_dir, "nightly-refresh")
    run.publish_silver()
    run.curated
    refresh_lake(spark, run.lake, run.source("review_lines"), run.source("product_lines"), run.as_of)
    return read_table(spark, run.lake.table(run.lake.curated_db, PARENT_SUMMARY_TABLE))


def review_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What merging the landed review batch changed in silver, with old and new
    values, so that tables built on silver can follow."""
    run = Run(spark, source_dir, "change-feed")
    run.publish_silver()
    feed = run.lake.path("processed", "review_changes")
    merge_reviews(spark, run.lake, run.source("review_lines"), run.as_of, feed)
    return spark.read.parquet(feed)


def release_quarantined_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the quarantined reviews again at a later date and move those now
    valid into silver; returns silver read back."""
    run = Run(spark, source_dir, "release")
    run.publish_silver()
    return silver_columns(release_quarantined(spark, run.lake, RELEASE_AS_OF))


def erase_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove every trace of the reviewers named in the landed lines from a stored
    lake; returns the parent summary read back."""
    run = Run(spark, source_dir, "erasure")
    run.publish_silver()
    run.curated
    landing = run.lake.staging("requests")
    try:
        requests = parse_review_lines(run.source("review_lines"), landing).select(trim_spaces("user_id").alias("user_id"))
        erase_from_lake(spark, run.lake, requests.filter("user_id <> ''"))
    finally:
        delete_scratch(spark, landing)
    return read_table(spark, run.lake.table(run.lake.curated_db, PARENT_SUMMARY_TABLE))
