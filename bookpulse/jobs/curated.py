"""Jobs over the curated zone: the base, its summaries, checks and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.jobs.common import Run
from bookpulse.functions.strings import trim_spaces
from bookpulse.operators import journeys, reports, summaries, tastes
from bookpulse.operators.products import keyed_listings
from bookpulse.sources.export import prepare_export
from bookpulse.sources.schemas import BASE_COLUMNS

# Parameters of the stored-table probes.
PROBE_MONTH = 6
PROBE_ASIN = "B0C7R9K2QX"
PROBE_START_YEAR = 2023
PROBE_END_YEAR = 2023
PREVIEW_ROWS = 20
TOP_PARENTS = 10


def build_reviews_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every silver review joined to its product; writes the base and the four
    summaries and registers them. Returns the stored base."""
    run = Run(spark, source_dir, "base")
    return run.curated.base.select(*BASE_COLUMNS)


def product_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core measures per variant and month, as stored (partitioned by year)."""
    return Run(spark, source_dir, "product-monthly").curated.product_monthly


def parent_product_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime summary per parent product, as stored."""
    return Run(spark, source_dir, "parent-summary").curated.parent_summary


def product_overall_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime summary per variant, as stored (partitioned by key prefix)."""
    return Run(spark, source_dir, "product-summary").curated.product_summary


def review_stats_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store-wide monthly reviews, weighted mean rating and votes, as stored."""
    return Run(spark, source_dir, "monthly-stats").curated.monthly_stats


def category_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core measures per department and month."""
    run = Run(spark, source_dir, "category-monthly")
    return summaries.category_monthly(run.silver_frames.silver, run.products)


def verified_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of verified purchases per department and month, a trust signal for dashboards."""
    run = Run(spark, source_dir, "verified-share")
    return summaries.verified_share(run.silver_frames.silver, run.products)


def reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three pairs of counts between silver, the base and two summaries."""
    run = Run(spark, source_dir, "reconcile")
    cur = run.curated
    return reports.reconcile_counts(run.silver_source, cur.base, cur.parent_summary, cur.monthly_stats)


def month_partition_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base reviews in June of any year, read from the month partitions only."""
    return reports.count_by_partition(Run(spark, source_dir, "month-count").base_only.base, PROBE_MONTH)


def product_review_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base reviews of one variant: a filter pushed into the Parquet scan."""
    return reports.count_by_product(Run(spark, source_dir, "asin-count").base_only.base, PROBE_ASIN)


def count_reviews_in_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base reviews in an inclusive year range, read from those partitions only."""
    base = Run(spark, source_dir, "year-count").base_only.base
    return reports.count_in_years(base, PROBE_START_YEAR, PROBE_END_YEAR)


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest twenty base reviews: a readability probe of the stored table."""
    base = Run(spark, source_dir, "preview").base_only.base
    return reports.preview(
        base, ["parent_asin", "asin", "user_id", "review_time", "rating"], PREVIEW_ROWS,
        [F.col("review_time").desc(), F.col("user_id").asc(), F.col("asin").asc()],
    )


def top_parents_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most-reviewed parent products of each department."""
    run = Run(spark, source_dir, "top-parents")
    return reports.top_parents_per_category(summaries.parent_summary(run.silver_frames.silver, run.products), TOP_PARENTS)


def prepare_export_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The variant summary shaped for a row store."""
    run = Run(spark, source_dir, "export-rows")
    return prepare_export(summaries.product_summary(run.silver_frames.silver, run.products))


def rating_trend_by_parent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change of each parent's mean rating, to flag products
    whose reception is turning."""
    return summaries.rating_trend(Run(spark, source_dir, "rating-trend").silver_frames.silver)


def products_reviewed_next(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each product the ten that its reviewers most often turn to next."""
    run = Run(spark, source_dir, "reviewed-next")
    return journeys.reviewed_next(run.silver_frames.silver, run.products)


def recommend_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products that each reviewer has not reviewed yet but is likely to."""
    return journeys.recommend_unseen(Run(spark, source_dir, "recommendations").silver_frames.silver)


def category_tree_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products, reviews and mean rating for every node of the category tree, to drill down in dashboards."""
    run = Run(spark, source_dir, "category-tree")
    listings = keyed_listings(run.source("products_raw")).withColumn("parent_asin", trim_spaces("parent_asin"))
    return reports.category_tree(listings, run.silver_frames.silver)


def core_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews among active reviewers and widely reviewed products, where tastes can be compared."""
    silver = Run(spark, source_dir, "core-reviews").silver_frames.silver
    return tastes.dense_core(silver.select("user_id", "asin", "parent_asin", "rating", "review_time"))


def fair_product_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's rating corrected for generous and harsh reviewers, to compare products with different audiences."""
    return tastes.fair_ratings(Run(spark, source_dir, "fair-ratings").silver_frames.silver)
