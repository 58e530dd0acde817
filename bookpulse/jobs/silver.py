"""Jobs over the silver zone: the silver build, its quarantine and dimensions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from bookpulse.jobs.common import Run
from bookpulse.operators import dedup, quality, summaries
from bookpulse.operators.returning import return_probabilities
from bookpulse.plans.silver import silver_columns
from bookpulse.sources.schemas import QUARANTINE_COLUMNS

# Returning reviewers are predicted from this date for the nine months after it.
PREDICTED_FROM = datetime(2023, 1, 1, tzinfo=timezone.utc)
PREDICTED_FOR = timedelta(days=273)


def build_silver_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, validate, lower-case and deduplicate raw reviews into silver.

    Writes silver (by year and month) and the quarantine (by year, month and
    rule), registers both and publishes the two dimension views; returns the
    stored silver table."""
    run = Run(spark, source_dir, "silver")
    return silver_columns(run.stored_silver.silver)


def quarantine_invalid_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned review that breaks a rule, tagged with the last rule broken,
    as stored in the quarantine."""
    run = Run(spark, source_dir, "quarantine")
    return run.stored_silver.quarantine.select(*QUARANTINE_COLUMNS)


def validation_error_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected reviews per month and rule."""
    run = Run(spark, source_dir, "validation-counts")
    return quality.validation_error_counts(run.silver_frames.quarantine)


def duplicate_review_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviewer/variant pairs with several valid reviews and the time kept."""
    run = Run(spark, source_dir, "duplicate-reviews")
    return dedup.duplicate_review_groups(run.silver_frames.valid)


def products_dim_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The variant dimension, read through its persistent catalog view."""
    run = Run(spark, source_dir, "products-dim")
    run.publish_silver()
    return spark.table(run.lake.table(run.lake.processed_db, "products_dim"))


def users_dim_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reviewer dimension, read through its persistent catalog view."""
    run = Run(spark, source_dir, "users-dim")
    run.publish_silver()
    return spark.table(run.lake.table(run.lake.processed_db, "users_dim"))


def raw_to_product_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """From raw reviews to reviews and ratings per variant and month, with
    cleaning, validation and deduplication in between; no catalogue needed."""
    run = Run(spark, source_dir, "raw-to-monthly")
    return summaries.product_monthly(silver_columns(run.silver_frames.silver)).select(
        "year", "month", "parent_asin", "asin", "total_reviews", "avg_rating",
        "total_helpful_votes", "total_verified_reviews",
    )


def reviewer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviewers by month of first review, counted in each later active month."""
    run = Run(spark, source_dir, "reviewer-cohorts")
    return summaries.reviewer_cohorts(silver_columns(run.silver_frames.silver))


def predict_returning_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every reviewer the chance of another review in the coming nine months, to see whose interest fades."""
    run = Run(spark, source_dir, "returning", PREDICTED_FROM)
    return return_probabilities(run.silver_frames.valid, run.as_of, PREDICTED_FOR)
