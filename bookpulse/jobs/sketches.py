"""Approximate reports computed in one pass with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookpulse.jobs.common import Run
from bookpulse.operators import sketches, text


def approx_distinct_reviewers_per_parent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct reviewers per parent product (within a few percent)."""
    base = Run(spark, source_dir, "approx-reviewers").lazy_base
    return sketches.approx_distinct(base, ["parent_asin"], "user_id", "approx_reviewers",
                                    sketches.PARENT_REVIEWERS_LG_K)


def approx_monthly_distinct_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active reviewers per calendar month."""
    base = Run(spark, source_dir, "approx-users").lazy_base
    return sketches.approx_distinct(base, ["year", "month"], "user_id", "approx_users",
                                    sketches.MONTHLY_USERS_LG_K)


def approx_helpful_vote_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of helpful votes per parent."""
    base = Run(spark, source_dir, "approx-votes").lazy_base
    return sketches.approx_quantiles(base, ["parent_asin"], "helpful_vote")


def approx_top_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximately the hundred most frequent review terms, from one pass."""
    run = Run(spark, source_dir, "approx-terms")
    docs = text.text_to_terms(run.sample, run.source("lemma_forms"), run.source("stop_words"))
    return sketches.approx_top_terms(docs)
