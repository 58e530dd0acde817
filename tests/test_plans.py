"""Physical plans: pruning, pushdown, join strategies and no Python on hot paths."""

from __future__ import annotations

from support import data_dir

from bookpulse.jobs import catalogue, curated, silver, text
from bookpulse.jobs.common import Run


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_count_reads_only_month_partitions(spark):
    df = curated.month_partition_count(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(month" in plan and "(month#" in plan


def test_year_range_count_prunes_partitions(spark):
    plan = plan_of(curated.count_reviews_in_years(spark, data_dir("sf0.001")))
    assert "PartitionFilters: [isnotnull(year" in plan


def test_variant_count_pushes_filter_into_scan(spark):
    plan = plan_of(curated.product_review_count(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(asin), EqualTo(asin,B0C7R9K2QX)]" in plan


def test_scan_reads_only_needed_columns(spark):
    run = Run(spark, data_dir("sf0.001"), "plan-columns")
    df = catalogue.item_metadata(spark, run.source_dir)
    plan = plan_of(df)
    assert "ReadSchema: struct<main_category:string,categories:array<string>,parent_asin:string>" in plan


def test_core_jobs_stay_in_the_jvm(spark):
    folder = data_dir("sf0.001")
    for df in (silver.raw_to_product_monthly(spark, folder), text.review_terms(spark, folder),
               text.score_sentiment_terms(spark, folder)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_dedup_combines_before_the_shuffle(spark):
    df = silver.raw_to_product_monthly(spark, data_dir("sf0.001"))
    df.collect()
    plan = plan_of(df)
    assert "partial_max(struct(review_time" in plan
    assert "Exchange hashpartitioning(user_id" in plan


def test_top_parents_limits_each_department_before_the_shuffle(spark):
    df = curated.top_parents_per_category(spark, data_dir("sf0.001"))
    df.collect()
    assert "WindowGroupLimit" in plan_of(df)
