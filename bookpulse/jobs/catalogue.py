"""Jobs over the catalogue: cleaning, exploration and coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookpulse.jobs.common import Run
from bookpulse.operators import products, reports
from bookpulse.plans.silver import silver_columns


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """One product per parent key with title, department and leaf category."""
    return products.clean_products(Run(spark, source_dir, "products").source("products_raw"))


def item_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed catalogue rows with department and full category path."""
    return products.item_metadata(Run(spark, source_dir, "items").source("products_raw"))


def duplicate_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue keys listed more than once."""
    return products.duplicate_product_keys(Run(spark, source_dir, "dup-products").source("products_raw"))


def category_product_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departments with more than fifty distinct products, largest first."""
    run = Run(spark, source_dir, "category-products")
    return reports.category_product_counts(products.item_metadata(run.source("products_raw")))


def category_path_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category paths seen more than once within each department."""
    run = Run(spark, source_dir, "category-paths")
    return reports.category_path_counts(products.item_metadata(run.source("products_raw")))


def unmatched_parent_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver parent keys with no catalogue product, with review and variant counts."""
    run = Run(spark, source_dir, "unmatched-parents")
    return reports.unmatched_parent_reviews(silver_columns(run.silver_frames.silver), run.products)


def products_without_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean catalogue products that no silver review refers to."""
    run = Run(spark, source_dir, "unreviewed-products")
    return reports.products_without_reviews(run.products, silver_columns(run.silver_frames.silver))
