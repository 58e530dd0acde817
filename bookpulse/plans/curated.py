"""Curated job: the product-joined base and the four materialised summaries.

The base is written once and every summary reads the stored base back, so the
silver-to-base lineage runs a single time. The monthly roll-up reads the
stored variant-month summary instead of recomputing it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bookpulse.operators.products import clean_products, enrich_with_products
from bookpulse.operators.summaries import monthly_stats, parent_summary, product_monthly, product_summary
from bookpulse.plans.lake import Lake
from bookpulse.sources.catalog import register_table
from bookpulse.sources.readers import read_partitioned
from bookpulse.sources.sinks import overwrite_partitions, stored_schema, write_snapshot

BASE_PARTITIONS = ("year", "month")
PRODUCT_MONTHLY_PARTITIONS = ("year",)
PRODUCT_SUMMARY_PARTITIONS = ("first_letter_parent_asin",)

# Curated table names (catalog) and folder names (lake).
BASE_TABLE = "reviews_base"
PRODUCT_MONTHLY_TABLE = "product_monthly_summary"
PARENT_SUMMARY_TABLE = "parent_product_overall_summary"
PRODUCT_SUMMARY_TABLE = "product_overall_summary"
MONTHLY_STATS_TABLE = "review_stats_monthly"


@dataclass
class CuratedTables:
    """The curated tables as read back from storage."""

    products: DataFrame
    base: DataFrame
    product_monthly: DataFrame | None
    parent_summary: DataFrame | None
    product_summary: DataFrame | None
    monthly_stats: DataFrame | None
    base_path: str = ""


def write_products(spark: SparkSession, products_raw: DataFrame, lake: Lake) -> DataFrame:
    """Clean the catalogue and store it as a snapshot; returns the stored table."""
    write_snapshot(clean_products(products_raw), lake.products)
    stored = spark.read.parquet(lake.products)
    register_table(spark, lake.table(lake.processed_db, "products"), lake.products, stored.schema)
    return stored


def write_base(spark: SparkSession, silver: DataFrame, products: DataFrame, lake: Lake) -> DataFrame:
    """Join silver to products and replace the written year/month partitions."""
    path = lake.curated(BASE_TABLE)
    base = enrich_with_products(silver, products)
    overwrite_partitions(base, path, BASE_PARTITIONS)
    stored = read_partitioned(spark, path, stored_schema(base, BASE_PARTITIONS))
    register_table(spark, lake.table(lake.curated_db, BASE_TABLE), path, stored.schema, BASE_PARTITIONS)
    return stored


def write_product_monthly(spark: SparkSession, base: DataFrame, lake: Lake) -> DataFrame:
    path = lake.curated(PRODUCT_MONTHLY_TABLE)
    monthly = product_monthly(base)
    overwrite_partitions(monthly, path, PRODUCT_MONTHLY_PARTITIONS)
    stored = read_partitioned(spark, path, stored_schema(monthly, PRODUCT_MONTHLY_PARTITIONS))
    register_table(spark, lake.table(lake.curated_db, PRODUCT_MONTHLY_TABLE), path, stored.schema,
                   PRODUCT_MONTHLY_PARTITIONS)
    return stored


def write_parent_summary(spark: SparkSession, base: DataFrame, lake: Lake) -> DataFrame:
    path = lake.curated(PARENT_SUMMARY_TABLE)
    write_snapshot(parent_summary(base), path)
    stored = spark.read.parquet(path)
    register_table(spark, lake.table(lake.curated_db, PARENT_SUMMARY_TABLE), path, stored.schema)
    return stored


def write_product_summary(spark: SparkSession, base: DataFrame, lake: Lake) -> DataFrame:
    path = lake.curated(PRODUCT_SUMMARY_TABLE)
    variants = product_summary(base)
    overwrite_partitions(variants, path, PRODUCT_SUMMARY_PARTITIONS)
    stored = read_partitioned(spark, path, stored_schema(variants, PRODUCT_SUMMARY_PARTITIONS))
    register_table(spark, lake.table(lake.curated_db, PRODUCT_SUMMARY_TABLE), path, stored.schema,
                   PRODUCT_SUMMARY_PARTITIONS)
    return stored


def write_monthly_stats(spark: SparkSession, product_monthly_df: DataFrame, lake: Lake) -> DataFrame:
    path = lake.curated(MONTHLY_STATS_TABLE)
    write_snapshot(monthly_stats(product_monthly_df), path)
    stored = spark.read.parquet(path)
    register_table(spark, lake.table(lake.curated_db, MONTHLY_STATS_TABLE), path, stored.schema)
    return stored


def build_curated(spark: SparkSession, silver: DataFrame, products_raw: DataFrame,
                  lake: Lake, summaries: bool = True) -> CuratedTables:
    """Write products, the base and (optionally) the four summaries."""
    products = write_products(spark, products_raw, lake)
    base = write_base(spark, silver, products, lake)
    if not summaries:
        return CuratedTables(products, base, None, None, None, None, lake.curated(BASE_TABLE))
    monthly = write_product_monthly(spark, base, lake)
    parents = write_parent_summary(spark, base, lake)
    variants = write_product_summary(spark, base, lake)
    stats = write_monthly_stats(spark, monthly, lake)
    return CuratedTables(products, base, monthly, parents, variants, stats, lake.curated(BASE_TABLE))
