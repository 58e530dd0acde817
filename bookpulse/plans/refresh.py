"""Nightly refresh of a stored lake: new reviews and listings reach every table that depends on them.

The refresh opens the stored tables by their catalog names and needs nothing
else but the new lines. Months of the base are rewritten where a review or a
listing in them changed, summaries are computed anew for the parents and years
concerned only. Silver and the products are replaced last: until then a run
that was broken off finds the same changes again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.operators.products import enrich_with_products
from bookpulse.operators.summaries import parent_summary, product_monthly, product_summary
from bookpulse.plans.catalogue import upsert_products
from bookpulse.plans.curated import (
    BASE_TABLE, PARENT_SUMMARY_TABLE, PRODUCT_MONTHLY_PARTITIONS, PRODUCT_MONTHLY_TABLE, PRODUCT_SUMMARY_PARTITIONS,
    PRODUCT_SUMMARY_TABLE, write_monthly_stats,
)
from bookpulse.plans.lake import Lake
from bookpulse.plans.merge import (
    apply_merge, batch_frames, empty_partitions, partition_filter, partitions_of, quarantine_rejects, replace_partitions, stage_merge,
)
from bookpulse.sources.catalog import read_table, recover_partitions
from bookpulse.sources.sinks import delete_scratch, overwrite_partitions, write_partitioned, write_snapshot


def of_parents(rows: DataFrame, parents: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose parent is listed in ``parents`` (or isn't, with ``left_anti``); NULL equals NULL."""
    listed = parents.select(F.col("parent_asin").alias("_parent"))
    return rows.join(listed, F.col("parent_asin").eqNullSafe(F.col("_parent")), how)


def refresh_monthly(spark: SparkSession, lake: Lake, base: DataFrame, years: list[int]) -> None:
    """Rebuild the variant-month summary of the listed years and the store-wide months from it."""
    table = lake.table(lake.curated_db, PRODUCT_MONTHLY_TABLE)
    rows = base.filter(F.col("year").isin(years))
    overwrite_partitions(product_monthly(rows), lake.curated(PRODUCT_MONTHLY_TABLE), PRODUCT_MONTHLY_PARTITIONS)
    recover_partitions(spark, table)
    left = {r["year"] for r in rows.select("year").distinct().collect()}
    if emptied := [(year,) for year in years if year not in left]:
        empty_partitions(spark, table, emptied, read_table(spark, table), PRODUCT_MONTHLY_PARTITIONS)
        recover_partitions(spark, table)
    write_monthly_stats(spark, read_table(spark, table), lake)


def refresh_lifetime(spark: SparkSession, lake: Lake, base: DataFrame, parents: DataFrame, folder: str) -> None:
    """Replace the rows of the listed parents in both lifetime summaries; parents without reviews leave them."""
    concerned = of_parents(base, parents)
    for name, summary, by in ((PARENT_SUMMARY_TABLE, parent_summary, ()), (PRODUCT_SUMMARY_TABLE, product_summary, PRODUCT_SUMMARY_PARTITIONS)):
        table = lake.table(lake.curated_db, name)
        kept = of_parents(read_table(spark, table), parents, "left_anti")
        write_snapshot(kept.unionByName(summary(concerned)), f"{folder}/{name}")
        rows = spark.read.parquet(f"{folder}/{name}")
        if by:
            write_partitioned(rows, lake.curated(name), by)
            recover_partitions(spark, table)
        else:
            write_snapshot(rows, lake.curated(name))
            spark.catalog.refreshTable(table)


def update_curated(spark: SparkSession, lake: Lake, content: DataFrame, months: list[tuple[int, int]], products: DataFrame,
                   parents: DataFrame, years: list[int], folder: str) -> None:
    """Give the listed months of the base their new silver content, then bring the four summaries up to date.

    ``parents`` names all parents with a changed review or listing, ``years``
    the years in which reviews changed.
    """
    table = lake.table(lake.curated_db, BASE_TABLE)
    replace_partitions(spark, table, lake.curated(BASE_TABLE), enrich_with_products(content, products), months)
    base = read_table(spark, table)
    if years:
        refresh_monthly(spark, lake, base, years)
    refresh_lifetime(spark, lake, base, parents, folder)


def refresh_lake(spark: SparkSession, lake: Lake, review_lines: DataFrame, product_lines: DataFrame, as_of: datetime | None) -> None:
    """Merge landed reviews and listings into a stored lake and update the base and its summaries.

    A changed listing also shows on old reviews. Lines that were merged before
    change nothing. If a run breaks off while a lifetime summary is being
    replaced, rebuild that summary from the base before the next refresh.
    """
    folder = lake.staging("refresh")
    try:
        new_rows, rejected = batch_frames(review_lines, f"{folder}/review-lines", as_of)
        merge = stage_merge(spark, lake, new_rows, folder)
        products_table = lake.table(lake.processed_db, "products")
        stored = read_table(spark, products_table)
        write_snapshot(upsert_products(stored, product_lines, f"{folder}/product-lines"), f"{folder}/products")
        products = spark.read.parquet(f"{folder}/products")
        write_snapshot(products.subtract(stored.select(products.columns)).select("parent_asin"), f"{folder}/listings")
        listings = spark.read.parquet(f"{folder}/listings")
        write_snapshot(merge.changes.select("parent_asin").union(listings).distinct(), f"{folder}/parents")
        parents = spark.read.parquet(f"{folder}/parents")

        relisted = sorted(set(partitions_of(merge.current.join(listings, "parent_asin", "left_semi"))) - set(merge.months))
        content = merge.content.unionByName(merge.current.filter(partition_filter(relisted)))
        if not parents.isEmpty():
            update_curated(spark, lake, content, merge.months + relisted, products, parents, sorted({year for year, _ in merge.months}), folder)
        if not listings.isEmpty():
            write_snapshot(products, lake.products)
            spark.catalog.refreshTable(products_table)
        apply_merge(spark, lake, merge)
        quarantine_rejects(spark, lake, rejected)
    finally:
        delete_scratch(spark, folder)
