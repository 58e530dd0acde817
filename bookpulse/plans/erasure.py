"""Erasure of reviewers from a stored lake, for requests under privacy law."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookpulse.plans.lake import Lake
from bookpulse.plans.merge import partition_filter, partitions_of, quarantine_table, replace_partitions
from bookpulse.plans.refresh import update_curated
from bookpulse.plans.silver import QUARANTINE_PARTITIONS
from bookpulse.sources.catalog import read_table
from bookpulse.sources.sinks import delete_scratch, write_snapshot


def erase_from_lake(spark: SparkSession, lake: Lake, requested: DataFrame) -> None:
    """Remove all rows of the ``requested`` reviewers (``user_id``) from silver, the quarantine and the base.

    The summaries follow. Ids match exactly; unknown ones change nothing. Only
    partitions that hold a requested id are rewritten, and the files they
    replace are deleted. Silver comes last, so that a run that was broken off
    finds the same months again. Landed text files and change feeds are not
    touched; delete those that hold the reviewers' lines.
    """
    folder = lake.staging("erasure")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        write_snapshot(rows, f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    try:
        requested = stored(requested.select("user_id").distinct(), "requested")
        silver_table, table = lake.table(lake.processed_db, "reviews"), quarantine_table(lake)
        silver, quarantine = read_table(spark, silver_table), read_table(spark, table)
        leaving = stored(silver.join(requested, "user_id", "left_semi").select("parent_asin", "year", "month").distinct(), "leaving")
        if months := partitions_of(leaving):
            kept = silver.filter(partition_filter(months)).join(requested, "user_id", "left_anti")
            kept = stored(kept.select(*silver.columns), "kept")
            products = read_table(spark, lake.table(lake.processed_db, "products"))
            update_curated(spark, lake, kept, months, products, leaving.select("parent_asin").distinct(), sorted({year for year, _ in months}), folder)
        if places := partitions_of(quarantine.join(requested, "user_id", "left_semi"), QUARANTINE_PARTITIONS):
            rest = quarantine.filter(partition_filter(places, QUARANTINE_PARTITIONS)).join(requested, "user_id", "left_anti")
            rest = stored(rest.select(*quarantine.columns), "quarantine")
            replace_partitions(spark, table, lake.quarantine, rest, places, QUARANTINE_PARTITIONS)
        if months:
            replace_partitions(spark, silver_table, lake.silver, kept, months)
    finally:
        delete_scratch(spark, folder)
