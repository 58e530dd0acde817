"""First load of a lake from folders of JSON Lines files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from bookpulse.plans.curated import CuratedTables, build_curated
from bookpulse.plans.lake import Lake
from bookpulse.plans.silver import build_silver
from bookpulse.sources.readers import read_products_jsonl, read_reviews_jsonl


def load_json_files(spark: SparkSession, reviews: str, products: str, lake: Lake, as_of: datetime | None) -> CuratedTables:
    """Build silver, the quarantine, the base and its summaries from two folders of text files.

    Files may lie at any depth. Lines that can't be read are left out; how
    lines are spread over files makes no difference.
    """
    silver = build_silver(spark, read_reviews_jsonl(spark, reviews, lake.raw_reviews), lake, as_of).silver
    return build_curated(spark, silver, read_products_jsonl(spark, products, lake.raw_products), lake)
