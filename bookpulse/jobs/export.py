"""Export of the curated tables to a relational database."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bookpulse.jobs.common import Run
from bookpulse.jobs.enrichment import write_enriched_sample
from bookpulse.plans.curated import (
    BASE_TABLE, MONTHLY_STATS_TABLE, PARENT_SUMMARY_TABLE, PRODUCT_MONTHLY_TABLE, PRODUCT_SUMMARY_TABLE,
)
from bookpulse.plans.enrichment import ENRICHED_TABLE
from bookpulse.sources.export import export_tables

# Embedded database inside the job's own JVM: visible to this process only.
EMBEDDED_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def export_curated_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the base, the four summaries and the enriched sample into a
    relational database (an in-process embedded one here), one outcome row per
    table; a failing table does not stop the others."""
    run = Run(spark, source_dir, "export")
    run.curated.base  # writes and registers the base and the four summaries
    write_enriched_sample(run)
    db = run.lake.curated_db
    sources = {
        "build_reviews_base": BASE_TABLE,
        "product_monthly_summary": PRODUCT_MONTHLY_TABLE,
        "parent_product_summary": PARENT_SUMMARY_TABLE,
        "product_overall_summary": PRODUCT_SUMMARY_TABLE,
        "review_stats_monthly": MONTHLY_STATS_TABLE,
        "build_enriched_sample": ENRICHED_TABLE,
    }
    mapping = {label: (f"{db}.{table}", f"{label}_pg") for label, table in sources.items()}
    url = f"jdbc:derby:memory:bookpulse_{uuid.uuid4().hex[:8]};create=true"
    return export_tables(spark, mapping, url, {"driver": EMBEDDED_DRIVER}, arrays_as_json=True)
