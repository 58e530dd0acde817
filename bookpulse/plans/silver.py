"""Silver job: raw reviews to the cleaned, validated, deduplicated table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.operators.cleaning import FIRST_YEAR, LAST_YEAR, clean_reviews, lowercase_text, project_silver
from bookpulse.operators.dedup import latest_review
from bookpulse.operators.quality import split_quarantine, tag_violations
from bookpulse.operators.summaries import PRODUCTS_DIM_VIEW_SQL, USERS_DIM_VIEW_SQL
from bookpulse.plans.lake import Lake
from bookpulse.sources.catalog import publish_view, register_table
from bookpulse.sources.readers import read_partitioned
from bookpulse.sources.schemas import LINE_POSITION, QUARANTINE_COLUMNS, SILVER_COLUMNS
from bookpulse.sources.sinks import stored_schema, write_partitioned

SILVER_PARTITIONS = ("year", "month")
QUARANTINE_PARTITIONS = ("year", "month", "validation_error")


def derived_columns() -> dict[str, Column]:
    """The wide column of silver that follows from another one."""
    return {"text_processed": F.lower("text")}


@dataclass
class SilverFrames:
    """Lazy frames of one silver build."""

    valid: DataFrame        # valid cleaned rows before deduplication
    silver: DataFrame       # one row per reviewer and variant (raw millis kept)
    quarantine: DataFrame   # rejected rows, with their landed file and line if they have one


def silver_frames(raw: DataFrame, as_of: datetime | None = None,
                  first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> SilverFrames:
    """Clean, validate, lower-case and deduplicate raw reviews (no I/O)."""
    tagged = tag_violations(clean_reviews(raw, first_year, last_year), as_of)
    valid, invalid = split_quarantine(tagged)
    # Lower-casing is per row, so it runs after deduplication: the shuffle then
    # carries one copy of the text, and dropped duplicates are never lowered.
    silver = project_silver(lowercase_text(latest_review(valid)), for_merging=True)
    position = [F.col(c) if c in raw.columns else F.lit(None).cast(kind).alias(c) for c, kind in LINE_POSITION.items()]
    return SilverFrames(valid=valid, silver=silver, quarantine=invalid.select(*QUARANTINE_COLUMNS, *position))


def build_silver(spark: SparkSession, raw: DataFrame, lake: Lake,
                 as_of: datetime | None = None, with_quarantine: bool = True,
                 publish_views: bool = True) -> SilverFrames:
    """Write silver and (optionally) the quarantine, register them and publish
    the two dimension views. Returns frames that read the stored tables back;
    without the quarantine its frame stays lazy."""
    frames = silver_frames(raw, as_of)
    write_partitioned(frames.silver, lake.silver, SILVER_PARTITIONS, derived_columns())
    stored_silver = read_partitioned(spark, lake.silver, stored_schema(frames.silver, SILVER_PARTITIONS))
    silver_name = lake.table(lake.processed_db, "reviews")
    register_table(spark, silver_name, lake.silver, stored_silver.schema, SILVER_PARTITIONS)
    quarantine = frames.quarantine
    if with_quarantine:
        write_partitioned(frames.quarantine, lake.quarantine, QUARANTINE_PARTITIONS)
        quarantine = read_partitioned(spark, lake.quarantine,
                                      stored_schema(frames.quarantine, QUARANTINE_PARTITIONS))
        register_table(spark, lake.table(lake.processed_db, "reviews_validation_failures"),
                       lake.quarantine, quarantine.schema, QUARANTINE_PARTITIONS)
    if publish_views:
        publish_view(spark, lake.table(lake.processed_db, "products_dim"),
                     PRODUCTS_DIM_VIEW_SQL.format(source=silver_name))
        publish_view(spark, lake.table(lake.processed_db, "users_dim"),
                     USERS_DIM_VIEW_SQL.format(source=silver_name))
    return SilverFrames(valid=frames.valid, silver=stored_silver, quarantine=quarantine)


def silver_columns(df: DataFrame) -> DataFrame:
    """The published silver columns, without what only merges need."""
    return df.select(*SILVER_COLUMNS)
