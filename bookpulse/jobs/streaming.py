"""Streaming jobs over the landed review feed, run in two sittings.

Each job lands the first arrival day, runs the stream until it has consumed
what is there and stops; then lands the rest and starts again from the same
checkpoint. The final result must not depend on where the stream stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.jobs.common import Run
from bookpulse.operators.feeds import arrival_date
from bookpulse.plans.silver import silver_columns
from bookpulse.sources.readers import read_partitioned
from bookpulse.streaming.feed import land_feed_batch, start_monthly_counts, start_review_ingest


def _split_by_first_day(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    dated = lines.withColumn("_day", arrival_date())
    first = dated.agg(F.min("_day").alias("_first"))
    tagged = dated.join(first, F.col("_day") == F.col("_first"), "left").withColumn(
        "_early", F.col("_first").isNotNull()
    )
    early = tagged.filter(F.col("_early")).drop("_day", "_first", "_early")
    late = tagged.filter(~F.col("_early")).drop("_day", "_first", "_early")
    return early, late


def streaming_review_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the landed feed into silver and the quarantine as a stream that is
    stopped and restarted; returns silver read back."""
    run = Run(spark, source_dir, "stream-ingest")
    run.publish_silver()
    landing = run.lake.path("landing", "review_feed")
    checkpoint = run.lake.path("_checkpoints", "review_ingest")
    early, late = _split_by_first_day(run.source("review_lines"))
    land_feed_batch(early, landing)
    start_review_ingest(spark, run.lake, landing, checkpoint, run.as_of).awaitTermination()
    land_feed_batch(late, landing)
    start_review_ingest(spark, run.lake, landing, checkpoint, run.as_of).awaitTermination()
    return silver_columns(read_partitioned(spark, run.lake.silver, run.stored_silver.silver.schema))


def streaming_monthly_review_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running counts of valid landed reviews per month, kept by a stream that
    is stopped and restarted; returns the final counts."""
    run = Run(spark, source_dir, "stream-counts")
    landing = run.lake.path("landing", "review_feed")
    checkpoint = run.lake.path("_checkpoints", "monthly_counts")
    output = run.lake.curated("feed_monthly_review_counts")
    early, late = _split_by_first_day(run.source("review_lines"))
    land_feed_batch(early, landing)
    start_monthly_counts(spark, landing, output, checkpoint, run.as_of).awaitTermination()
    land_feed_batch(late, landing)
    start_monthly_counts(spark, landing, output, checkpoint, run.as_of).awaitTermination()
    return spark.read.parquet(output).select("year", "month", "review_count")
