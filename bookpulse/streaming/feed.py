"""Structured Streaming over the landed review feed.

Landed lines arrive as Parquet files of ``(file_name, line_no, line)`` in a
landing folder. Both streaming jobs keep a checkpoint, so a stopped query
resumes with the files it has not processed yet: the upsert is idempotent per
micro-batch, and the monthly counts live in the checkpointed state store.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookpulse.functions.calendar import with_utc_calendar
from bookpulse.operators.feeds import VALID, classify_review_lines
from bookpulse.plans.lake import Lake
from bookpulse.plans.merge import merge_reviews
from bookpulse.sources.sinks import write_snapshot

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def land_feed_batch(lines: DataFrame, landing: str) -> None:
    """Append landed lines to the streaming landing folder, one new file per task."""
    lines.select("file_name", "line_no", "line").write.mode("append").parquet(landing)


def feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of lines, oldest files first; a batch
    takes all files that wait, or at most ``max_files_per_trigger``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start_review_ingest(spark: SparkSession, lake: Lake, landing: str, checkpoint: str,
                        as_of: datetime | None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert each micro-batch into silver and add its rejects to the quarantine;
    replaying a batch changes neither.

    Runs until the files present at start are consumed (available-now)."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            merge_reviews(spark, lake, batch, as_of)
        finally:
            batch.unpersist()

    return (
        feed_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def monthly_valid_counts(lines: DataFrame, as_of: datetime | None) -> DataFrame:
    """Valid lines per (year, month) of review time; no deduplication."""
    classified = classify_review_lines(lines, as_of)
    valid = with_utc_calendar(classified.filter(F.col("outcome") == VALID))
    return valid.groupBy("year", "month").agg(F.count(F.lit(1)).alias("review_count"))


def start_monthly_counts(spark: SparkSession, landing: str, output: str, checkpoint: str,
                         as_of: datetime | None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running counts of valid landed reviews per month, rewritten in full to
    ``output`` after every micro-batch. No watermark: a late review updates its
    own month however late it arrives; the state holds one row per month."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, output)

    counts = monthly_valid_counts(feed_stream(spark, landing, max_files_per_trigger), as_of)
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
