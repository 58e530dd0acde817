"""Incremental upsert of new reviews into silver.

The new rows are first compared with silver by key and order columns alone.
Only months that may gain or lose a row are then read at full width, and only
those that do are rewritten; all their new files are written before they
replace the old ones. The merge is idempotent: merging a batch again finds nothing to change.
It also repairs a key left with two rows by an interrupted rewrite, so
replaying a batch after a failure converges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.operators.cleaning import lowercase_text, project_silver
from bookpulse.operators.dedup import keep_greatest
from bookpulse.operators.quality import validation_error
from bookpulse.plans.lake import Lake
from bookpulse.plans.silver import QUARANTINE_PARTITIONS, SILVER_PARTITIONS, derived_columns, silver_frames
from bookpulse.sources.catalog import read_table, recover_partitions
from bookpulse.sources.readers import parse_review_lines, read_partitioned
from bookpulse.sources.schemas import LINE_POSITION
from bookpulse.sources.sinks import append_partitions, delete_scratch, overwrite_partitions, stored_schema, write_snapshot

KEYS = ["user_id", "asin"]
PARTITIONS = list(SILVER_PARTITIONS)

# Order that decides the surviving review of a key across silver and a batch; the text settles ties.
NARROW_ORDER = ["review_time", "timestamp", "rating", "helpful_vote"]
MERGE_ORDER = [*NARROW_ORDER, "text"]


@dataclass
class StagedMerge:
    """What a merge will change, worked out but not yet applied."""

    current: DataFrame          # silver as it is
    changes: DataFrame          # winning and replaced rows, told apart by ``_winner``
    months: list                # (year, month) pairs that gain or lose a row
    content: DataFrame          # all rows of these months after the merge, read from silver as it is


@dataclass
class MergeResult:
    silver: DataFrame           # silver read back after the merge
    changed_partitions: list    # (year, month) pairs that were rewritten


def batch_frames(lines: DataFrame, landing: str, as_of: datetime | None):
    """Valid silver-shaped rows (not deduplicated) and rejects of a line batch."""
    frames = silver_frames(parse_review_lines(lines, landing, keep=tuple(LINE_POSITION)), as_of)
    return project_silver(lowercase_text(frames.valid), for_merging=True), frames.quarantine


def merge_changes(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The rows a batch changes, flagged by ``_winner``.

    ``new_rows`` holds one row per key. A key is changed when its batch row
    wins or when silver holds more than one row for it; for each changed key
    the result holds its winning row (``_winner`` true) and every current row
    it replaces (``_winner`` false). One join finds them all, so that current
    rows move once.
    """
    columns, derived = current.columns, derived_columns()
    rest = [c for c in columns if c not in KEYS and c not in MERGE_ORDER and c not in derived]
    packed = F.struct(*MERGE_ORDER, *rest)
    met = new_rows.select(*KEYS, packed.alias("_new")).join(current.select(*KEYS, packed.alias("_old")), KEYS, "left")
    keyed = met.groupBy(*KEYS).agg(F.max("_new").alias("_new"), F.max("_old").alias("_best"), F.collect_list("_old").alias("_old"))
    # On a full tie the current row wins, so a repeated batch changes nothing.
    newer = F.col("_best").isNull() | (F.col("_new") > F.col("_best"))
    changed = keyed.filter(newer | (F.size("_old") > 1)).withColumn("_best", F.when(newer, F.col("_new")).otherwise(F.col("_best")))

    def flagged(row: Column, winner: bool) -> Column:
        return F.struct(row.alias("_row"), F.lit(winner).alias("_winner"))

    rows = F.concat(F.array(flagged(F.col("_best"), True)), F.transform("_old", lambda row: flagged(row, False)))
    return changed.select(*KEYS, F.explode(rows).alias("_each")).select(*KEYS, "_each._row.*", "_each._winner").withColumns(derived).select(*columns, "_winner")


def partitions_of(rows: DataFrame, by: Sequence[str] = SILVER_PARTITIONS) -> list[tuple]:
    """The distinct partitions that rows belong to, in order."""
    return sorted(tuple(row) for row in rows.select(*by).distinct().collect())


def partition_filter(partitions: Sequence[tuple], by: Sequence[str] = SILVER_PARTITIONS) -> Column:
    """A predicate selecting the listed partitions, by default of (year, month).

    One membership test for all of them: the time to plan a chain of ORs grows
    much faster than its length.
    """
    if not partitions:
        return F.lit(False)
    listed = ", ".join(f"struct({', '.join(map(repr, values))})" for values in partitions)
    return F.expr(f"struct({', '.join(by)}) IN ({listed})")


def empty_partitions(spark: SparkSession, table: str, partitions: list[tuple],
                     schema_of: DataFrame, by: Sequence[str] = SILVER_PARTITIONS) -> None:
    """Replace each listed partition of a catalog table, given by its values of
    ``by``, with no rows, removing rows that moved to another partition."""
    data_cols = [c for c in schema_of.columns if c not in by]
    nothing = ", ".join(f"CAST(NULL AS {schema_of.schema[c].dataType.simpleString()}) AS `{c}`" for c in data_cols)
    for values in partitions:
        where = ", ".join(f"`{column}` = {value!r}" for column, value in zip(by, values))
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({where}) SELECT {nothing} WHERE false")


def replace_partitions(spark: SparkSession, table: str, path: str, content: DataFrame, partitions: list[tuple],
                       by: Sequence[str] = SILVER_PARTITIONS, derived: Mapping[str, Column] | None = None) -> None:
    """Give the listed partitions of a table their new content; one without rows there is cleared."""
    if not partitions:
        return
    written = set(partitions_of(content, by))
    if written:
        overwrite_partitions(content, path, by, derived)
    recover_partitions(spark, table)
    if emptied := sorted(set(partitions) - written):
        empty_partitions(spark, table, emptied, content, by)
        recover_partitions(spark, table)


def quarantine_table(lake: Lake) -> str:
    return lake.table(lake.processed_db, "reviews_validation_failures")


def quarantine_rejects(spark: SparkSession, lake: Lake, rejected: DataFrame) -> None:
    """Add the rejected lines that the quarantine doesn't hold yet."""
    stored = read_partitioned(spark, lake.quarantine, stored_schema(rejected, QUARANTINE_PARTITIONS))
    known = stored.filter(F.col("file_name").isNotNull()).select(*LINE_POSITION)
    append_partitions(rejected.join(known, list(LINE_POSITION), "left_anti"), lake.quarantine, QUARANTINE_PARTITIONS)
    recover_partitions(spark, quarantine_table(lake))


def stage_merge(spark: SparkSession, lake: Lake, new_rows: DataFrame, folder: str) -> StagedMerge:
    """Work out in the scratch folder ``folder`` what silver-shaped new rows change in the stored silver table."""
    write_snapshot(keep_greatest(new_rows, KEYS, MERGE_ORDER), f"{folder}/batch")
    batch = spark.read.parquet(f"{folder}/batch")
    current = read_table(spark, lake.table(lake.processed_db, "reviews"))
    order = F.struct(*NARROW_ORDER)
    write_snapshot(current.select(*KEYS, order.alias("_stored"), *PARTITIONS)
                   .join(batch.select(*KEYS, order.alias("_new")), KEYS), f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")
    stronger = F.col("_stored") > F.col("_new")
    contested = current.filter(partition_filter(partitions_of(met.filter(~stronger))))
    write_snapshot(merge_changes(contested, batch.join(met.filter(stronger), KEYS, "left_anti")), f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    months = partitions_of(changes)
    winners = changes.filter("_winner").select(*current.columns)
    kept = current.filter(partition_filter(months)).join(winners.select(*KEYS), KEYS, "left_anti").select(*current.columns)
    return StagedMerge(current, changes, months, kept.unionByName(winners))


def apply_merge(spark: SparkSession, lake: Lake, merge: StagedMerge) -> MergeResult:
    """Rewrite the months of silver that a staged merge changes."""
    table = lake.table(lake.processed_db, "reviews")
    replace_partitions(spark, table, lake.silver, merge.content, merge.months, derived=derived_columns())
    return MergeResult(read_table(spark, table), merge.months)


def list_changes(merge: StagedMerge) -> DataFrame:
    """What a staged merge changes, one row per reviewer and variant with old and new values.

    A stored review that only gets another title, image or parent isn't listed.
    """
    shown = ["parent_asin", "review_time", "rating", "helpful_vote"]
    columns = [*KEYS, *shown, "timestamp", "text", "text_processed"]
    new = merge.changes.filter("_winner").select(*columns)
    old = keep_greatest(merge.changes.filter("NOT _winner").select(*columns), KEYS, MERGE_ORDER).withColumn("_known", F.lit(True))
    both = new.alias("new").join(old.alias("old"), KEYS, "left")
    same = F.lit(True)
    for column in ("timestamp", "rating", "helpful_vote", "text"):
        same = same & F.col(f"new.{column}").eqNullSafe(F.col(f"old.{column}"))
    known = F.coalesce("_known", F.lit(False))
    return both.filter(~known | ~same).select(
        *KEYS, F.when(known, "update").otherwise("insert").alias("change_type"),
        *[F.col(f"{side}.{column}").alias(f"{side}_{column}") for column in shown for side in ("old", "new")],
        (~known | (F.col("new.text_processed") != F.col("old.text_processed"))).alias("text_changed"))


def merge_reviews(spark: SparkSession, lake: Lake, lines: DataFrame, as_of: datetime | None, change_feed: str | None = None) -> MergeResult:
    """Upsert a batch of landed review lines into the stored silver table.

    The silver and quarantine tables must be registered (as the silver job
    does). Rejected lines join the quarantine once, however often their batch
    is merged: a line already there is known by its file name and number.
    Lines without those are always added. ``change_feed`` names a folder in
    which the merge's changes replace those of the merge before.
    """
    folder = lake.staging("merge")
    try:
        new_rows, rejected = batch_frames(lines, f"{folder}/lines", as_of)
        merge = stage_merge(spark, lake, new_rows, folder)
        if change_feed:
            write_snapshot(list_changes(merge), change_feed)
        result = apply_merge(spark, lake, merge)
        quarantine_rejects(spark, lake, rejected)
        return result
    finally:
        delete_scratch(spark, folder)


def release_quarantined(spark: SparkSession, lake: Lake, as_of: datetime | None) -> DataFrame:
    """Judge the stored quarantine again as of a later date; returns silver.

    Reviews that now break no rule join silver, the others get the name of the
    last rule they break now. Silver takes its reviews in before they leave the
    quarantine, so a run that was broken off can be repeated.
    """
    folder, table = lake.staging("release"), quarantine_table(lake)
    stored = read_table(spark, table)
    judged = stored.withColumn("_error", validation_error(as_of))
    changed = judged.filter(~F.col("_error").eqNullSafe(F.col("validation_error")))
    place = [*PARTITIONS, "validation_error"]
    left = partitions_of(changed, place)
    try:
        if left:
            released = changed.filter("_error IS NULL").drop("_error", "validation_error")
            apply_merge(spark, lake, stage_merge(spark, lake, project_silver(lowercase_text(released), for_merging=True), folder))
            entered = partitions_of(changed.filter("_error IS NOT NULL").drop("validation_error").withColumnRenamed("_error", "validation_error"), place)
            partitions = sorted({*left, *entered})
            content = judged.filter(partition_filter(partitions, place)).filter("_error IS NOT NULL")
            write_snapshot(content.withColumn("validation_error", F.col("_error")).select(*stored.columns), f"{folder}/quarantine")
            replace_partitions(spark, table, lake.quarantine, spark.read.parquet(f"{folder}/quarantine"), partitions, place)
        return read_table(spark, lake.table(lake.processed_db, "reviews"))
    finally:
        delete_scratch(spark, folder)
