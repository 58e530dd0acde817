"""Deduplication of reviews and listings.

Both keep one row per key with an aggregate over a struct instead of a window:
the partial aggregate runs before the shuffle, so a key that holds a large
share of the rows is reduced to one row per map task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order that picks the surviving review of a reviewer and variant: latest
# event second, then larger raw milliseconds, rating, votes and text.
REVIEW_ORDER = ("review_time", "timestamp", "rating", "helpful_vote", "text")

REVIEW_KEYS = ("user_id", "asin")


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (descending), then by the
    remaining columns so that the pick is deterministic."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias("_best")
    return df.groupBy(*keys).agg(F.max(packed).alias("_best")).select(*keys, "_best.*").select(
        *df.columns
    )


def keep_least(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` (ascending)."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    return df.groupBy(*keys).agg(F.min(packed).alias("_best")).select(*keys, "_best.*").select(
        *df.columns
    )


def latest_review(df: DataFrame, keys: Sequence[str] = REVIEW_KEYS,
                  order: Sequence[str] = REVIEW_ORDER) -> DataFrame:
    """Newest valid review per reviewer and variant."""
    return keep_greatest(df, keys, order)


def duplicate_review_groups(valid: DataFrame, keys: Sequence[str] = REVIEW_KEYS) -> DataFrame:
    """Reviewer and variant pairs with two or more valid reviews before dedup."""
    return (
        valid.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.count_distinct("review_time").alias("distinct_times"),
            F.max("review_time").alias("kept_review_time"),
        )
        .filter(F.col("review_count") >= 2)
    )
