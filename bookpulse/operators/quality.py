"""Data-quality rules, the quarantine split and the rejection report."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule names, in the order the rules are checked. When several rules are
# broken, the last one in this order names the row.
INVALID_RATING = "Invalid Rating"
NEGATIVE_HELPFUL_VOTE = "Negative Helpful Vote"
INVALID_ASIN_LENGTH = "Invalid ASIN Length"
FUTURE_TIMESTAMP = "Future Timestamp"

ASIN_LENGTH = 10


def _as_timestamp(as_of: datetime | None) -> Column:
    if as_of is None:
        return F.current_timestamp()
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return F.lit(as_of)


def quality_rules(as_of: datetime | None = None) -> list[tuple[str, Column]]:
    """The four rules as (name, broken-condition) pairs, in checking order."""
    rating = F.col("rating")
    return [
        (INVALID_RATING, (rating < 1) | (rating > 5) | F.isnan(rating)),
        (NEGATIVE_HELPFUL_VOTE, F.col("helpful_vote") < 0),
        (INVALID_ASIN_LENGTH, F.length("asin") != ASIN_LENGTH),
        (FUTURE_TIMESTAMP, F.col("review_time") > _as_timestamp(as_of)),
    ]


def validation_error(as_of: datetime | None = None) -> Column:
    """Name of the last broken rule, or NULL for a valid row."""
    expr: Column | None = None
    for name, broken in reversed(quality_rules(as_of)):
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr


def tag_violations(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add ``validation_error``; ``as_of`` defaults to the current time."""
    return df.withColumn("validation_error", validation_error(as_of))


def split_quarantine(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split tagged rows into (valid rows without the tag, rejected rows)."""
    valid = tagged.filter(F.col("validation_error").isNull()).drop("validation_error")
    invalid = tagged.filter(F.col("validation_error").isNotNull())
    return valid, invalid


def validation_error_counts(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per (year, month, validation_error)."""
    return quarantine.groupBy("year", "month", "validation_error").agg(
        F.count(F.lit(1)).alias("review_count")
    )
