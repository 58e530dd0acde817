"""Rule-based enrichment sample and its size assessment."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Default sampling rules: recent years, clearly polar ratings, busy parents.
SAMPLE_YEARS = (2022, 2023)
SAMPLE_RATINGS = (1.0, 2.0, 4.0, 5.0)
MIN_REVIEWS = 20

# Size the enrichment sample is classified against.
TARGET_ROWS = 2_000_000
TOLERANCE = 0.25
MINIMUM_ROWS = 1_000


class EmptySampleError(RuntimeError):
    """Raised when the rule-based sample holds no rows."""


def filter_years_ratings(df: DataFrame, years: Sequence[int] = SAMPLE_YEARS,
                         ratings: Sequence[float] | None = SAMPLE_RATINGS) -> DataFrame:
    """Keep listed years and, when given, listed ratings (an allow-list)."""
    out = df.filter(F.col("year").isin(list(years)))
    if ratings is not None:
        out = out.filter(F.col("rating").isin([float(r) for r in ratings]))
    return out


def eligible_parents(df: DataFrame, years: Sequence[int] = SAMPLE_YEARS,
                     ratings: Sequence[float] | None = SAMPLE_RATINGS,
                     min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Parents (NULL is one group) with at least ``min_reviews`` kept rows."""
    return (
        filter_years_ratings(df, years, ratings)
        .groupBy("parent_asin")
        .agg(F.count(F.lit(1)).alias("review_count"))
        .filter(F.col("review_count") >= min_reviews)
    )


def keep_eligible_parents(df: DataFrame, eligible: DataFrame) -> DataFrame:
    """Semi join on the parent key; a NULL parent never matches."""
    return df.join(eligible.select("parent_asin"), "parent_asin", "left_semi")


def purposeful_sample(base: DataFrame, years: Sequence[int] = SAMPLE_YEARS,
                      ratings: Sequence[float] | None = SAMPLE_RATINGS,
                      min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Base rows of listed years and ratings whose parent is eligible. No randomness."""
    kept = filter_years_ratings(base, years, ratings)
    parents = eligible_parents(base, years, ratings, min_reviews)
    return keep_eligible_parents(kept, parents).select(*base.columns)


def outside_sample(base: DataFrame, years: Sequence[int] = SAMPLE_YEARS, ratings: Sequence[float] = SAMPLE_RATINGS,
                   min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Base rows with a listed rating that ``purposeful_sample`` leaves out: other years, or a parent that isn't eligible."""
    eligible = eligible_parents(base, years, ratings, min_reviews).select("parent_asin", F.lit(True).alias("_eligible"))
    rated = base.filter(F.col("rating").isin([float(r) for r in ratings])).join(eligible, "parent_asin", "left")
    return rated.filter(~F.col("year").isin(list(years)) | F.col("_eligible").isNull()).select(*base.columns)


def check_sample(sample: DataFrame, minimum: int = MINIMUM_ROWS) -> int:
    """Count the sample; stop on an empty one and warn on a small one."""
    n = sample.count()
    if n == 0:
        raise EmptySampleError("the enrichment sample is empty")
    if n < minimum:
        log.warning("the enrichment sample has only %d rows (fewer than %d)", n, minimum)
    return n


def assess_sample_size(sample: DataFrame, target: int = TARGET_ROWS,
                       tolerance: float = TOLERANCE, minimum: int = MINIMUM_ROWS) -> DataFrame:
    """One row judging the sample's size against ``target`` within ``tolerance``."""
    n = F.col("sample_count")
    lo = target * (1 - tolerance)
    hi = target * (1 + tolerance)
    return (
        sample.agg(F.count(F.lit(1)).alias("sample_count"))
        .withColumns(
            {
                "percent_of_target": n.cast("double") * F.lit(100.0) / F.lit(float(target)),
                "verdict": F.when(n < F.lit(lo), "too small").when(n > F.lit(hi), "too large").otherwise("within"),
                "is_empty": n == 0,
                "under_minimum": n < minimum,
            }
        )
    )
