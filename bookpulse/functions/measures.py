"""Aggregate expressions shared by the summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Star values that the rating distribution always reports, in key order.
STAR_KEYS = (1.0, 2.0, 3.0, 4.0, 5.0)


def core_measures(rating: str = "rating", votes: str = "helpful_vote",
                  verified: str = "verified_purchase") -> list[Column]:
    """Row count, mean rating, summed votes and verified rows (NULL is not verified)."""
    return [
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg(rating).alias("avg_rating"),
        F.sum(votes).cast("long").alias("total_helpful_votes"),
        F.count_if(F.col(verified)).alias("total_verified_reviews"),
    ]


def review_span(ts: str = "review_time") -> list[Column]:
    return [F.min(ts).alias("first_review_time"), F.max(ts).alias("last_review_time")]


def rating_distribution(rating: str = "rating") -> Column:
    """Map from each star value 1.0 to 5.0 to the rows rated exactly that value.

    All five keys are always present; a fractional rating counts in no key.
    """
    parts: list[Column] = []
    for star in STAR_KEYS:
        parts.append(F.lit(star).cast("float"))
        parts.append(F.count_if(F.col(rating) == F.lit(star).cast("float")))
    return F.create_map(*parts).alias("rating_distribution")


def count_distinct_with_null(c: str) -> Column:
    """Distinct values of ``c`` with NULL counted as one value."""
    return F.count_distinct(F.col(c)) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))
