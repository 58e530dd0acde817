"""Reviewers and products seen together: the dense core, and ratings freed from the reviewers' leniency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Strength of the pull to zero on every leniency and quality, and the largest error of a fair rating.
PULL, TOLERANCE = 5.0, 1e-4


def dense_core(silver: DataFrame, k: int = 5) -> DataFrame:
    """The largest set of reviews in which every reviewer has ``k`` products and every product ``k`` reviewers.

    Reviewers and products that fall short leave in turns until nothing
    changes. Only pairs of keys take part in this; a reviewer's variants of one
    product are one pair. Reviews without a parent key are never in the core.
    """
    rows = silver.filter(F.col("parent_asin").isNotNull()).checkpoint()
    pairs = rows.select("user_id", "parent_asin").distinct().checkpoint()
    before, left = -1, pairs.count()
    while left != before:
        for key in ("user_id", "parent_asin"):
            enough = pairs.groupBy(key).count().filter(F.col("count") >= k)
            pairs = pairs.join(enough, key, "left_semi")
        pairs = pairs.checkpoint()
        before, left = left, pairs.count()
    return rows.join(pairs, ["user_id", "parent_asin"], "left_semi").select(*silver.columns)


def fair_ratings(silver: DataFrame, pull: float = PULL, tolerance: float = TOLERANCE) -> DataFrame:
    """Mean rating per parent, and the same with each reviewer's leniency taken out (``fair_rating``).

    Leniencies and qualities together minimise the squared error of the
    ratings plus ``pull`` times their own squares. The best leniencies follow
    from the qualities, so only the qualities are searched, by conjugate
    gradients. A step sends one number per reviewer and product pair. The
    matrix's smallest eigenvalue is at least ``pull``, so the residual bounds
    the error, and the search ends when no rating can be off by more than
    ``tolerance``. Reviews without a parent key are ignored.
    """
    rated = silver.filter(F.col("parent_asin").isNotNull()).select("user_id", "parent_asin", F.col("rating").cast("double").alias("rating"))
    pairs = rated.groupBy("user_id", "parent_asin").agg(F.count("*").alias("n"), F.sum("rating").alias("stars")).checkpoint()
    mean = pairs.agg(F.sum("stars") / F.sum("n")).first()[0]

    def by_reviewer(rows: DataFrame, value: str) -> DataFrame:
        """For each parent, what its reviewers' leniencies take up of ``value``."""
        share = rows.groupBy("user_id").agg((F.sum(value) / (F.sum("n") + pull)).alias("share"))
        return pairs.join(share, "user_id").groupBy("parent_asin").agg(F.sum(F.col("n") * F.col("share")).alias("taken"))

    mean = F.lit(mean).cast("double")
    over = F.col("stars") - mean * F.col("n")
    parents = pairs.groupBy("parent_asin").agg(F.sum("n").alias("total"), F.sum("stars").alias("stars"), F.sum(over).alias("over"))
    weight = F.col("total") + pull
    state = parents.join(by_reviewer(pairs.withColumn("over", over), "over"), "parent_asin").select(
        "parent_asin", "total", "stars", F.lit(0.0).alias("quality"), (F.col("over") - F.col("taken")).alias("rest")).checkpoint()
    state = state.withColumn("step", F.col("rest") / weight)

    def sizes(rows: DataFrame) -> tuple[float, float]:
        """The residual's length and its square as weighed by the preconditioner."""
        square = F.col("rest") * F.col("rest")
        return rows.agg(F.coalesce(F.sqrt(F.sum(square)), F.lit(0.0)), F.coalesce(F.sum(square / weight), F.lit(0.0))).first()

    length, weighed = sizes(state)
    while length > pull * tolerance:
        sent = pairs.join(state.select("parent_asin", "step"), "parent_asin").withColumn("sent", F.col("n") * F.col("step"))
        moved = state.join(by_reviewer(sent, "sent"), "parent_asin").withColumn("moved", weight * F.col("step") - F.col("taken")).drop("taken").checkpoint()
        far = weighed / moved.agg(F.sum(F.col("step") * F.col("moved"))).first()[0]
        state = moved.withColumn("quality", F.col("quality") + far * F.col("step")).withColumn("rest", F.col("rest") - far * F.col("moved")).drop("moved")
        before = weighed
        length, weighed = sizes(state)
        state = state.withColumn("step", F.col("rest") / weight + weighed / before * F.col("step"))
    return state.select("parent_asin", F.col("total").alias("total_reviews"), (F.col("stars") / F.col("total")).alias("avg_rating"),
                        (mean + F.col("quality")).alias("fair_rating"))
