"""Reports, counts and consistency checks over the curated tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.functions.measures import count_distinct_with_null


def record_count(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """One row with ``record_count``: rows matching ``predicate`` (0 when none).

    A predicate on partition columns prunes partitions; one on ordinary
    columns is pushed into the Parquet scan.
    """
    if predicate is not None:
        df = df.filter(predicate)
    return df.agg(F.count(F.lit(1)).alias("record_count"))


def count_by_partition(df: DataFrame, month: int, year: int | None = None) -> DataFrame:
    """Rows of one calendar month, across all years unless ``year`` is given."""
    predicate = F.col("month") == F.lit(month)
    if year is not None:
        predicate = predicate & (F.col("year") == F.lit(year))
    return record_count(df, predicate)


def count_by_product(df: DataFrame, asin: str) -> DataFrame:
    """Rows of one variant: a predicate on an ordinary column."""
    return record_count(df, F.col("asin") == F.lit(asin))


def count_in_years(df: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Rows whose year lies in the inclusive range."""
    return record_count(df, F.col("year").between(F.lit(start_year), F.lit(end_year)))


def preview(df: DataFrame, columns: Sequence[str], n: int = 20,
            order_by: Sequence[Column] | None = None) -> DataFrame:
    """First ``n`` rows in the given order: a readability probe.

    ``orderBy`` followed by ``limit`` plans as a top-k without a global sort.
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.select(*columns).limit(n)


def category_product_counts(items: DataFrame, more_than: int = 50) -> DataFrame:
    """Departments with more than ``more_than`` distinct parents, largest first."""
    return (
        items.groupBy("main_category")
        .agg(F.count_distinct("parent_asin").alias("product_count"))
        .filter(F.col("product_count") > more_than)
        .orderBy(F.col("product_count").desc(), F.col("main_category").asc())
    )


def category_path_counts(items: DataFrame, more_than: int = 1) -> DataFrame:
    """Category paths seen more than ``more_than`` times within a department."""
    return (
        items.groupBy("main_category", "cat_path")
        .agg(F.count(F.lit(1)).alias("path_count"))
        .filter(F.col("path_count") > more_than)
        .orderBy(
            F.col("main_category").asc(), F.col("path_count").desc(), F.col("cat_path").asc_nulls_last()
        )
    )


def reconcile_counts(silver: DataFrame, base: DataFrame, parents: DataFrame,
                     months: DataFrame) -> DataFrame:
    """Three pairs of counts that must agree: parents, months and rows."""

    def side(check: str, df: DataFrame, expr: Column, left: bool) -> DataFrame:
        n = expr.cast("long")
        none = F.lit(None).cast("long")
        return df.agg(n.alias("_n")).select(
            F.lit(check).alias("check"),
            (F.col("_n") if left else none).alias("left_count"),
            (none if left else F.col("_n")).alias("right_count"),
        )

    parts = [
        side("parents", base, count_distinct_with_null("parent_asin"), True),
        side("parents", parents, F.count(F.lit(1)), False),
        side("months", base, F.count_distinct("year", "month"), True),
        side("months", months, F.count(F.lit(1)), False),
        side("rows", silver, F.count(F.lit(1)), True),
        side("rows", base, F.count(F.lit(1)), False),
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    rows = union.groupBy("check").agg(
        F.max("left_count").alias("left_count"), F.max("right_count").alias("right_count")
    )
    return rows.withColumn("ok", F.col("left_count") == F.col("right_count"))


def top_parents_per_category(parents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-reviewed parents of each department.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle,
    so a department with a large share of parents sends only k rows per task.
    """
    w = Window.partitionBy("main_category").orderBy(
        F.col("total_reviews").desc(), F.col("parent_asin").asc_nulls_last()
    )
    return (
        parents.select("main_category", "parent_asin", "parent_title", "total_reviews", "avg_rating")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("main_category", "rank", "parent_asin", "parent_title", "total_reviews", "avg_rating")
    )


def unmatched_parent_reviews(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Silver parent keys (NULL included) with no catalogue product.

    Reviews are aggregated per parent first, so only one row per parent takes
    part in the anti join.
    """
    per_parent = silver.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_distinct("asin").alias("num_variants"),
    )
    return per_parent.join(products.select("parent_asin"), "parent_asin", "left_anti")


def products_without_reviews(products: DataFrame, silver: DataFrame) -> DataFrame:
    """Clean products that no silver review points at (exact key match)."""
    reviewed = silver.select("parent_asin").filter(F.col("parent_asin").isNotNull()).distinct()
    return products.join(reviewed, "parent_asin", "left_anti").select(
        "parent_asin", "parent_title", "main_category"
    )


def complaint_terms(docs: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Per department and term: unhappy (1 and 2 stars) and happy (4 and 5) reviews with the term.

    Shares refer to all the department's reviews of that side, NULL if it has
    none. A review counts once per term; rare terms are left out.
    """
    unhappy, happy = F.col("rating").isin(1.0, 2.0), F.col("rating").isin(4.0, 5.0)
    sides = [F.count_if(unhappy).alias("negative_reviews"), F.count_if(happy).alias("positive_reviews")]
    totals = docs.groupBy("main_category").agg(F.count_if(unhappy).alias("_unhappy"), F.count_if(happy).alias("_happy"))
    terms = docs.select("main_category", "rating", F.explode(F.array_distinct("terms")).alias("term"))
    counts = terms.groupBy("main_category", "term").agg(F.count(F.lit(1)).alias("_reviews"), *sides).filter(F.col("_reviews") >= min_reviews)
    return counts.join(totals, "main_category").select(
        "main_category", "term", "negative_reviews", "positive_reviews",
        F.try_divide("negative_reviews", "_unhappy").alias("negative_share"), F.try_divide("positive_reviews", "_happy").alias("positive_share"))


def category_tree(listings: DataFrame, silver: DataFrame) -> DataFrame:
    """Products, reviews and mean rating at or below every node of the category tree.

    A node is the beginning of a listing's category path. Reviews are added up
    per product before they meet the tree.
    """
    path = F.filter("categories", lambda x: x.isNotNull())
    listed = listings.select("parent_asin", path.alias("_path")).filter(F.size("_path") > 0).distinct()
    parts = F.transform(F.sequence(F.lit(1), F.size("_path")), lambda n: F.struct(
        n.alias("level"), F.array_join(F.slice("_path", F.lit(1), n), " > ").alias("node_path")))
    nodes = listed.select("parent_asin", F.inline(parts)).distinct()
    reviews = silver.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("_reviews"), F.sum(F.col("rating").cast("double")).alias("_stars"))
    return nodes.join(reviews, "parent_asin", "left").groupBy("level", "node_path").agg(
        F.count(F.lit(1)).alias("num_products"), F.coalesce(F.sum("_reviews"), F.lit(0)).alias("total_reviews"),
        (F.sum("_stars") / F.sum("_reviews")).alias("avg_rating"))
