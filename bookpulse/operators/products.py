"""Catalogue cleaning, exploration and the review-to-product join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.functions.collections import category_path, last_element
from bookpulse.functions.strings import is_blank, trim_spaces
from bookpulse.operators.dedup import keep_least
from bookpulse.sources.schemas import BASE_COLUMNS, PRODUCT_COLUMNS

# Defaults for product attributes that are missing or unmatched.
UNKNOWN_PARENT_TITLE = "[Unknown Parent Title]"
UNKNOWN_MAIN_CATEGORY = "[Unknown Main Category]"
UNKNOWN_PARENT_CATEGORY = "[Unknown Parent Category]"

PRODUCT_DEFAULTS = {
    "parent_title": UNKNOWN_PARENT_TITLE,
    "main_category": UNKNOWN_MAIN_CATEGORY,
    "parent_category": UNKNOWN_PARENT_CATEGORY,
}


def keyed_listings(raw: DataFrame) -> DataFrame:
    """Raw listings whose parent key is present and not blank."""
    return raw.filter(~is_blank("parent_asin"))


def product_attributes(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trimmed key, title, department and leaf category of each keyed listing,
    with defaults; one row per raw listing. Columns in ``keep`` are carried."""
    return keyed_listings(raw).select(
        *keep,
        trim_spaces("parent_asin").alias("parent_asin"),
        F.coalesce(trim_spaces("title"), F.lit(UNKNOWN_PARENT_TITLE)).alias("parent_title"),
        F.coalesce(trim_spaces("main_category"), F.lit(UNKNOWN_MAIN_CATEGORY)).alias("main_category"),
        F.coalesce(trim_spaces(last_element("categories")), F.lit(UNKNOWN_PARENT_CATEGORY)).alias(
            "parent_category"
        ),
    )


def leaf_category(df: DataFrame, col: str = "categories", out: str = "leaf_category") -> DataFrame:
    """Adds the last element of the category path; NULL for a NULL or empty array."""
    return df.withColumn(out, last_element(col))


def dedup_products(products: DataFrame) -> DataFrame:
    """One row per parent key: the smallest (title, department, leaf category).

    An aggregate over a struct, so repeated listings of one key are combined
    map-side before the shuffle."""
    return keep_least(products, ["parent_asin"], ["parent_title", "main_category", "parent_category"])


def clean_products(raw: DataFrame) -> DataFrame:
    """One product per trimmed parent key, keeping the smallest
    (title, department, leaf category) among repeated listings."""
    return dedup_products(product_attributes(raw)).select(*PRODUCT_COLUMNS)


def item_metadata(raw: DataFrame) -> DataFrame:
    """Every keyed listing (repeats kept) with its department and category path."""
    return keyed_listings(raw).select(
        F.coalesce(trim_spaces("main_category"), F.lit(UNKNOWN_MAIN_CATEGORY)).alias("main_category"),
        trim_spaces("parent_asin").alias("parent_asin"),
        category_path("categories").alias("cat_path"),
    )


def duplicate_product_keys(raw: DataFrame) -> DataFrame:
    """Parent keys listed two or more times, with title and padding variety."""
    keyed = keyed_listings(raw).withColumn("_key", trim_spaces("parent_asin"))
    return (
        keyed.groupBy(F.col("_key").alias("parent_asin"))
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            F.count_distinct("title").alias("distinct_titles"),
            F.count_if(F.col("parent_asin") != F.col("_key")).alias("padded_keys"),
        )
        .filter(F.col("listing_count") >= 2)
    )


def enrich_with_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join reviews to products on ``parent_asin``; unmatched or NULL keys
    get the default attributes. Keeps every review exactly once because the
    product side holds one row per key.

    No broadcast hint: with adaptive execution Spark broadcasts the product
    side when its measured size is under the threshold and otherwise runs a
    sort-merge join whose skewed partitions are split.
    """
    return attach_products(reviews, products).select(*BASE_COLUMNS)


def attach_products(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Adds the title, department and leaf category of each row's ``parent_asin``,
    with defaults for unmatched and NULL keys."""
    joined = rows.join(products.select(*PRODUCT_COLUMNS), "parent_asin", "left")
    return joined.withColumns({name: F.coalesce(F.col(name), F.lit(value)) for name, value in PRODUCT_DEFAULTS.items()})
