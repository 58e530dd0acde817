"""Landed listing updates: merged into the product table, and kept as a history of versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.operators.dedup import keep_greatest
from bookpulse.operators.feeds import arrival_date
from bookpulse.operators.products import product_attributes
from bookpulse.sources.readers import parse_product_lines
from bookpulse.sources.schemas import PRODUCT_COLUMNS


def upsert_products(current: DataFrame, product_lines: DataFrame, landing: str) -> DataFrame:
    """Merge parsed, cleaned feed listings into the cleaned products.

    Per parent key the feed row from the greatest (file_name, line_no) wins
    over the current product; keys only in the feed are added. Both sides go
    through one aggregation on the key, whose partial step runs map-side. The
    lines are landed in the new folder ``landing`` to be parsed.
    """
    feed = product_attributes(parse_product_lines(product_lines, landing, keep=("file_name", "line_no")),
                              keep=("file_name", "line_no"))
    feed_rows = feed.select(
        "parent_asin", F.lit(1).alias("_source"), "file_name", "line_no",
        *[c for c in PRODUCT_COLUMNS if c != "parent_asin"],
    )
    current_rows = current.select(
        "parent_asin", F.lit(0).alias("_source"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        *[c for c in PRODUCT_COLUMNS if c != "parent_asin"],
    )
    both = current_rows.unionByName(feed_rows)
    order = ["_source", "file_name", "line_no", "parent_title", "main_category", "parent_category"]
    best = both.groupBy("parent_asin").agg(F.max(F.struct(*order)).alias("_best"))
    return best.select("parent_asin", "_best.parent_title", "_best.main_category", "_best.parent_category")


def listing_history(current: DataFrame, product_lines: DataFrame, landing: str) -> DataFrame:
    """Every version of each product with the dates from which and until which it was valid.

    The cleaned products are the first versions, valid from NULL. Of a day's
    listings of a product only the last counts, by file name and line number.
    A listing that changes neither title nor categories starts no version; a
    change back starts another. The lines are landed in the new folder
    ``landing`` to be parsed.
    """
    attributes = [c for c in PRODUCT_COLUMNS if c != "parent_asin"]
    position = ("file_name", "line_no")
    feed = product_attributes(parse_product_lines(product_lines, landing, keep=position), keep=position)
    daily = keep_greatest(feed.withColumn("valid_from", F.to_date(arrival_date())), ["parent_asin", "valid_from"], position)
    listed = current.select(*PRODUCT_COLUMNS, F.lit(None).cast("date").alias("valid_from")).unionByName(
        daily.select(*PRODUCT_COLUMNS, "valid_from"))
    # At most one listing a day, so that even the busiest product has a short window.
    own = Window.partitionBy("parent_asin").orderBy(F.asc_nulls_first("valid_from"))
    version = F.struct(*attributes)
    starts = listed.withColumn("_before", F.lag(version).over(own)).filter(~version.eqNullSafe(F.col("_before"))).drop("_before")
    return starts.select(*PRODUCT_COLUMNS, "valid_from", F.lead("valid_from").over(own).alias("valid_to"),
                         F.lead(F.lit(True)).over(own).isNull().alias("is_current"))
