"""Fixed schemas of the raw feeds and column lists of the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a submitted review, all nullable, applied on read.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("rating", T.FloatType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("images", T.ArrayType(T.StringType())),
        T.StructField("asin", T.StringType()),
        T.StructField("parent_asin", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("verified_purchase", T.BooleanType()),
        T.StructField("helpful_vote", T.IntegerType()),
    ]
)

_STRING_MAP = T.MapType(T.StringType(), T.StringType())

# The fourteen fields of a catalogue listing, all nullable, applied on read.
PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("main_category", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("average_rating", T.FloatType()),
        T.StructField("rating_number", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("description", T.ArrayType(T.StringType())),
        T.StructField("price", T.FloatType()),
        T.StructField("images", T.ArrayType(_STRING_MAP)),
        T.StructField("videos", T.ArrayType(_STRING_MAP)),
        T.StructField("store", T.StringType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("details", _STRING_MAP),
        T.StructField("parent_asin", T.StringType()),
        T.StructField("bought_together", T.ArrayType(T.StringType())),
    ]
)

REVIEW_FIELDS = [f.name for f in REVIEW_SCHEMA.fields]
PRODUCT_FIELDS = [f.name for f in PRODUCT_SCHEMA.fields]

# Silver review table: one row per reviewer and variant.
SILVER_COLUMNS = [
    "rating", "title_processed", "text_processed", "images", "asin", "parent_asin",
    "user_id", "verified_purchase", "helpful_vote", "review_time", "year", "month",
    "day", "date_str",
]

# Rejected reviews: raw fields after cleaning, calendar columns and the rule broken.
QUARANTINE_COLUMNS = REVIEW_FIELDS + [
    "review_time", "day", "date_str", "year", "month", "validation_error",
]

# Where a rejected review was landed; NULL for reviews that came from no landed file.
LINE_POSITION = {"file_name": "string", "line_no": "bigint"}

# Cleaned product table: one row per parent product.
PRODUCT_COLUMNS = ["parent_asin", "parent_title", "main_category", "parent_category"]

# Curated base: every silver review with its product's attributes.
BASE_COLUMNS = [
    "parent_asin", "asin", "user_id", "review_time", "year", "month", "date_str",
    "rating", "helpful_vote", "verified_purchase", "text_processed", "parent_title",
    "main_category", "parent_category", "images",
]

# Enrichment columns appended to the base columns in the enriched sample.
ENRICHED_COLUMNS = BASE_COLUMNS + [
    "sentiment_label", "sentiment_score", "dominant_topic", "topic_keywords",
]

# Landed feed lines: one row per line of one landed file.
LINE_COLUMNS = ["file_name", "line_no", "line"]
