"""Review cleaning: completeness, normalisation, event time and lower-casing.

Every step is a narrow transformation (filter or projection), so the chain
compiles into one whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.functions.calendar import with_utc_calendar, year_start_seconds
from bookpulse.functions.strings import is_blank, trim_spaces
from bookpulse.sources.schemas import SILVER_COLUMNS

# Defaults for missing review fields.
DEFAULT_TITLE = "[no title]"
DEFAULT_HELPFUL_VOTE = 0

# Inclusive range of review years that are kept.
FIRST_YEAR = 1990
LAST_YEAR = 2025


def is_complete() -> Column:
    """A rating and non-blank text, asin and user_id are present."""
    return (
        F.col("rating").isNotNull()
        & ~is_blank("text")
        & ~is_blank("asin")
        & ~is_blank("user_id")
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows with a rating and non-blank text, asin and user_id.

    ``parent_asin`` is not required. Dropped rows are not quarantined.
    """
    return df.filter(is_complete())


def normalize_fields(df: DataFrame) -> DataFrame:
    """Trim the key and text fields and fill defaults for missing values.

    A NULL title becomes '[no title]' while a blank one becomes ''.
    """
    return df.withColumns(
        {
            "title": F.coalesce(trim_spaces("title"), F.lit(DEFAULT_TITLE)),
            "text": trim_spaces("text"),
            "asin": trim_spaces("asin"),
            "parent_asin": trim_spaces("parent_asin"),
            "user_id": trim_spaces("user_id"),
            "helpful_vote": F.coalesce(F.col("helpful_vote"), F.lit(DEFAULT_HELPFUL_VOTE)),
            "images": F.coalesce(F.col("images"), F.array().cast("array<string>")),
        }
    )


def event_seconds() -> Column:
    """Whole seconds of the epoch-millisecond ``timestamp`` (integer division)."""
    return F.expr("`timestamp` div 1000")


def in_year_range(first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> Column:
    """The event second lies in the inclusive UTC year range (NULL is outside).

    The range is checked on the integer seconds before any timestamp is built,
    so extreme values cannot overflow.
    """
    seconds = event_seconds()
    return seconds.isNotNull() & (seconds >= F.lit(year_start_seconds(first_year))) & (
        seconds < F.lit(year_start_seconds(last_year + 1))
    )


def parse_review_time(df: DataFrame, first_year: int = FIRST_YEAR,
                      last_year: int = LAST_YEAR) -> DataFrame:
    """Turn epoch milliseconds into ``review_time`` truncated to whole seconds.

    Rows whose time is NULL or falls outside the inclusive year range (UTC)
    are dropped. Adds the UTC calendar columns ``year``, ``month``, ``day``
    and ``date_str``.
    """
    kept = df.filter(in_year_range(first_year, last_year))
    return with_utc_calendar(kept.withColumn("review_time", F.timestamp_seconds(event_seconds())))


def add_calendar(df: DataFrame, ts: str = "review_time") -> DataFrame:
    """Add UTC ``year``, ``month``, ``day`` and ``date_str`` (yyyy-MM-dd)."""
    return with_utc_calendar(df, ts)


def filter_year_range(df: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Keep rows whose ``year`` lies in the inclusive range; others are dropped."""
    return df.filter(F.col("year").between(first_year, last_year))


def clean_reviews(df: DataFrame, first_year: int = FIRST_YEAR,
                  last_year: int = LAST_YEAR) -> DataFrame:
    """Completeness filter, normalisation and event time, in that order."""
    return parse_review_time(normalize_fields(drop_incomplete(df)), first_year, last_year)


def lowercase_text(df: DataFrame) -> DataFrame:
    """Add Unicode lower-cased ``title_processed`` and ``text_processed``."""
    return df.withColumns(
        {"title_processed": F.lower("title"), "text_processed": F.lower("text")}
    )


def project_silver(df: DataFrame, for_merging: bool = False) -> DataFrame:
    """Select the silver columns; optionally keep what merges need.

    The stored silver table keeps ``timestamp`` and the original ``text`` so that
    later merges can break ties exactly as the first build did.
    """
    cols = list(SILVER_COLUMNS) + (["timestamp", "text"] if for_merging else [])
    return df.select(*cols)
