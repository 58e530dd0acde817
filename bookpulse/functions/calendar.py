"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookpulse.functions.strings import col_of

SECONDS_PER_DAY = 86400


def year_start_seconds(year: int) -> int:
    """Epoch seconds of 1 January of ``year``, 00:00:00 UTC."""
    return int(datetime(year, 1, 1, tzinfo=timezone.utc).timestamp())


def epoch_seconds(value: datetime) -> int:
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return int(value.timestamp())


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / SECONDS_PER_DAY).cast("int"))


def with_utc_calendar(df, ts: str = "review_time"):
    """Add ``year``, ``month``, ``day`` and ``date_str`` (yyyy-MM-dd) in UTC."""
    d = utc_date(ts)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "day": F.dayofmonth(d),
            "date_str": F.date_format(d, "yyyy-MM-dd"),
        }
    )


def date_start_seconds(date_str: str | Column) -> Column:
    """Epoch seconds of 00:00:00 UTC on a 'yyyy-MM-dd' date string."""
    return F.unix_date(F.to_date(col_of(date_str), "yyyy-MM-dd")).cast("long") * SECONDS_PER_DAY
