"""Array and vector expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookpulse.functions.strings import col_of


def last_element(arr: str | Column) -> Column:
    """Last element of an array; NULL for a NULL or empty array."""
    return F.try_element_at(col_of(arr), F.lit(-1))


def category_path(arr: str | Column, sep: str = " > ") -> Column:
    """Elements joined in order with ``sep``; NULL elements are skipped,
    an empty array gives '' and a NULL array gives NULL."""
    return F.array_join(col_of(arr), sep)


def argmax_index(arr: str | Column) -> Column:
    """0-based position of the largest element, the first one on ties.

    NULL elements are ignored and NaN ranks above every number. A NULL, empty
    or all-NULL array gives -1.
    """
    a = col_of(arr)
    position = F.array_position(a, F.array_max(a))
    return (F.coalesce(position, F.lit(0)) - 1).cast("int")
