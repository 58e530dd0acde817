"""String expressions with the exact trimming and blank rules of the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: ASCII space, tab, line feed, carriage
# return, form feed and vertical tab. No-break and other Unicode spaces are
# part of tokens.
ASCII_WHITESPACE_CLASS = "[ \\t\\n\\r\\f\\x0B]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other spaces stay."""
    return F.trim(col_of(c), F.lit(" "))


def is_blank(c: str | Column) -> Column:
    """True for NULL or for a value that is empty after trimming U+0020."""
    c = col_of(c)
    return c.isNull() | (trim_spaces(c) == F.lit(""))


def is_spaces_only(c: str | Column) -> Column:
    """True for an empty line or one made of U+0020 only (NULL counts as empty)."""
    return is_blank(c)


def ascii_word_chars(c: str | Column) -> Column:
    """Lower-case, then keep only ASCII letters, digits and underscore.

    Java's ready-made classes hold ASCII characters only and are many times
    faster than written-out ranges.
    """
    return F.regexp_replace(F.lower(col_of(c)), r"\W+", "")


def ascii_words(c: str | Column) -> Column:
    """The non-empty results of ``ascii_word_chars`` for each of the ``whitespace_tokens``.

    Other characters leave the whole text at once, which is faster than token by token.
    """
    return whitespace_tokens(F.regexp_replace(F.lower(col_of(c)), r"[^\w\s]+", ""))


def whitespace_tokens(c: str | Column) -> Column:
    """Maximal runs of characters other than ASCII white space, in order."""
    return F.array_remove(F.split(col_of(c), ASCII_WHITESPACE_CLASS + "+"), "")
