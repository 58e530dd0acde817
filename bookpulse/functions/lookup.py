"""Applying dictionaries (lemmas, stop lists, weights) to token arrays.

A dictionary of up to ``MOST_ENTRIES`` entries becomes one literal of many small
maps, chosen by the token's hash. A lookup searches one map of a few entries,
so its cost doesn't depend on the size of the dictionary, and rows need neither
a join nor a shuffle. A larger dictionary is joined to the different tokens of
each different array instead, and the entries found travel back to its rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Mean entries of a small map.
ENTRIES_PER_MAP = 4
# A dictionary up to this size is sent with the plan; a larger one is joined.
MOST_ENTRIES = 200_000
# The entries found for a row by a join, while its tokens are looked up.
FOUND = "_found_entries"


def unique_entries(table: DataFrame, key: str, value: str) -> DataFrame:
    """One entry per non-NULL key; a key listed twice keeps its smallest value."""
    return table.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(value))


def literal_lookup(entries: list[Row], key: str, value: str, kind: str) -> Callable[[Column], Column]:
    """A function from a token to its value among the entries, NULL if it has none."""
    count = max(1, len(entries) // ENTRIES_PER_MAP)
    maps: list[dict] = [{} for _ in range(count)]
    for entry in entries:
        maps[entry["_hash"] % count][entry[key]] = entry[value]
    literal = F.from_json(F.lit(json.dumps(maps)), f"array<map<string,{kind}>>")
    return lambda token: F.try_element_at(F.get(literal, F.pmod(F.xxhash64(token), F.lit(count)).cast("int")), token)


def join_entries(df: DataFrame, col: str, entries: DataFrame, key: str, value: str,
                 norm: Callable[[Column], Column]) -> DataFrame:
    """Adds a map of the entries that occur in each row's tokens, NULL without any.

    Equal arrays are looked up once and need no row key, so repeated and NULL
    keys of ``df`` don't matter.
    """
    arrays = df.select(F.col(col).alias("_tokens")).distinct()
    used = arrays.select("_tokens", F.explode(F.array_distinct(F.transform("_tokens", norm))).alias("_token"))
    entries = entries.select(F.col(key).alias("_token"), F.col(value).alias("_value"))
    found = used.join(entries, "_token").groupBy("_tokens").agg(
        F.map_from_entries(F.collect_list(F.struct("_token", "_value"))).alias(FOUND))
    return df.join(found, F.col(col) == F.col("_tokens"), "left").drop("_tokens")


def with_dictionary(df: DataFrame, col: str, table: DataFrame, key: str, value: str,
                    norm: Callable[[Column], Column] = lambda t: t) -> tuple[DataFrame, Callable[[Column], Column]]:
    """``df`` and a function from a token of ``col`` to the value of ``norm(token)``
    in ``table``, NULL if it has none. The caller drops the column ``FOUND``."""
    entries = unique_entries(table, key, value)
    rows = entries.withColumn("_hash", F.xxhash64(key)).limit(MOST_ENTRIES + 1).collect()
    if len(rows) > MOST_ENTRIES:
        return join_entries(df, col, entries, key, value, norm), lambda t: F.try_element_at(F.col(FOUND), norm(t))
    found = literal_lookup(rows, key, value, table.schema[value].dataType.simpleString())
    return df, lambda t: found(norm(t))


def replace_tokens(df: DataFrame, col: str, table: DataFrame, key: str, value: str) -> DataFrame:
    """Replace each token found in ``table[key]`` by ``table[value]``; others pass.
    Order, length and repeats are kept."""
    df, found = with_dictionary(df, col, table, key, value)
    return df.withColumn(col, F.transform(col, lambda t: F.coalesce(found(t), t))).drop(FOUND)


def drop_tokens(df: DataFrame, col: str, out: str, table: DataFrame, key: str, ignore_case: bool = True) -> DataFrame:
    """Keep the tokens of ``col`` that equal no ``table[key]`` (case-insensitive
    when asked), in order with repeats, as ``out``."""
    norm = F.lower if ignore_case else (lambda t: t)
    listed = table.select(norm(F.col(key)).alias(key), F.lit(True).alias("_listed"))
    df, found = with_dictionary(df, col, listed, key, "_listed", norm)
    return df.withColumn(out, F.filter(col, lambda t: found(t).isNull())).drop(FOUND)


def sum_token_weights(df: DataFrame, col: str, out: str, table: DataFrame, key: str, weight: str) -> DataFrame:
    """Sum over the tokens (repeats counted) of their weight, 0 for unlisted tokens."""
    df, found = with_dictionary(df, col, table, key, weight)
    return df.withColumn(out, F.aggregate(
        col, F.lit(0.0).cast("double"), lambda total, t: total + F.coalesce(found(t), F.lit(0.0)))).drop(FOUND)
