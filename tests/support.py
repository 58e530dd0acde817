"""Helpers shared by the tests: data folders, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

SOURCE_TABLES = (
    "reviews_raw", "products_raw", "review_lines", "product_lines", "lemma_forms",
    "stop_words", "sentiment_terms", "topic_terms", "embeddings",
)


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the source tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.{digits}g}")
    if isinstance(value, Decimal):
        return _norm(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((_norm(k, digits), _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return _norm(tuple(value), digits)
    return value


def normalize_rows(rows, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in row) for row in rows]


def assert_same_rows(actual, expected, ordered: bool = False, digits: int = 9) -> None:
    a = normalize_rows(actual, digits)
    e = normalize_rows(expected, digits)
    if ordered:
        assert a == e, _diff(a, e)
    else:
        assert Counter(a) == Counter(e), _diff(a, e)


def _diff(a, e) -> str:
    ca, ce = Counter(a), Counter(e)
    extra = list((ca - ce).elements())[:5]
    missing = list((ce - ca).elements())[:5]
    return f"{len(a)} rows vs {len(e)} expected; extra {extra}; missing {missing}"
