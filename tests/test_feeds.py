"""Parsing and accounting of landed JSON lines.

The lines below are made up for the tests, including the deliberately broken
ones (truncated JSON, an HTML error page, wrongly typed fields).
"""

from __future__ import annotations

import datetime as dt
from bookpulse.sources.readers import parse_product_lines, parse_review_lines

AS_OF = dt.datetime(2023, 10, 1, tzinfo=dt.timezone.utc)
GOOD = ('{"rating": 5.0, "title": "Great", "text": "Loved it", "images": [], "asin": "B000000001", '
        '"parent_asin": "P1", "user_id": "U1", "timestamp": 1694569199904, "verified_purchase": true, '
        '"helpful_vote": 2}')


def lines_df(spark, lines, file_name="landing/reviews/dt=2023-09-14/feed-00-000.jsonl"):
    return spark.createDataFrame([(file_name, i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


def test_parse_keeps_one_row_per_non_blank_line(spark, tmp_path):
    lines = [GOOD, "", "   ", "null", '{"rating": 5.0, "title": "x', "<html><body>error</body></html>", "{}", GOOD]
    rows = parse_review_lines(lines_df(spark, lines), str(tmp_path)).collect()
    assert len(rows) == 6
    assert sum(all(v is None for v in r) for r in rows) == 4
    assert sum(r.user_id == "U1" for r in rows) == 2


def test_parse_field_rules(spark, tmp_path):
    lines = [
        '{"rating": "4.0", "Rating": 3.0, "title": {"value": "Fun", "lang": "en"}, "text": "caf\\u00e9  x ",'
        ' "timestamp": "2023-09-01", "helpful_vote": 3, "extra": 1}',
    ]
    row = parse_review_lines(lines_df(spark, lines), str(tmp_path)).collect()[0]
    assert row.rating is None and row.timestamp is None
    assert row.helpful_vote == 3
    assert row.title == '{"value": "Fun", "lang": "en"}'
    assert row.text == "café  x "


def test_product_lines_tolerate_bad_types(spark, tmp_path):
    lines = ['{"parent_asin": "P1", "price": "$4.99", "details": "plain text", "title": "T"}',
             '{"parent_asin": "P2", "details": {"Language": null, "Pages": "10"}}']
    rows = {r.parent_asin: r for r in parse_product_lines(lines_df(spark, lines), str(tmp_path)).collect()}
    assert rows["P1"].price is None and rows["P1"].details is None and rows["P1"].title == "T"
    assert rows["P2"].details == {"Language": None, "Pages": "10"}


def test_only_spaces_make_a_line_blank(spark, tmp_path):
    assert parse_review_lines(lines_df(spark, ["", "  ", "\r", "\t"]), str(tmp_path)).count() == 2


def test_structured_strings_keep_their_text(spark, tmp_path):
    title, image = '{"v": "a } b",  "w": {"x": [1, 2]}}', '{"small": "s.jpg",  "large": null}'
    line = '{"title": ' + title + ', "images": [' + image + ', "plain"], "rating": "bad", "asin": "A"}'
    row = parse_review_lines(lines_df(spark, [line]), str(tmp_path)).collect()[0]
    assert (row.title, row.images, row.rating, row.asin) == (title, [image, "plain"], None, "A")


def test_every_line_keeps_its_position(spark, tmp_path):
    lines = [GOOD, "", "{}", '{"rating": 5.0, "title": "x', "null", "\t", '[{"rating": 1.0}]', ' {"asin": "A", "rating": "bad"}']
    name = 'dt=2023-09-14/odd "name"},{.jsonl'
    rows = parse_review_lines(lines_df(spark, lines, name), str(tmp_path), keep=("file_name", "line_no")).collect()
    assert sorted((r.file_name, r.line_no, r.asin) for r in rows) == [
        (name, 1, "B000000001"), *((name, n, None) for n in range(3, 8)), (name, 8, "A")]
