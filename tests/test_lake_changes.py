"""Laws of the jobs that change or follow stored tables. Reviews and listings built here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from support import assert_same_rows, data_dir

from bookpulse.jobs import merge
from bookpulse.jobs.common import Run
from bookpulse.operators.products import clean_products, enrich_with_products
from bookpulse.plans.catalogue import listing_history
from bookpulse.plans.first_load import load_json_files
from bookpulse.plans.lake import new_lake
from bookpulse.plans.merge import merge_reviews, quarantine_table, release_quarantined
from bookpulse.plans.silver import silver_columns, silver_frames
from bookpulse.sources.readers import parse_product_lines, parse_review_lines
from bookpulse.sources.schemas import BASE_COLUMNS, QUARANTINE_COLUMNS, REVIEW_FIELDS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_released_reviews_equal_a_later_build(spark, folder):
    run = Run(spark, data_dir(folder), "test-release")
    run.publish_silver()
    later = silver_frames(run.source("reviews_raw"), merge.RELEASE_AS_OF)
    for _ in range(2):
        silver = release_quarantined(spark, run.lake, merge.RELEASE_AS_OF)
        assert_same_rows(silver_columns(silver).collect(), silver_columns(later.silver).collect())
        assert_same_rows(spark.table(quarantine_table(run.lake)).select(*QUARANTINE_COLUMNS).collect(),
                         later.quarantine.select(*QUARANTINE_COLUMNS).collect())


def test_change_feed_lists_the_net_changes_once(spark):
    run = Run(spark, data_dir("sf0.001"), "test-changes")
    run.publish_silver()
    table = f"{run.lake.processed_db}.reviews"
    before = {(r.user_id, r.asin): r for r in spark.table(table).collect()}
    feed = run.lake.path("changes")
    merge_reviews(spark, run.lake, run.source("review_lines"), run.as_of, feed)
    after = {(r.user_id, r.asin): r for r in spark.table(table).collect()}
    changes = {(r.user_id, r.asin): r for r in spark.read.parquet(feed).collect()}
    assert len(changes) == spark.read.parquet(feed).count()
    assert len(after) - len(before) == sum(r.change_type == "insert" for r in changes.values()) > 0
    kept = lambda r: (r.timestamp, r.rating, r.helpful_vote, r.text)
    assert set(changes) == {key for key, r in after.items() if key not in before or kept(before[key]) != kept(r)}
    for key, change in changes.items():
        old, new = before.get(key), after[key]
        assert change.change_type == ("update" if old else "insert")
        assert (change.old_rating, change.new_rating, change.new_review_time) == (old and old.rating, new.rating, new.review_time)
        assert change.text_changed == (old is None or old.text_processed != new.text_processed)
    merge_reviews(spark, run.lake, run.source("review_lines"), run.as_of, feed)
    assert spark.read.parquet(feed).count() == 0


def listing(day: int, title: str | None, key: str = " P1 ", file: int = 0) -> tuple[str, int, str]:
    return f"landing/catalogue/dt=2023-09-{day:02}/catalogue-{file:02}.jsonl", day, json.dumps({"parent_asin": key, "title": title, "main_category": "Books"})


def test_history_has_a_version_for_every_change(spark):
    current = spark.createDataFrame([("P1", "A", "Books", "[Unknown Parent Category]")], "parent_asin string, parent_title string, main_category string, parent_category string")
    lines = spark.createDataFrame([
        listing(14, "A"), listing(15, "B", file=1), listing(15, "C", file=0), listing(16, "B"), listing(17, "A"), listing(15, None, "P2"),
        ("landing/catalogue/dt=2023-09-18/catalogue-00.jsonl", 1, '{"parent_asin": "P1", "tit')], "file_name string, line_no long, line string")
    rows = listing_history(current, lines, new_lake(spark, "test-history").staging("lines")).orderBy("parent_asin", "valid_from").collect()
    day = lambda n: dt.date(2023, 9, n)
    assert [(r.parent_asin, r.parent_title, r.valid_from, r.valid_to, r.is_current) for r in rows] == [
        ("P1", "A", None, day(15), False), ("P1", "B", day(15), day(17), False), ("P1", "A", day(17), None, True),
        ("P2", "[Unknown Parent Title]", day(15), None, True)]


def test_load_does_not_depend_on_how_lines_are_spread_over_files(spark, tmp_path):
    run = Run(spark, data_dir("sf0.001"), "test-load")
    reviews, products = run.source("review_lines").select("line"), run.source("product_lines").select("line")
    silver = silver_frames(parse_review_lines(reviews, run.lake.staging("lines")).select(*REVIEW_FIELDS), run.as_of).silver
    expected = enrich_with_products(silver, clean_products(parse_product_lines(products, run.lake.staging("lines")))).collect()
    for name, spread in (("one", lambda lines: lines.coalesce(1)), ("many", lambda lines: lines.union(lines.limit(50)).repartition(5))):
        spread(reviews).write.text(f"{tmp_path}/{name}/reviews/day=1")
        spread(products).write.text(f"{tmp_path}/{name}/products")
        lake = new_lake(spark, "test-load")
        loaded = load_json_files(spark, f"{tmp_path}/{name}/reviews", f"{tmp_path}/{name}/products", lake, run.as_of)
        assert_same_rows(loaded.base.select(*BASE_COLUMNS).collect(), expected)
        assert spark.table(f"{lake.curated_db}.reviews_base").count() == len(expected)
