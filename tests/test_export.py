"""JDBC export into an embedded Derby database that lives in this JVM only."""

from __future__ import annotations

import uuid

from bookpulse.sources.export import export_tables, prepare_export

DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def test_prepare_export_shapes_maps_and_drops_helper(spark):
    df = spark.sql(
        "SELECT 'P1' AS parent_asin, map(CAST(5.0 AS FLOAT), 7L, CAST(1.0 AS FLOAT), 2L) AS rating_distribution, "
        "array('a') AS images, 'P' AS first_letter_parent_asin"
    )
    row = prepare_export(df).collect()[0]
    assert row.asDict() == {"parent_asin": "P1", "rating_distribution": '{"1.0":2,"5.0":7}', "images": ["a"]}
    assert prepare_export(df, arrays_as_json=True).collect()[0].images == '["a"]'


def test_failed_table_does_not_stop_the_others(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS export_test LOCATION '{tmp_path / 'export_test'}'")
    spark.createDataFrame([(1, "a", [1.0]), (2, "b", [])], "id int, name string, xs array<double>") \
        .write.mode("overwrite").saveAsTable("export_test.good")
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex[:8]};create=true"
    mapping = {"missing": ("export_test.missing", "missing_pg"), "good": ("export_test.good", "good_pg")}
    rows = {r.source_table: r for r in export_tables(spark, mapping, url, {"driver": DRIVER},
                                                        arrays_as_json=True).collect()}
    assert rows["good"].status == "ok" and rows["good"].row_count == 2
    assert rows["missing"].status != "ok" and rows["missing"].row_count is None
    back = spark.read.jdbc(url, "good_pg", properties={"driver": DRIVER}).orderBy("id").collect()
    assert [(r.ID if hasattr(r, "ID") else r.id) for r in back] == [1, 2]
