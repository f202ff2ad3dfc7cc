"""Appending loads, typed items, compaction, schema profiles and emptied tables."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakekit.operators.items import typed_items
from lakekit.operators.json_profile import schema_profile
from lakekit.operators.nested import resolve_choice_ddl
from lakekit.plans.partners import load_partners
from lakekit.plans.scans import document_records
from lakekit.sinks.catalog import truncate_table
from lakekit.sinks.copies import publish_snapshot


def test_appending_keeps_rows(spark):
    customers = spark.createDataFrame([(1, " A ", 3, 1.5, "x")], "c_custkey long, c_name string, c_nationkey int, c_acctbal double, c_comment string")
    suppliers = spark.createDataFrame([(1, None, None, None)], "s_suppkey long, s_name string, s_nationkey int, s_acctbal double")
    spark.sql("DROP TABLE IF EXISTS partners_test")
    assert load_partners(customers, suppliers, "partners_test").count() == 2
    again = load_partners(customers, suppliers, "partners_test").collect()
    assert Counter(map(tuple, again)) == {("customer", 1, " A ", "3", 1.5): 2, ("supplier", 1, None, None, None): 2}


def test_items_are_read_by_name(spark):
    rows = [
        ([("n", "7"), ("d", "1998/3/7"), ("s", " x ")],),
        ([("s", "first"), ("n", "x7"), ("s", "second"), ("d", "1998/13/7"), ("N", "1")],),
        ([],),
        (None,),
    ]
    items = spark.createDataFrame(rows, "item array<struct<name:string,value:string>>")
    got = typed_items(items, "item", {"number": ("n", "bigint"), "day": ("d", "date"), "text": ("s", "string")}).collect()
    assert [(r.number, str(r.day), r.text) for r in got] == [(7, "1998-03-07", " x "), (None, "None", "first"), (None, "None", None), (None, "None", None)]


def test_schema_profile_of_odd_documents(spark):
    # Made-up lines for the test, several of them broken.
    lines = ['{"a": {"b.c": [1, [], null]}, "d": ""}', '{"a": 1e400, "d": true}', '{"a": NaN}', '{"a": 1}]', "[1]", "", None, '{"a": {}}', '{"n": ' + "9" * 5000 + "}"]
    got = {(r.path, r.json_type): (r.n_values, r.n_lines, r.is_mixed) for r in schema_profile(spark.createDataFrame([(x,) for x in lines], "line string"), "line").collect()}
    assert got == {
        ("/a", "object"): (2, 2, True), ("/a", "number"): (1, 1, True), ("/a/b.c", "array"): (1, 1, False),
        ("/a/b.c/[]", "number"): (1, 1, True), ("/a/b.c/[]", "array"): (1, 1, True), ("/a/b.c/[]", "null"): (1, 1, True),
        ("/d", "string"): (1, 1, True), ("/d", "boolean"): (1, 1, True), ("/n", "number"): (1, 1, False),
    }


@pytest.mark.parametrize("by", [[], ["part"]])
def test_external_tables_are_emptied(spark, tmp_path, by):
    name = f"emptied_{len(by)}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    rows = spark.range(10).selectExpr("id", "id % 3 AS part")
    rows.write.option("path", f"{tmp_path}/data").partitionBy(*by).saveAsTable(name)
    truncate_table(spark, name)
    assert spark.table(name).count() == 0 and spark.table(name).columns == ["id", "part"]
    rows.write.insertInto(name)
    assert spark.table(name).count() == 10


def test_published_target_holds_the_last_snapshot_only(spark, tmp_path):
    for n in (3, 5):
        assert publish_snapshot(spark.range(n).toDF("id"), str(tmp_path / "target")).first().verified
    files = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "target"))
    assert files.count() == 5


def test_choices_leave_field_names_alone():
    assert resolve_choice_ddl("OBJECT<VARIANT: VARIANT, `OBJECT<VARIANT>`: ARRAY<VARIANT>, x: DECIMAL(3,1), o: OBJECT<a: BIGINT>>") == "STRUCT<VARIANT: STRING, `OBJECT<VARIANT>`: ARRAY<STRING>, x: DOUBLE, o: STRUCT<a: BIGINT>>"


def test_each_document_is_translated_once(spark, small_dir):
    calls = spark.sparkContext.accumulator(0)

    def translator():
        def translate(texts):
            calls.add(len(texts))
            return texts

        return translate

    blocks = spark.read.parquet(f"{small_dir}/ocr_blocks.parquet")
    records = document_records(spark, blocks, "scans", "2024-04-01 00:00:00", translator)
    assert records.filter(F.col("concepts") != "[]").count() > 0
    assert records.count() == calls.value
