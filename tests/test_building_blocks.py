import datetime

import pytest

from lakekit.functions.json import feature_value, json_object, unwrap_date, unwrap_number
from lakekit.functions.numbers import parse_slash_date, slash_date_text
from lakekit.operators.aggregates import describe_columns, histogram, null_audit, topic_totals
from lakekit.operators.encode import fit_vocabulary, one_hot
from lakekit.operators.mapping import apply_mapping, rename_columns
from lakekit.operators.nested import flatten_structs, relationalize
from lakekit.sinks.catalog import append_table, register_table, truncate_table
from lakekit.sources.jdbc import range_bounds


def test_range_bounds_cover_all_keys():
    assert range_bounds(None, None, 4) is None
    assert range_bounds(-5, 99, 4) == {"lowerBound": "-5", "upperBound": "100", "numPartitions": "4"}
    assert range_bounds(7, 7, 4)["numPartitions"] == "1"


def test_apply_mapping_drops_unlisted_and_nulls_bad_casts(spark):
    df = spark.createDataFrame([(1, "x", "12"), (2, "y", "zz")], "a bigint, `b.c` string, n string")
    out = apply_mapping(df, [("a", "bigint", "id", "bigint"), ("b.c", "string", "name", "string"), ("n", "string", "num", "int")])
    assert out.columns == ["id", "name", "num"]
    assert [tuple(r) for r in out.orderBy("id").collect()] == [(1, "x", 12), (2, "y", None)]
    with pytest.raises(ValueError):
        rename_columns(df, {"nope": "x"})


def test_feature_value_and_json_helpers(spark):
    rec = "array<struct<FeatureName:string,ValueAsString:string>>"
    df = spark.createDataFrame([([("a", "1"), ("b", "2"), ("a", "3")],), ([],), (None,)], f"r {rec}")
    assert [r[0] for r in df.select(feature_value("r", "a")).collect()] == ["1", None, None]
    docs = spark.createDataFrame(
        [('{"p": {"numberInt": "7"}, "d": {"$date": {"$numberLong": "86400000"}}}',), ('{"p": 2.5}',), ('{"p": "x"}',), ("[1]",), ('{"p": ',)],
        "b string",
    )
    rows = docs.select(json_object("b").alias("v")).select(unwrap_number("v", "$.p").alias("p"), unwrap_date("v", "$.d").alias("d")).collect()
    assert [r.p for r in rows] == [7.0, 2.5, None, None, None]
    assert rows[0].d == datetime.datetime(1970, 1, 2, 0, 0)


def test_slash_dates(spark):
    df = spark.createDataFrame([(1998, 3, 7)], "y int, m int, d int")
    text = df.select(slash_date_text("y", "m", "d").alias("t"))
    assert text.collect()[0].t == "1998/3/7"
    assert text.select(parse_slash_date("t")).collect()[0][0] == datetime.date(1998, 3, 7)


def test_flatten_and_relationalize(spark):
    df = spark.createDataFrame(
        [(1, ("a", (2,)), [("x", 1)], [[1, 2], [3]]), (2, None, [], None)],
        "k int, o struct<s:string, t:struct<u:int>>, arr array<struct<n:string,v:int>>, nest array<array<int>>",
    )
    flat = flatten_structs(df.select("k", "o"))
    assert flat.columns == ["k", "o.s", "o.t.u"]
    tables = relationalize(df, ["k"])
    assert set(tables) == {"root", "root_arr", "root_nest"}
    assert sorted(tuple(r) for r in tables["root_nest"].collect()) == [(1, 0, 0, 1), (1, 0, 1, 2), (1, 1, 0, 3)]
    assert tables["root_arr"].columns == ["k", "idx", "n", "v"]
    clash = spark.createDataFrame([(1, 2, (3,))], "k int, `a.b` int, a struct<b:int>")
    with pytest.raises(ValueError):
        relationalize(clash, ["k"])


def test_one_hot_keeps_every_category(spark):
    df = spark.createDataFrame([("a b",), ("c",), (None,)], "x string")
    vocab = fit_vocabulary(df, ["x"])
    out = one_hot(df, vocab, {"x": "p"}, keep=False)
    assert out.columns == ["p_0", "p_a_b", "p_c"]
    assert sorted(tuple(r) for r in out.collect()) == [(0, 0, 1), (0, 1, 0), (1, 0, 0)]
    many = spark.range(1200).selectExpr("cast(id as string) x")
    assert len(fit_vocabulary(many, ["x"])["x"]) == 1200


def test_one_hot_tells_case_variants_apart(spark):
    df = spark.createDataFrame([("visa",), ("Visa",)], "x string")
    out = one_hot(df, {"x": ["visa", "Visa"]})
    assert out.columns == ["x", "x_visa", "x_Visa_2"]
    assert [tuple(r) for r in out.select("x", "x_visa", "x_Visa_2").collect()] == [("visa", 1, 0), ("Visa", 0, 1)]


def test_aggregates_on_edge_rows(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), "a"), (None, "b")], "x double, s string")
    assert {r.column_name: r.null_count for r in null_audit(df).collect()} == {"x": 2, "s": 1}
    one = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    bins = histogram(one, "x", 10).orderBy("bin").collect()
    assert len(bins) == 10 and bins[0].lower == 4.5 and bins[-1].upper == 5.5 and sum(b.n for b in bins) == 2
    assert histogram(spark.createDataFrame([(None,)], "x double"), "x").count() == 0
    d = {r.column_name: r for r in describe_columns(spark.createDataFrame([(1,), (3,)], "v int"), ["v"]).collect()}
    assert d["v"]["count"] == 2 and d["v"].mean == 2.0 and d["v"].stddev == pytest.approx(2 ** 0.5)
    flags = spark.createDataFrame([("1", "0", 2.0), ("1", "1", 3.0)], "f1 string, f2 string, m double")
    got = {r.topic: r.m for r in topic_totals(flags, ["f1", "f2", "f1"][:2], ["m"]).collect()}
    assert got == {"f1": 5.0, "f2": 3.0}


def test_catalog_register_truncate_append(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a"), (2, "b")], "id int, p string").write.partitionBy("p").parquet(path)
    ddl = register_table(spark, "t_reg", path)
    assert "CREATE TABLE" in ddl and spark.table("t_reg").count() == 2
    assert "CREATE TABLE" in register_table(spark, "t_reg", path)  # re-registering an external table
    append_table(spark.createDataFrame([(1,)], "id int"), "t_managed")
    with pytest.raises(ValueError):
        register_table(spark, "t_managed", path)
    truncate_table(spark, "t_managed")
    assert spark.table("t_managed").count() == 0
    spark.sql("DROP TABLE t_managed")


def test_customer_extract_mapping_without_database(spark, small_dir):
    from lakekit.plans import extract
    from tests.conftest import assert_matches_sql

    spark.read.parquet(f"{small_dir}/customer.parquet").createOrReplaceTempView("customer_src")
    mapped = apply_mapping(spark.sql(extract.CUSTOMER_FILTER_SQL), extract.CUSTOMER_MAPPING)
    assert [f.dataType.simpleString() for f in mapped.schema] == ["bigint", "string", "string", "double"]
    sql = "SELECT c_custkey AS id, c_name AS name, CAST(c_nationkey AS VARCHAR) AS nation, c_acctbal AS balance FROM customer WHERE c_acctbal > 0"
    assert_matches_sql(mapped, small_dir, sql)
