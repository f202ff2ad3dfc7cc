import pytest

from lakekit.plans import sales
from tests.conftest import assert_matches_sql


def test_sales_history_view_matches_sql(spark, small_dir):
    df = sales.sales_history_view(spark, small_dir)
    assert df.columns == ["id", "customerid", "dateorder", "customername", "city", "productid", "productname", "category"]
    assert_matches_sql(df, small_dir, sales.SALES_HISTORY_VIEW_SQL)
    assert spark.table("sales_history").count() == df.count()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_segment_type_totals_matches_sql_in_order(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    df = sales.segment_type_totals(spark, data_dir)
    assert [f.dataType.simpleString() for f in df.schema] == ["string", "string", "bigint", "bigint"]
    assert_matches_sql(df, data_dir, sales.SEGMENT_TYPE_TOTALS_SQL, ordered=True)


def test_ranked_totals_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([("a", 12.5), ("a", -12.5), ("b", 0.5), ("b", None), ("c", None)], "k string, x double")
    rows = sales.ranked_totals(df, ["k"], "x").collect()
    assert [(r.k, r.n, r.total) for r in rows] == [("b", 2, 1), ("a", 2, 0), ("c", 1, None)]
    rows = sales.ranked_totals(df, ["k"], "x", rounding="truncate").collect()
    assert {r.k: r.total for r in rows} == {"a": 0, "b": 0, "c": None}
