import re

import pytest

from lakekit.operators.graph import read_graph_csv
from lakekit.plans import generate, graph
from tests.conftest import assert_matches_sql

CASES = [
    ("graph_vertices", graph.graph_vertices, graph.GRAPH_VERTICES_SQL),
    ("graph_edges", graph.graph_edges, graph.GRAPH_EDGES_SQL),
    ("graph_export", graph.graph_export, graph.GRAPH_EXPORT_SQL),
    ("generate_sales", generate.generate_sales, generate.GENERATE_SALES_SQL),
    ("generate_transactions", generate.generate_transactions, generate.GENERATE_TRANSACTIONS_SQL),
    ("generate_people", generate.generate_people, generate.GENERATE_PEOPLE_SQL),
    ("generated_sales_history", generate.generated_sales_history, generate.GENERATED_SALES_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_graph_and_generator_jobs_match_sql(spark, small_dir, odd_dir, name, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_generated_rows_do_not_depend_on_partitioning(spark):
    a = generate.generate_transactions_table(spark, 5000).coalesce(1).collect()
    b = generate.generate_transactions_table(spark, 5000).repartition(7).collect()
    assert sorted(a) == sorted(b)
    for r in a:
        assert 1000 <= r.tx_id < 99999 and 100 <= r.amount < 9999
        assert r.tx_date.year == 2024 and 1 <= r.tx_date.month <= 11 and 1 <= r.tx_date.day <= 27


def test_people_shape(spark, small_dir):
    people = generate.generate_people(spark, small_dir).collect()
    assert len({p.uuid for p in people}) == len(people)
    for p in people[:200]:
        assert re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", p.uuid)
        y, m, d = (int(x) for x in p.birthdate.split("/"))
        assert y % 2 == 0 and 1900 <= y <= 1998 and m % 2 == 1 and m <= 11 and d % 2 == 1 and d <= 27


def test_export_quotes_awkward_fields(spark, tmp_path):
    from lakekit.operators.graph import graph_vertices, vertex_headers, write_graph_csv

    # Made-up names with a comma, a quote, a newline and blanks.
    df = spark.createDataFrame([(1, 'a, "b"', " s ", 1.5), (2, "line\nbreak", None, None)], "k bigint, n string, s string, b double")
    v = graph_vertices(df, "customer", "k", [("n", "name"), ("s", "segment"), ("b", "balance")])
    path = str(tmp_path / "v")
    write_graph_csv(v, vertex_headers(v), path)
    back = read_graph_csv(spark, path)
    assert back.columns == ["~id", "~label", "name:String", "segment:String", "balance:Double"]
    rows = {r["~id"]: r for r in back.collect()}
    assert rows["customer_1"]["name:String"] == 'a, "b"' and rows["customer_1"]["segment:String"] == " s "
    assert rows["customer_2"]["name:String"] == "line\nbreak"


def test_edges_are_checked_by_key_and_named_last(spark):
    from lakekit.operators.graph import checked_edges

    rows = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (1, 6), (None, 5)], "a long, b long")
    known = spark.createDataFrame([(1,), (1,), (None,)], "k long"), spark.createDataFrame([(5,)], "k long")
    checked = checked_edges(rows, "has", ("box", "a"), ("toy", "b"), *known)
    got = sorted((r.id, r.from_id, r.to_id, r.n, r.has_from, r.has_to) for r in checked.collect())
    assert got == [("box_1__has__toy_5", "box_1", "toy_5", 2, True, True), ("box_1__has__toy_6", "box_1", "toy_6", 1, True, False), ("box_2__has__toy_5", "box_2", "toy_5", 1, False, True)]
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert "__has__" not in plan[plan.index("Aggregate") :]
