"""Customers and orders exported as graph vertices and edges for a bulk loader."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lakekit.operators.graph import EDGE_HEADERS, GraphSpec, checked_edges, edge_audit
from lakekit.operators.graph import graph_edges as map_edges
from lakekit.operators.graph import graph_export as run_graph_export
from lakekit.operators.graph import graph_vertices as map_vertices
from lakekit.operators.graph import vertex_headers, write_graph_csv
from lakekit.session import work_dir
from lakekit.sources import read_table

CUSTOMER_PROPS = [("c_name", "name"), ("c_mktsegment", "segment"), ("c_acctbal", "balance")]
ORDER_PROPS = [("o_orderstatus", "status"), ("o_totalprice", "total")]


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer vertices; also written as one CSV folder with bulk-load headers."""
    v = map_vertices(read_table(spark, data_dir, "customer"), "customer", "c_custkey", CUSTOMER_PROPS)
    write_graph_csv(v, vertex_headers(v), work_dir(spark, "graph_vertices"))
    return v


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """'placed' edges from customer to order vertices; also written as one CSV folder."""
    e = map_edges(read_table(spark, data_dir, "orders"), "placed", ("customer", "o_custkey"), ("order", "o_orderkey"))
    write_graph_csv(e, EDGE_HEADERS, work_dir(spark, "graph_edges"))
    return e


def graph_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph load job: customer and order vertices, then placed edges, one CSV folder each."""
    read_table(spark, data_dir, "customer").createOrReplaceTempView("customer")
    read_table(spark, data_dir, "orders").createOrReplaceTempView("orders")
    specs = [
        GraphSpec("placed", "edge", "SELECT o_orderkey, o_custkey FROM orders", src=("customer", "o_custkey"), dst=("order", "o_orderkey")),
        GraphSpec("customer", "vertex", "SELECT c_custkey, c_name, c_mktsegment, c_acctbal FROM customer", key="c_custkey", props=CUSTOMER_PROPS),
        GraphSpec("order", "vertex", "SELECT o_orderkey, o_orderstatus, o_totalprice FROM orders", key="o_orderkey", props=ORDER_PROPS),
    ]
    return run_graph_export(spark, specs, work_dir(spark, "graph_export"))


VERTEX_KEYS = {"customer": ("customer", "c_custkey"), "supplier": ("supplier", "s_suppkey"), "part": ("part", "p_partkey"), "order": ("orders", "o_orderkey")}
EDGES = {
    "placed": ("orders", ("customer", "o_custkey"), ("order", "o_orderkey")),
    "contains": ("lineitem", ("order", "l_orderkey"), ("part", "l_partkey")),
    "supplies": ("lineitem", ("supplier", "l_suppkey"), ("part", "l_partkey")),
}


def graph_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks the order graph before its bulk load, per edge label.

    Loaders refuse a file with an edge between unknown vertices, so such edges are
    written to a folder of their own (``loadable=false``), apart from the others.
    """
    vertices = {label: read_table(spark, data_dir, table).select(key) for label, (table, key) in VERTEX_KEYS.items()}
    edges = [
        checked_edges(read_table(spark, data_dir, table), label, source, target, vertices[source[0]], vertices[target[0]])
        for label, (table, source, target) in EDGES.items()
    ]
    checked = reduce(DataFrame.unionByName, edges)
    path = work_dir(spark, "graph_load_audit")
    checked.selectExpr("*", "has_from AND has_to AS loadable").write.partitionBy("loadable").parquet(path)
    return edge_audit(spark.read.schema(checked.schema).parquet(path), list(EDGES))


GRAPH_LOAD_AUDIT_SQL = """
WITH edges AS (
  SELECT 'placed' AS label, o_custkey AS a, o_orderkey AS b, o_custkey IN (SELECT c_custkey FROM customer) AS has_a, true AS has_b FROM orders
  UNION ALL
  SELECT 'contains', l_orderkey, l_partkey, l_orderkey IN (SELECT o_orderkey FROM orders), l_partkey IN (SELECT p_partkey FROM part) FROM lineitem
  UNION ALL
  SELECT 'supplies', l_suppkey, l_partkey, l_suppkey IN (SELECT s_suppkey FROM supplier), l_partkey IN (SELECT p_partkey FROM part) FROM lineitem),
whole AS (SELECT * FROM edges WHERE a IS NOT NULL AND b IS NOT NULL)
SELECT l.label, count(a) AS n_edges, count(DISTINCT (a, b)) FILTER (WHERE a IS NOT NULL) AS n_ids, count(*) FILTER (WHERE NOT has_a) AS missing_from,
       count(*) FILTER (WHERE NOT has_b) AS missing_to, count(DISTINCT (a, b)) FILTER (WHERE has_a AND has_b) AS n_loadable
FROM (VALUES ('placed'), ('contains'), ('supplies')) l(label) LEFT JOIN whole USING (label) GROUP BY l.label
"""

GRAPH_VERTICES_SQL = """
SELECT 'customer_' || CAST(c_custkey AS VARCHAR) AS id, 'customer' AS label, c_name AS name, c_mktsegment AS segment,
       c_acctbal AS balance
FROM customer
"""

GRAPH_EDGES_SQL = """
SELECT 'customer_' || CAST(o_custkey AS VARCHAR) || '__placed__' || 'order_' || CAST(o_orderkey AS VARCHAR) AS id,
       'customer_' || CAST(o_custkey AS VARCHAR) AS from_id, 'order_' || CAST(o_orderkey AS VARCHAR) AS to_id,
       'placed' AS label
FROM orders WHERE o_custkey IS NOT NULL AND o_orderkey IS NOT NULL
"""

GRAPH_EXPORT_SQL = """
SELECT 'customer' AS spec_name, 'vertex' AS kind, 1 AS seq, (SELECT count(*) FROM customer) AS n_rows
UNION ALL SELECT 'order', 'vertex', 2, (SELECT count(*) FROM orders)
UNION ALL SELECT 'placed', 'edge', 3, (SELECT count(*) FROM orders WHERE o_custkey IS NOT NULL AND o_orderkey IS NOT NULL)
"""
