"""Parallel extract from a database into a catalog table.

Reads a table over JDBC in key ranges (bounds from the database's own
minimum and maximum), filters it with SQL (Spark pushes the predicate into
the database query), maps columns to target names and types, and appends the
result to a catalog table.  It needs a reachable database, so it is not part
of the jobs that run on the Parquet tables alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakekit.operators.mapping import apply_mapping
from lakekit.sinks.catalog import append_table
from lakekit.sources.jdbc import scan_jdbc_parallel

# Customer extract: keep accounts with a positive balance; map to id, name, nation (text), balance.
CUSTOMER_FILTER_SQL = "SELECT * FROM customer_src WHERE c_acctbal > 0"
CUSTOMER_MAPPING = [
    ("c_custkey", "bigint", "id", "bigint"),
    ("c_name", "string", "name", "string"),
    ("c_nationkey", "int", "nation", "string"),
    ("c_acctbal", "double", "balance", "double"),
]


def extract_load(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    filter_sql: str,
    view: str,
    mapping,
    target: str,
    partitions: int = 4,
    properties: dict | None = None,
) -> DataFrame:
    """Range-split read, SQL filter over ``view``, mapping, append to ``target``; returns the mapped rows."""
    source = scan_jdbc_parallel(spark, url, table, split_column, partitions, properties)
    source.createOrReplaceTempView(view)
    mapped = apply_mapping(spark.sql(filter_sql), mapping)
    append_table(mapped, target)
    return mapped


def customer_extract_load(spark: SparkSession, url: str, target: str = "customer_extract", properties: dict | None = None) -> DataFrame:
    """The customer extract: 4 ranges of c_custkey, positive balances only."""
    return extract_load(
        spark, url, "customer", "c_custkey", CUSTOMER_FILTER_SQL, "customer_src", CUSTOMER_MAPPING, target, 4, properties
    )
