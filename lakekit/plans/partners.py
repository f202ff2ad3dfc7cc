"""Customers and suppliers in one table of business partners."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators.mapping import apply_mapping
from lakekit.sinks.catalog import append_table
from lakekit.sources import read_table

CUSTOMER_MAPPING = [("c_custkey", "bigint", "id", "bigint"), ("c_name", "string", "name", "string"), ("c_nationkey", "int", "nation", "string"), ("c_acctbal", "double", "balance", "double")]
SUPPLIER_MAPPING = [("s_suppkey", "bigint", "id", "bigint"), ("s_name", "string", "name", "string"), ("s_nationkey", "int", "nation", "string"), ("s_acctbal", "double", "balance", "double")]


def load_partners(customers: DataFrame, suppliers: DataFrame, table: str) -> DataFrame:
    """Append customers and suppliers to catalog table ``table`` (created if absent) and return the whole table.

    Both mappings list the same targets in the same order, so the rows are joined by position.
    """
    rows = [apply_mapping(df, mapping).select(F.lit(kind).alias("kind"), "*") for kind, df, mapping in (("customer", customers, CUSTOMER_MAPPING), ("supplier", suppliers, SUPPLIER_MAPPING))]
    append_table(rows[0].union(rows[1]), table)
    return customers.sparkSession.table(table)


def partner_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new business-partner table with all customers and suppliers."""
    return load_partners(read_table(spark, data_dir, "customer"), read_table(spark, data_dir, "supplier"), f"business_partners_{uuid.uuid4().hex}")


PARTNER_TABLE_LOAD_SQL = """
SELECT 'customer' AS kind, CAST(c_custkey AS BIGINT) AS id, c_name AS name, CAST(c_nationkey AS VARCHAR) AS nation, c_acctbal AS balance FROM customer
UNION ALL
SELECT 'supplier', CAST(s_suppkey AS BIGINT), s_name, CAST(s_nationkey AS VARCHAR), s_acctbal FROM supplier
"""
