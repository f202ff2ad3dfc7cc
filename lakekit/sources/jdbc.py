"""Database tables over JDBC, read in parallel key ranges.

The key range is taken from the database itself (minimum and maximum of
the split column), so ranges cover every row and split evenly when keys are
dense; an empty table is read as one partition.  Filters written afterwards
in SQL or DataFrame form are pushed into the database query by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def range_bounds(lo, hi, partitions: int) -> dict | None:
    """Options for a range-split read over [lo, hi], or None for a single partition."""
    if lo is None or hi is None:
        return None
    n = max(1, min(int(partitions), int(hi) - int(lo) + 1))
    return {"lowerBound": str(int(lo)), "upperBound": str(int(hi) + 1), "numPartitions": str(n)}


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """A database table as a DataFrame (one partition)."""
    return spark.read.format("jdbc").options(url=url, dbtable=table, **(properties or {})).load()


def scan_jdbc_parallel(
    spark: SparkSession, url: str, table: str, column: str, partitions: int = 4, properties: dict | None = None
) -> DataFrame:
    """A database table read in ``partitions`` ranges of ``column`` between its minimum and maximum."""
    props = properties or {}
    bounds_sql = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    lo, hi = scan_jdbc(spark, url, bounds_sql, props).collect()[0]
    split = range_bounds(lo, hi, partitions)
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **props)
    if split is not None:
        reader = reader.options(partitionColumn=column, **split)
    return reader.load()
