"""Parquet tables stored one file (or folder) per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``).

    Filters and projections applied later are pushed into this scan by
    Catalyst, so callers select only the columns they need.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
