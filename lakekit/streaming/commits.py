"""Idempotent micro-batch output: one folder per epoch, replaced on re-run.

``foreachBatch`` may run the same epoch again after a failure.  Writing each
epoch's rows into its own ``epoch=<id>`` partition with a dynamic partition
overwrite makes that re-run replace, not duplicate, its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.session import path_exists


def write_epoch(df: DataFrame, root: str, epoch_id: int) -> None:
    """Write (or rewrite) the rows of one epoch under ``root``."""
    out = df.withColumn("epoch", F.lit(int(epoch_id)).cast("bigint"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(root)


def read_epochs(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """All committed epochs' rows of ``schema``, with their ``epoch``; none before the first."""
    columns = spark.createDataFrame([], schema).schema
    whole = T.StructType([*columns.fields, T.StructField("epoch", T.LongType())])
    return spark.read.schema(whole).parquet(root) if path_exists(spark, root) else spark.createDataFrame([], whole)
