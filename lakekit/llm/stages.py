"""Intermediate results kept on shared storage between the steps of a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.session import work_dir


def quoted(name: str) -> str:
    """A column name as Spark reads it, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as a struct ``row``."""
    return F.struct(*map(quoted, df.columns)).alias("row")


#: While a step is written: Spark drops its shuffle files at the end, and hands rows to Python in batches of a few MB.
STEP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach: an
    executor that is lost costs no earlier work, and a result that is used
    twice is computed once.  The shuffles of the step leave the disk once it is written.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    before = {key: spark.conf.get(key) for key in STEP_CONF}
    try:
        for key, value in STEP_CONF.items():
            spark.conf.set(key, value)
        # Settings count from when a plan is made, so the step gets a new one.
        df.select("*").write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)
