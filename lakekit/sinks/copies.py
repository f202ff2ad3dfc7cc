"""Dataset copies that verify themselves.

A copy is verified by comparing row count and a content fingerprint of
source and target: the sum of a 64-bit hash of every row, taken as a
decimal so it cannot overflow.  Both sides are one aggregate each; nothing is
joined or collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.session import path_exists


def fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[int, int]:
    """(row count, order-independent content hash) of ``df``."""
    cols = list(columns or df.columns)
    h = F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(h), F.lit(0)).alias("h")).collect()[0]
    return int(row["n"]), int(row["h"])


def replicate(source: DataFrame, dst: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> DataFrame:
    """Copy ``source`` to ``dst`` keeping rows and partitioning; raise unless the copy verifies.

    Returns the copy as read back.
    """
    writer = source.hint("rebalance", *partition_by) if partition_by else source
    w = writer.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(dst)
    spark = source.sparkSession
    copy = spark.read.format(fmt).schema(source.schema).load(dst).select(*source.columns)
    if fingerprint(source) != fingerprint(copy):
        raise RuntimeError(f"copy at {dst} does not match its source")
    return copy


#: Snapshot folders that this process has written, by target.
_written: dict[str, list[str]] = {}


def _publications(spark: SparkSession, target: str) -> list[str]:
    if not path_exists(spark, f"{target}/_published"):
        return []
    return sorted(r[0] for r in spark.read.text(f"{target}/_published/*").collect())


def _remove_own_snapshots(spark: SparkSession, target: str) -> None:
    """Delete the snapshots that this process itself wrote to ``target`` before."""
    for folder in _written.pop(target, []):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read_published(spark: SparkSession, target: str) -> DataFrame | None:
    """The snapshot currently published at ``target`` (None before the first publication)."""
    pubs = _publications(spark, target)
    if not pubs:
        return None
    return spark.read.parquet(pubs[-1].split("\t", 1)[1])


def publish_snapshot(source: DataFrame, target: str, remove_source=None, compression: str = "gzip") -> DataFrame:
    """Publish ``source`` as the full content of ``target`` and confirm arrival.

    Snapshots that this process published there before are deleted first.  The copy
    goes to a new gzip Parquet folder under ``target``; once its
    count and content fingerprint equal the source's, a publication marker
    makes it the table readers see (:func:`read_published`), so rows that other
    runs published are hidden from them, though their files stay.  Returns one row: source_rows, target_rows, verified.
    ``remove_source``, a callable, is invoked only when the copy verified.
    """
    import time
    import uuid

    spark: SparkSession = source.sparkSession
    src_n, src_h = fingerprint(source)
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    folder = f"{target.rstrip('/')}/snapshot-{name}"
    _remove_own_snapshots(spark, target)
    _written[target] = [folder]
    source.write.mode("errorifexists").option("compression", compression).parquet(folder)
    copy = spark.read.schema(source.schema).parquet(folder).select(*source.columns)
    dst_n, dst_h = fingerprint(copy)
    verified = (src_n, src_h) == (dst_n, dst_h)
    if verified:
        marker = spark.createDataFrame([(f"{name}\t{folder}",)], "value string")
        marker.coalesce(1).write.text(f"{target.rstrip('/')}/_published/{name}")
    visible = read_published(spark, target)
    target_rows = visible.count() if visible is not None else 0
    if verified and remove_source is not None:
        remove_source()
    return spark.createDataFrame([(src_n, target_rows, verified)], "source_rows bigint, target_rows bigint, verified boolean")
