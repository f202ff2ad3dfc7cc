"""Streaming keyed upsert: change drops applied to a snapshot.

Every micro-batch merges its changes into the current snapshot (latest change per key,
tombstones kept), writes the result to a new folder of its own, and then appends one
line to a log: the epoch and the folder.  The last line names the snapshot that readers
see.  A stop at any point leaves at most a folder that no line names; the restarted
stream runs that epoch again.  Merging the same change again changes nothing, so drops
may arrive twice or spread over several micro-batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakekit.operators.cdc import live_rows, reject_null_keys, upsert_snapshot
from lakekit.session import path_exists


def last_commit(spark: SparkSession, root: str) -> Row | None:
    """Epoch and folder of the current snapshot (None before the first)."""
    log = f"{root.rstrip('/')}/log"
    if not path_exists(spark, log):
        return None
    return spark.read.schema("epoch long, folder string").json(log).orderBy(F.desc("epoch")).first()


def apply_micro_batch(root: str, batch: DataFrame, epoch_id: int, identity: Sequence[str], order_by: Sequence[str], key: Sequence[str]) -> bool:
    """Merge one micro-batch into the snapshot; returns False when there was nothing to do."""
    spark, root = batch.sparkSession, root.rstrip("/")
    current = last_commit(spark, root)
    if current and epoch_id <= current.epoch:
        return False
    changes = reject_null_keys(batch, key).dropDuplicates()
    base = spark.read.schema(batch.schema).parquet(f"{root}/{current.folder}") if current else None
    if base is not None and changes.isEmpty():
        return False
    folder = f"snapshot-{uuid.uuid4().hex}"
    upsert_snapshot(base, changes.select(*batch.columns), identity, order_by).write.parquet(f"{root}/{folder}")
    spark.createDataFrame([(int(epoch_id), folder)], "epoch long, folder string").coalesce(1).write.mode("append").json(f"{root}/log")
    return True


def start_stream_upsert(
    changes: DataFrame,
    root: str,
    checkpoint: str,
    identity: Sequence[str],
    order_by: Sequence[str],
    key: Sequence[str] = ("pk",),
    available_now: bool = True,
):
    """Start the upsert stream over a streaming DataFrame of change rows."""

    def each(batch: DataFrame, epoch_id: int) -> None:
        # The micro-batch is read several times (touched keys, merge);
        # keep it for the duration of the batch only.
        batch = batch.persist()
        try:
            apply_micro_batch(root, batch, epoch_id, identity, order_by, key)
        finally:
            batch.unpersist()

    writer = changes.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_live_rows(spark: SparkSession, root: str, schema, op_col: str = "op") -> DataFrame:
    """Live rows (tombstones hidden) of the current snapshot."""
    current = last_commit(spark, root)
    if current is None:
        return spark.createDataFrame([], schema)
    return live_rows(spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{current.folder}"), op_col)
