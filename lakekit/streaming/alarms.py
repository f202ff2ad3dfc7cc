"""Threshold alarm on a metric stream: tumbling event-time windows with a
watermark, averaged per key, alarming when the average is strictly above a
threshold.

Windows are aggregated in update mode and every micro-batch's updated
windows are written to their own epoch folder (idempotent on re-run).  The
current value of a window is its row from the newest epoch, so the alarm
table after any number of stops and restarts equals the batch answer, with
each (key, window) listed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators.latest import latest_per_key
from lakekit.streaming.commits import read_epochs, write_epoch


def windowed_average(df: DataFrame, key: str, ts: str, value: str, period: str, lateness: str) -> DataFrame:
    """Average and count of non-NULL values per key and tumbling window of ``ts``."""
    return (
        df.withColumn(ts, F.col(ts).cast("timestamp"))
        .withWatermark(ts, lateness)
        .groupBy(F.col(key), F.window(ts, period).alias("w"))
        .agg(F.avg(value).alias("avg_value"), F.count(value).alias("n_samples"))
        .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "avg_value", "n_samples")
    )


def start_window_stream(
    windows: DataFrame, root: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None
):
    """Start the windowed aggregation; each micro-batch's updated windows go to their own epoch.

    A stateful query keeps the shuffle width it first started with (it is
    recorded in the checkpoint); ``state_partitions`` sets that width for a new
    query instead of inheriting the session's ``spark.sql.shuffle.partitions``.
    """

    def each(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, root, epoch_id)

    writer = windows.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    spark = windows.sparkSession
    if state_partitions is None:
        return writer.start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def current_alarms(spark: SparkSession, root: str, key: str, threshold: float) -> DataFrame:
    """Windows whose current average is strictly above ``threshold``; ``key`` is a text column."""
    updates = read_epochs(spark, root, f"`{key}` string, window_start timestamp, window_end timestamp, avg_value double, n_samples long")
    latest = latest_per_key(updates, [key, "window_start"], ["epoch"])
    return latest.filter(F.col("avg_value") > F.lit(threshold)).select(key, "window_start", "window_end", "avg_value", "n_samples")
