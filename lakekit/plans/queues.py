"""Queue depth and traffic samples (``queue_metrics``): hourly series and
approximate depth percentiles.  The streaming alarm and throttled delivery
live in :mod:`lakekit.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.numbers import exact_mean, exact_mean_sql
from lakekit.sources import read_table

DEPTH_METRIC = "ApproximateNumberOfMessagesVisible"
LATE_AFTER_MINUTES = 10


def queue_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, values, mean and max value, and late rows per (queue, metric, UTC hour)."""
    q = read_table(spark, data_dir, "queue_metrics")
    late = F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {LATE_AFTER_MINUTES} MINUTES")
    return q.groupBy("queue_name", "metric_name", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_values"),
        exact_mean("value").alias("avg_value"),
        F.max("value").alias("max_value"),
        F.count_if(late).alias("late_rows"),
    )


def queue_depth_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 of visible depth per queue (rank error about 1/accuracy of the count).

    ``percentile_approx`` keeps a bounded summary per group and merges them
    map-side, so a queue with a third of all samples costs no more memory
    than any other.
    """
    q = read_table(spark, data_dir, "queue_metrics").filter(
        (F.col("metric_name") == DEPTH_METRIC) & F.col("value").isNotNull()
    )
    agg = q.groupBy("queue_name").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy).alias("p"),
    )
    return agg.select("queue_name", "n_values", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99"))


QUEUE_HOURLY_STATS_SQL = f"""
SELECT queue_name, metric_name, date_trunc('hour', ts) AS hour, count(*) AS n_rows, count(value) AS n_values,
       {exact_mean_sql('value')} AS avg_value, max(value) AS max_value,
       count(*) FILTER (WHERE received_at > ts + INTERVAL {LATE_AFTER_MINUTES} MINUTE) AS late_rows
FROM queue_metrics GROUP BY 1, 2, 3
"""
