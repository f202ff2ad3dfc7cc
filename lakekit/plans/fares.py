"""Taxi trips (``trip_fares``): the ETL job's ranked fare totals, summary
statistics, a daily report, and the copy, publish and report-export jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.numbers import exact_mean, exact_mean_sql, exact_sum, exact_sum_sql
from lakekit.operators.aggregates import describe_columns
from lakekit.plans.sales import ranked_totals
from lakekit.session import work_dir
from lakekit.sinks.copies import publish_snapshot, replicate
from lakekit.sinks.reports import export_report
from lakekit.sources import read_table

TRIP_COLUMNS = [
    "trip_id", "vendor_id", "pickup_at", "dropoff_at", "passenger_count", "trip_distance", "fare_amount",
    "payment_type", "pickup_zone",
]


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_fares")


def fare_ranked_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-number fare total and trips per vendor, largest total first."""
    ranked = ranked_totals(trips(spark, data_dir), ["vendor_id"], "fare_amount")
    return ranked.select("vendor_id", "total", F.col("n").alias("trips"))


def fare_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample stddev, min, max of distance, fare and passenger count."""
    return describe_columns(trips(spark, data_dir), ["trip_distance", "fare_amount", "passenger_count"])


def fare_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, fare total, refunds, mean distance and impossible times per pickup date."""
    t = trips(spark, data_dir)
    return t.groupBy(F.to_date("pickup_at").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("fare_amount").alias("total_fare"),
        F.count_if(F.col("fare_amount") < 0).alias("refunds"),
        exact_mean("trip_distance").alias("avg_distance"),
        F.count_if(F.col("dropoff_at") < F.col("pickup_at")).alias("bad_times"),
    )


def replicate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy trips to a new location partitioned by pickup date, verify it, and return the copy."""
    source = trips(spark, data_dir).withColumn("pickup_date", F.to_date("pickup_at"))
    dst = work_dir(spark, "trip_copy")
    return replicate(source, dst, partition_by=["pickup_date"])


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trips as a full gzip Parquet snapshot over a target that held older rows."""
    target = work_dir(spark, "trip_snapshot")
    older = trips(spark, data_dir).withColumn("trip_id", -F.col("trip_id") - 1)
    publish_snapshot(older, target)
    return publish_snapshot(trips(spark, data_dir), target)


REPORT_HEADERS = ["Payment", "Trips", "Total fare"]
REPORT_SQL = """
SELECT payment_type AS payment, count(*) AS trips,
       CAST(round(sum(CAST(fare_amount AS DECIMAL(20, 6))), 2) AS DOUBLE) AS total_fare
FROM trip_fares GROUP BY payment_type
"""
NOTIFICATION_TEMPLATE = "Report {report_id} is ready: {location}"


def report_export(spark: SparkSession, data_dir: str, report_id: str = "trip-payments") -> DataFrame:
    """Run the payment report, write it as one CSV named by the report id, and return it."""
    trips(spark, data_dir).createOrReplaceTempView("trip_fares")
    result = spark.sql(REPORT_SQL)
    root = work_dir(spark, "reports")
    _, note = export_report(result, REPORT_HEADERS, report_id, root, NOTIFICATION_TEMPLATE)
    spark.createDataFrame([(note,)], "value string").coalesce(1).write.text(f"{root}/{report_id}.notification")
    return result


FARE_RANKED_TOTALS_SQL = """
SELECT vendor_id, CAST(sum(CAST(round(fare_amount) AS BIGINT)) AS BIGINT) AS total, count(*) AS trips
FROM trip_fares GROUP BY vendor_id ORDER BY total DESC NULLS LAST, vendor_id ASC NULLS FIRST
"""

FARE_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, {exact_mean_sql(c)} AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM trip_fares"
    for c in ["trip_distance", "fare_amount", "passenger_count"]
)

FARE_DAILY_TOTALS_SQL = f"""
SELECT CAST(pickup_at AS DATE) AS day, count(*) AS trips, {exact_sum_sql('fare_amount')} AS total_fare,
       count(*) FILTER (WHERE fare_amount < 0) AS refunds, {exact_mean_sql('trip_distance')} AS avg_distance,
       count(*) FILTER (WHERE dropoff_at < pickup_at) AS bad_times
FROM trip_fares GROUP BY 1
"""

REPLICATE_DATASET_SQL = """
SELECT *, CAST(pickup_at AS DATE) AS pickup_date FROM trip_fares
"""

SNAPSHOT_PUBLISH_SQL = """
SELECT count(*) AS source_rows, count(*) AS target_rows, true AS verified FROM trip_fares
"""

REPORT_EXPORT_SQL = """
SELECT payment_type AS payment, count(*) AS trips,
       CAST(round(sum(CAST(fare_amount AS DECIMAL(20, 6))), 2) AS DOUBLE) AS total_fare
FROM trip_fares GROUP BY payment_type
"""
