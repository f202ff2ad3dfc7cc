"""Results must not depend on partitioning: the same job under different
shuffle widths gives exactly the same rows."""

import pytest

from lakekit.plans import cdc, fares, fraud, generate, images, messages, queues, scans
from tests.conftest import spark_rows

JOBS = [
    cdc.latest_change_per_key,
    cdc.change_quality_audit,
    cdc.change_key_hotspots,
    fraud.fraud_feature_lines,
    fraud.fraud_rate_by_product,
    fares.fare_daily_totals,
    queues.queue_hourly_stats,
    images.image_label_confidence,
    messages.message_entities,
    scans.concept_coding,
    generate.generate_transactions,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_on_any_shuffle_width(spark, odd_dir, job):
    results = []
    for width in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", width)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            results.append(sorted(spark_rows(job(spark, odd_dir)), key=repr))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert results[0] == results[1]
