"""Physical-plan checks: pruning and pushdown reach the scans, hot keys are
combined map-side, and jobs that need no Python run none."""

import re

import pytest

from lakekit.operators.latest import latest_per_key
from lakekit.plans import cdc, fraud, messages, sales, votes


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_prunes_columns_and_pushes_filters(spark, small_dir):
    text = plan(sales.segment_type_totals(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert "struct<l_orderkey:bigint,l_partkey:bigint,l_extendedprice:double>" in schemas
    assert all(s.count(":") <= 3 for s in schemas)
    assert "PushedFilters: [IsNotNull(l_partkey), IsNotNull(l_orderkey)]" in text


def test_latest_per_key_combines_map_side(spark):
    df = spark.range(1000).selectExpr("id % 3 AS k", "id AS t", "cast(id AS string) AS v")
    assert "partial_max" in plan(latest_per_key(df, ["k"], ["t"]))


def test_topic_totals_scan_resolutions_once(spark, small_dir):
    text = plan(votes.topic_vote_totals(
        spark.read.parquet(f"{small_dir}/resolutions.parquet"), spark.read.parquet(f"{small_dir}/state_votes.parquet"), "Valdoria"
    ))
    assert text.count("resolutions.parquet") == 1


@pytest.mark.parametrize(
    "job", [messages.message_sentiment, messages.message_entities, fraud.fraud_training_set, cdc.latest_change_per_key]
)
def test_jvm_only_jobs_run_no_python(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_audit_shuffle_carries_no_payload(spark, small_dir):
    text = plan(cdc.change_quality_audit(spark, small_dir))
    for line in text.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "payload" not in line


def test_small_upsert_broadcasts_touched_keys(spark, tmp_path):
    from pyspark.sql import functions as F

    from lakekit.operators.cdc import upsert_snapshot

    base = spark.range(10000).select((F.col("id") % 2).cast("string").alias("t"), F.col("id").alias("pk"), F.lit(1).alias("v"))
    changes = spark.createDataFrame([("0", 4, 2), ("1", 7, 2)], "t string, pk bigint, v int")
    for name, rows in (("base", base), ("changes", changes)):
        rows.write.parquet(f"{tmp_path}/{name}")
    merged = upsert_snapshot(spark.read.parquet(f"{tmp_path}/base"), spark.read.parquet(f"{tmp_path}/changes"), ["t", "pk"], ["v"])
    assert merged.agg(F.sum("v")).first()[0] == 10002
    merged.collect()
    text = plan(merged)
    assert "BroadcastHashJoin" in text and "LeftAnti" in text and "LeftSemi" in text
