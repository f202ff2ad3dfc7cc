"""Audit trail, daily status, cohorts, drift and trends: against SQL and by hand."""

import pytest
from pyspark.sql import functions as F

from lakekit.functions.json import member_texts
from lakekit.operators.drift import distribution_drift
from lakekit.operators.history import field_changes, live_by_day
from lakekit.plans import cdc, fraud, messages, sales
from tests.conftest import assert_matches_sql

CASES = [
    (cdc.record_field_changes, cdc.RECORD_FIELD_CHANGES_SQL),
    (cdc.record_status_daily, cdc.RECORD_STATUS_DAILY_SQL),
    (sales.customer_cohort_retention, sales.CUSTOMER_COHORT_RETENTION_SQL),
    (fraud.fraud_feature_drift, fraud.FRAUD_FEATURE_DRIFT_SQL),
    (messages.message_trending_terms, messages.MESSAGE_TRENDING_TERMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_jobs_match_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_members_keep_their_text(spark):
    texts = {
        '{"a": 1.50, "b": "x \\u00e9 ", "c": null, "d": true}': {"a": "1.50", "b": "x é ", "d": "true"},
        '{"o": {"z": [1, 2.0], "a b": "c  \\" d"}, "s": "{ 1 }"}': {"o": '{"z":[1,2.0],"a b":"c  \\" d"}', "s": "{ 1 }"},
        '{"1": -2E+05, "n": [1.50, {"2": "3.0"}], "t": "4.50"}': {"1": "-2E+05", "n": '[1.50,{"2":"3.0"}]', "t": "4.50"},
        '{"long": "' + 'a\\n' * 30_000 + '", "x": ' + str([1] * 30_000) + "}": {"long": "a\n" * 30_000, "x": str([1] * 30_000).replace(" ", "")},
        "[1]": {},
        '{"a": 1': {},
        "{}": {},
        None: {},
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", member_texts("t").alias("m")).collect()
    assert {r.t: r.m for r in rows} == texts


def _feed(spark):
    rows = [(1, None, 1, "I", "new", 5), (1, "2024-01-01 09:00:00", 2, "U", "new", 6), (1, "2024-01-01 10:00:00", 3, "U", "old", None), (1, "2024-01-04 10:00:00", 4, "D", None, None), (2, None, 5, "I", None, 1), (3, "2024-01-03 00:00:00", 6, "I", "old", 2)]
    feed = spark.createDataFrame(rows, "pk long, at string, id long, op string, status string, amount int")
    return feed.withColumn("at", F.col("at").cast("timestamp")).withColumn("amount", F.col("amount").cast("decimal(28,10)")).withColumn("t", F.lit("t"))


def test_fields_over_days_and_deletes(spark):
    fields = F.map_filter(F.create_map(F.lit("status"), "status", F.lit("amount"), F.col("amount").cast("int").cast("string")), lambda _, v: v.isNotNull())
    feed = _feed(spark).withColumn("fields", fields).select("pk", "at", "id", "fields")
    got = field_changes(feed, ["pk"], ["at", "id"], "fields").filter("pk = 1").collect()
    assert sorted((r.id, r.field, r.old_value, r.new_value) for r in got) == [(1, "amount", None, "5"), (1, "status", None, "new"), (2, "amount", "5", "6"), (3, "amount", "6", None), (3, "status", "new", "old"), (4, "status", "old", None)]


def test_live_records_on_every_day(spark):
    got = live_by_day(_feed(spark), "t", "pk", ["at", "id"], F.col("op") == "D", "status", "amount").collect()
    found = sorted((str(r.day)[-2:], r.status or "", r.n_records, r.total_amount) for r in got)
    assert found == [("01", "", 1, 1.0), ("01", "old", 1, None), ("03", "", 1, 1.0), ("03", "old", 2, 2.0), ("04", "", 1, 1.0), ("04", "old", 1, 2.0)]
    assert live_by_day(_feed(spark).limit(0), "t", "pk", ["at", "id"], F.col("op") == "D", "status", "amount").collect() == []


def test_drift_of_equal_apart_and_missing_values(spark):
    rows = [("same", p, float(x)) for p in (0, 1) for x in (-3, 0, 0, 7)]
    rows += [("apart", 0, 1.0), ("apart", 1, -1e300), ("apart", 1, float("nan")), ("none", 0, 1.0), ("none", 1, None)]
    got = distribution_drift(spark.createDataFrame(rows, "feature string, period long, value double"), F.lit(0)).collect()
    assert {r.feature: (r.n_baseline, r.n_period, r.drift) for r in got} == {"same": (4, 4, 0.0), "apart": (1, 1, 1.0), "none": (1, 0, None)}


def test_a_payload_is_parsed_once(spark):
    feed = spark.createDataFrame([], "pk long, at timestamp, id long, t string").withColumn("fields", member_texts("t")).drop("t")
    plan = field_changes(feed, ["pk"], ["at", "id"], "fields")._jdf.queryExecution().executedPlan().toString()
    assert spark.range(1).select(member_texts(F.lit("{}")))._jdf.queryExecution().analyzed().toString().count("from_json(") == 1
    assert "ReusedExchange" in plan or plan.count("from_json(") <= 2
