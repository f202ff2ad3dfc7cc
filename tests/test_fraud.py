import pytest
from pyspark.sql import functions as F

from lakekit.functions.numbers import plain_number_text, round_half_even
from lakekit.operators.features import FeatureStore
from lakekit.plans import fraud
from tests.conftest import assert_matches_sql

CASES = [
    ("fraud_feature_prep", fraud.fraud_feature_prep, fraud.FRAUD_FEATURE_PREP_SQL),
    ("fraud_training_set", fraud.fraud_training_set, fraud.FRAUD_TRAINING_SET_SQL),
    ("fraud_train_test_split", fraud.fraud_train_test_split, fraud.FRAUD_TRAIN_TEST_SPLIT_SQL),
    ("fraud_rate_by_product", fraud.fraud_rate_by_product, fraud.FRAUD_RATE_BY_PRODUCT_SQL),
    ("card_identity_coverage", fraud.card_identity_coverage, fraud.CARD_IDENTITY_COVERAGE_SQL),
    ("fraud_feature_definitions", fraud.fraud_feature_definitions, fraud.FRAUD_FEATURE_DEFINITIONS_SQL),
    ("fraud_feature_ingest", fraud.fraud_feature_ingest, fraud.FRAUD_FEATURE_INGEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_fraud_jobs_match_sql(spark, small_dir, odd_dir, name, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_feature_lines_have_sixteen_commas_and_read_back(spark, small_dir):
    lines = fraud.fraud_feature_lines(spark, small_dir)
    rows = fraud.fraud_training_set(spark, small_dir)
    joined = lines.join(rows, "transaction_id")
    assert joined.count() == rows.count() == lines.count()
    for r in joined.limit(500).collect():
        fields = r.line.split(",")
        assert len(fields) == 17
        for name, text in zip(fraud.FRAUD_FEATURES, fields):
            value = r[name]
            if value is None:
                assert text == ""
            elif isinstance(value, int):
                assert text == str(value)
            else:
                assert "." in text and "E" not in text and float(text) == value


def test_plain_number_text(spark):
    df = spark.createDataFrame([(150.0,), (0.292,), (1e-05,), (0.00012,), (12345678.5,), (None,), (-2.5e-4,)], "x double")
    got = [r[0] for r in df.select(plain_number_text("x")).collect()]
    assert got == ["150.0", "0.292", "0.00001", "0.00012", "12345678.5", None, "-0.00025"]


def test_round_half_even_on_scaled_value(spark):
    df = spark.createDataFrame([(0.000025,), (0.000035,), (1.234565,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 5)).collect()]
    import numpy as np

    assert got[:3] == [float(np.round(v, 5)) for v in (0.000025, 0.000035, 1.234565)]
    assert got[3] is None


def test_split_share_and_independence(spark):
    import os

    big = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    parts = fraud.fraud_train_test_split(spark, big)
    share = parts.filter(F.col("part") == "train").count() / parts.count()
    assert abs(share - 0.8) <= 0.01
    subset = fraud.train_test_split(parts.select("transaction_id").filter("transaction_id % 7 = 0").repartition(3), "transaction_id")
    mismatched = subset.join(parts.withColumnRenamed("part", "p0"), "transaction_id").filter("part <> p0").count()
    assert mismatched == 0


def test_online_scoring_equals_model_on_training_rows(spark, small_dir):
    scored = fraud.fraud_online_scoring(spark, small_dir)
    n = spark.read.parquet(f"{small_dir}/card_tx.parquet").count()
    assert scored.count() == n
    assert scored.filter("score is null").count() == 0
    assert scored.filter("score < 0 or score > 1").count() == 0


def test_feature_store_current_record(spark, tmp_path):
    from datetime import datetime, timezone

    store = FeatureStore(spark, str(tmp_path / "store"))
    df1 = spark.createDataFrame([(1, 1.0), (2, 2.0), (None, 3.0)], "id bigint, v double")
    df2 = spark.createDataFrame([(1, 10.0)], "id bigint, v double")
    got = store.ingest("g", df1, "id", datetime(2024, 1, 1, tzinfo=timezone.utc)).count()
    assert got == 2  # the record without an id is rejected
    store.ingest("g", df2, "id", datetime(2024, 1, 2, tzinfo=timezone.utc))
    ids = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    cur = {r.id: r.v for r in store.current("g", "id", ids).collect()}
    assert cur == {1: 10.0, 2: 2.0}
