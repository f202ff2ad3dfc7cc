import os

import pytest
from pyspark.sql import functions as F

from lakekit.plans import passengers
from tests.conftest import assert_matches_sql

CASES = [
    ("passenger_null_audit", passengers.passenger_null_audit, passengers.PASSENGER_NULL_AUDIT_SQL),
    ("passenger_train_test_split", passengers.passenger_train_test_split, passengers.PASSENGER_TRAIN_TEST_SPLIT_SQL),
    ("passenger_one_hot", passengers.passenger_one_hot, passengers.PASSENGER_ONE_HOT_SQL),
    ("passenger_fixed_scoring", passengers.passenger_fixed_scoring, passengers.PASSENGER_FIXED_SCORING_SQL),
    ("confusion_matrix_report", passengers.confusion_matrix_report, passengers.CONFUSION_MATRIX_REPORT_SQL),
    ("passenger_multiply_rows", passengers.passenger_multiply_rows, passengers.PASSENGER_MULTIPLY_ROWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_passenger_jobs_match_sql(spark, small_dir, odd_dir, name, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_survival_model_quality(spark):
    big = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = passengers.passenger_survival_train(spark, big)
    split = passengers.passenger_train_test_split(spark, big)
    n_test = split.filter("part = 'test'").count()
    assert scored.count() == n_test >= 1000
    assert scored.join(split.filter("part = 'train'"), "passenger_id").count() == 0
    acc = scored.filter(F.col("predicted") == F.col("survived")).count() / n_test
    assert acc >= 0.75
    assert scored.filter("score < 0 or score > 1").count() == 0


def test_item_load_is_complete_and_idempotent(spark, small_dir):
    items = passengers.passenger_item_load(spark, small_dir)
    src = spark.read.parquet(f"{small_dir}/passengers.parquet")
    assert items.count() == src.count()
    row = items.filter(F.col("item_key") == "1").collect()[0].attributes
    p = src.filter("passenger_id = 1").collect()[0]
    assert row["name"] == p.name and row["sex"] == p.sex
    assert ("age" in row) == (p.age is not None)
    if p.fare is not None:
        assert "." in row["fare"] and float(row["fare"]) == p.fare
    assert "." not in row["pclass"]


def test_confusion_matrix_keeps_empty_cells(spark):
    from lakekit.operators.aggregates import confusion_matrix

    df = spark.createDataFrame([(1, 1), (1, 1), (0, 1)], "a int, p int")
    got = {r.cell: (r.n, r.share) for r in confusion_matrix(df, "a", "p").collect()}
    assert got == {"TN": (0, 0.0), "FP": (1, 1 / 3), "FN": (0, 0.0), "TP": (2, 2 / 3)}
