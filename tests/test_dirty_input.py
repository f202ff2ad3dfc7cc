"""Input that is nearly right: trailing text after JSON, odd numbers and file names, split drops, absent tables."""

from datetime import datetime

from pyspark.sql import functions as F

from lakekit.functions.json import json_object, unwrap_number
from lakekit.functions.numbers import exact_mean, exact_sum
from lakekit.operators.features import FeatureStore
from lakekit.plans import fraud, passengers
from lakekit.plans.cdc import cdc_initial_load, cdc_load_tables, cdc_upsert_partitioned
from lakekit.sources.files import scan_files
from lakekit.streaming.upsert import apply_micro_batch, current_live_rows


def test_only_a_single_json_object_is_valid(spark):
    lines = ['{"id": 1}', ' {"id": 1} ', '{"id": 1} xyz', '{"id": 1}{"id": 2}', '{"id": 1}, {"id": 2}', '{"id": 1}, null', "[1]", "", None, '{"id": 1}]', '{"id": 1}] junk', '{"id": 1}}', '{"id": 1}, "x": 2']
    frame = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    assert [r.i for r in frame.filter(json_object("line").isNotNull()).orderBy("i").collect()] == [0, 1]


def test_numbers_are_plain_numbers(spark):
    values = ["1.5", '"12"', '" 7.25 "', '"12d"', '"7f"', "true", "null", '{"$numberDouble": "3.5"}', '{"numberInt": "4x"}']
    frame = spark.createDataFrame([(i, f'{{"p": {v}}}') for i, v in enumerate(values)], "i int, line string")
    got = frame.select("i", unwrap_number(json_object("line"), "$.p").alias("n")).orderBy("i").collect()
    assert [r.n for r in got] == [1.5, 12.0, 7.25, None, None, None, None, 3.5, None]


def test_file_names_with_blanks_and_percent_signs(spark, tmp_path):
    for name in ("a b.jpg", "50%.jpg", "c%20d.jpg"):
        (tmp_path / name).write_bytes(b"x")
    assert sorted(r.path for r in scan_files(spark, str(tmp_path), "*.jpg").collect()) == ["50%.jpg", "a b.jpg", "c%20d.jpg"]


def test_drop_spread_over_two_micro_batches_keeps_every_row(spark, tmp_path):
    schema = "batch_id long, pk long, op string, updated_at int, change_id long"
    for epoch, pk in enumerate((1, 2, 2)):
        batch = spark.createDataFrame([(5, pk, "I", 1, pk)], schema)
        assert apply_micro_batch(str(tmp_path), batch, epoch, ["pk"], ["updated_at", "batch_id", "change_id"], ["pk"])
    assert sorted(r.pk for r in current_live_rows(spark, str(tmp_path), batch.schema).collect()) == [1, 2]


def test_absent_table_gives_zero_counts(spark, tmp_path):
    columns = "change_id long, batch_id long, op string, table_name string, pk long, updated_at timestamp, region string, payload string"
    rows = [(i, i % 2, "I", t, i, datetime(2024, 1, 1), "eu", "{}") for i, t in enumerate(("accounts", "accounts", "policies", "policies"))]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/change_log.parquet")
    got = cdc_load_tables(spark, str(tmp_path)).filter(F.col("table_name") == "claims").collect()
    assert len(got) == 2 and all(r.rows_in == 0 and r.rows_after == 0 for r in got)


def test_empty_and_missing_regions_stay_apart(spark, tmp_path):
    when = datetime(2024, 1, 1)
    rows = [(i, batch, "U", "accounts", pk, when, region, "x") for i, batch, pk, region in [(1, 0, 1, ""), (2, 0, 2, None), (3, 1, 3, "")]]
    schema = "change_id long, batch_id long, op string, table_name string, pk long, updated_at timestamp, region string, payload string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "change_log.parquet"))
    regions = lambda df: sorted((r.pk, r.region) for r in df.collect())
    assert regions(cdc_initial_load(spark, str(tmp_path))) == [(1, ""), (2, None)]
    assert regions(cdc_upsert_partitioned(spark, str(tmp_path))) == [(1, ""), (2, None), (3, "")]
    counts = {(r.table_name, r.load_type): r.rows_after for r in cdc_load_tables(spark, str(tmp_path)).collect()}
    assert counts["accounts", "UPSERT"] == 3


def test_passenger_categories_that_differ_in_case(spark, small_dir, tmp_path):
    df = passengers.passengers(spark, small_dir)
    variant = F.when(F.col("passenger_id") % 5 == 0, F.initcap("sex")).otherwise(F.col("sex"))
    df.withColumn("sex", variant).write.parquet(str(tmp_path / "passengers.parquet"))
    got = passengers.passenger_one_hot(spark, str(tmp_path)).filter("passenger_id % 5 = 0")
    assert got.agg(F.sum(F.col("sex_female") + F.col("sex_male"))).first()[0] == 0
    assert passengers.passenger_survival_train(spark, str(tmp_path)).count() > 0


def test_card_brands_that_differ_in_case(spark, small_dir, tmp_path):
    df = spark.read.parquet(f"{small_dir}/card_tx.parquet")
    variant = F.when(F.col("transaction_id") % 5 == 0, F.initcap("card4")).otherwise(F.col("card4"))
    df.withColumn("card4", variant).write.parquet(str(tmp_path / "card_tx.parquet"))
    spark.read.parquet(f"{small_dir}/card_identity.parquet").write.parquet(str(tmp_path / "card_identity.parquet"))
    got = fraud.fraud_feature_prep(spark, str(tmp_path))
    assert got.filter("transaction_id % 5 = 0").agg(F.sum("card_bank_visa")).first()[0] == 0
    assert got.agg(F.sum("card_bank_visa")).first()[0] == df.filter("transaction_id % 5 != 0 AND card4 = 'visa'").count()
    assert fraud.fraud_feature_ingest(spark, str(tmp_path)).filter("feature_group = 'transactions'").count() == df.count()


def test_sums_keep_small_digits_and_odd_values(spark):
    sums = lambda *values: spark.createDataFrame([(v,) for v in values], "x double").agg(exact_sum("x"), exact_mean("x")).first()
    assert sums(2e-7, 4e-7, None)[1] == 3e-7
    assert sums(1e-25, 1e-25)[0] == 2e-25
    assert sums(1e30, 1.0)[0] == 1e30
    assert str(sums(float("nan"), 1.0)[0]) == "nan"
    assert sums(None)[0] is None


def test_feature_ingest_returns_its_own_records(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path / "store"))
    row = spark.createDataFrame([(1, 2.0)], "id long, x double")
    assert [store.ingest("g", row, "id", datetime(2024, 1, day)).count() for day in (1, 2)] == [1, 1]
