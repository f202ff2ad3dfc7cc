import pytest
from pyspark.sql import functions as F

from lakekit.operators.cdc import live_rows, merge_changes
from lakekit.operators.latest import latest_per_key
from lakekit.plans import cdc
from tests.conftest import assert_matches_sql, assert_rows_equal, spark_rows

CASES = [
    ("latest_change_per_key", cdc.latest_change_per_key, cdc.LATEST_CHANGE_PER_KEY_SQL),
    ("change_dedup_replays", cdc.change_dedup_replays, cdc.CHANGE_DEDUP_REPLAYS_SQL),
    ("change_op_counts", cdc.change_op_counts, cdc.CHANGE_OP_COUNTS_SQL),
    ("change_partition_moves", cdc.change_partition_moves, cdc.CHANGE_PARTITION_MOVES_SQL),
    ("change_quality_audit", cdc.change_quality_audit, cdc.CHANGE_QUALITY_AUDIT_SQL),
    ("change_key_hotspots", cdc.change_key_hotspots, cdc.CHANGE_KEY_HOTSPOTS_SQL),
    ("cdc_initial_load", cdc.cdc_initial_load, cdc.CDC_INITIAL_LOAD_SQL),
    ("cdc_upsert", cdc.cdc_upsert, cdc.CDC_UPSERT_SQL),
    ("cdc_upsert_partitioned", cdc.cdc_upsert_partitioned, cdc.CDC_UPSERT_PARTITIONED_SQL),
    ("cdc_load_tables", cdc.cdc_load_tables, cdc.CDC_LOAD_TABLES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_change_jobs_match_sql(spark, small_dir, odd_dir, name, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_initial_load_registers_staging_tables(spark, small_dir):
    df = cdc.cdc_initial_load(spark, small_dir)
    total = sum(spark.table(f"{t}_stg").count() for t in cdc.SOURCE_TABLES)
    assert total == df.count()
    assert "region" in [c.name for c in spark.catalog.listColumns("accounts_stg") if c.isPartition]


def _changes(spark):
    rows = [
        # (table_name, pk, op, updated_at, region, payload, change_id, batch_id)
        ("t", 1, "I", "2024-01-01 00:00:00", "a", "v1", 1, 0),
        ("t", 1, "U", "2024-01-03 00:00:00", "b", "v2", 2, 1),
        ("t", 1, "U", "2024-01-02 00:00:00", "a", "late", 3, 2),  # older change arriving later
        ("t", 2, "I", None, "a", "n1", 4, 0),
        ("t", 2, "U", None, "a", "n2", 5, 1),  # tie on NULL time: greater batch wins
        ("t", 3, "I", "2024-01-01 00:00:00", "a", "x", 6, 0),
        ("t", 3, "D", "2024-01-05 00:00:00", "a", None, 7, 1),
        ("t", 3, "U", "2024-01-04 00:00:00", "a", "revive?", 8, 2),  # late update after a delete
    ]
    schema = "table_name string, pk bigint, op string, updated_at string, region string, payload string, change_id bigint, batch_id bigint"
    return spark.createDataFrame(rows, schema).withColumn("updated_at", F.col("updated_at").cast("timestamp"))


def test_merge_is_grouping_and_replay_independent(spark):
    ch = _changes(spark)
    ident = ["table_name", "pk"]
    at_once = merge_changes(None, ch, ident, cdc.CHANGE_ORDER)
    snap = None
    for b in [0, 1, 2, 1, 2]:  # drops 1 and 2 delivered twice
        snap = merge_changes(snap, ch.filter(F.col("batch_id") == b), ident, cdc.CHANGE_ORDER)
    assert_rows_equal(spark_rows(snap), spark_rows(at_once))
    live = {r.pk: r.payload for r in live_rows(at_once).collect()}
    assert live == {1: "v2", 2: "n2"}  # key 3 stays deleted


def test_latest_per_key_orders_nulls_lowest(spark):
    df = spark.createDataFrame([(1, None, 9), (1, 5, 1), (2, None, 1), (2, None, 2)], "k int, t int, v int")
    got = {r.k: (r.t, r.v) for r in latest_per_key(df, ["k"], ["t"]).collect()}
    assert got == {1: (5, 1), 2: (None, 2)}


def test_load_request_rejects_unknown_load_type(spark, tiny_dir):
    with pytest.raises(ValueError):
        cdc.cdc_load_tables_request(spark, tiny_dir, load_types=("INIT", "BULK"))


def test_upsert_snapshot_equals_full_merge_both_paths(spark):
    from lakekit.operators.cdc import upsert_snapshot

    ch = _changes(spark)
    ident = ["table_name", "pk"]
    base = merge_changes(None, ch.filter("batch_id = 0"), ident, cdc.CHANGE_ORDER)
    later = ch.filter("batch_id > 0")
    want = spark_rows(merge_changes(base, later, ident, cdc.CHANGE_ORDER))
    assert_rows_equal(spark_rows(upsert_snapshot(base, later, ident, cdc.CHANGE_ORDER)), want)
    assert_rows_equal(spark_rows(upsert_snapshot(base, later, ident, cdc.CHANGE_ORDER)), want)


def test_upsert_snapshot_treats_null_partition_as_a_value(spark):
    from lakekit.operators.cdc import upsert_snapshot

    schema = "region string, pk bigint, t int, v string"
    base = spark.createDataFrame([(None, 1, 1, "old"), ("a", 1, 1, "a-old")], schema)
    changes = spark.createDataFrame([(None, 1, 2, "new")], schema)
    got = {r.region: (r.t, r.v) for r in upsert_snapshot(base, changes, ["region", "pk"], ["t"]).collect()}
    assert got == {None: (2, "new"), "a": (1, "a-old")}


def test_top_k_per_group_matches_single_stage(spark):
    from pyspark.sql import functions as F

    df = spark.range(5000).selectExpr("id % 3 AS g", "id AS key", "(id * 7919) % 101 AS n")
    got = cdc.top_k_per_group(df, "g", [F.col("n").desc(), F.col("key").asc()], 5, "key", salts=8)
    rows = sorted((r.g, r.rank_no, r.key) for r in got.collect())
    want = []
    for g in range(3):
        members = sorted([(-((i * 7919) % 101), i) for i in range(5000) if i % 3 == g])[:5]
        want += [(g, j + 1, key) for j, (_, key) in enumerate(members)]
    assert rows == sorted(want)


def test_partitioned_upsert_removes_emptied_partitions(spark, tmp_path):
    from lakekit.operators.cdc import TableSpec, read_snapshot, upsert_partitions, write_snapshot

    schema = "region string, pk bigint, t int, op string"
    target = str(tmp_path / "table")
    write_snapshot(spark.createDataFrame([("a", 1, 1, "I"), ("b", 2, 1, "I"), (None, 3, 1, "I")], schema), target, ["region"])
    deletes = spark.createDataFrame([("b", 2, 2, "D"), (None, 3, 2, "D"), ("a", 4, 2, "I")], schema)
    spec = TableSpec(name="t", key=("pk",), order_by=("t",), partition="region")
    sch = spark.createDataFrame([], schema).schema
    upsert_partitions(spark, target, str(tmp_path / "staging"), deletes, sch, spec, collapse_untouched=False, drop_deletes=True, remove_emptied=True)
    got = sorted((r.region, r.pk) for r in read_snapshot(spark, target, sch).collect())
    assert got == [("a", 1), ("a", 4)]
