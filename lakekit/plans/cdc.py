"""Change-data-capture jobs over a replication feed (``change_log``).

Each change row carries ``change_id``, ``batch_id`` (0 = full load, then one
drop per delivery), ``op`` (I/U/D), ``table_name``, record key ``pk``,
ordering field ``updated_at``, partition field ``region`` and a JSON
``payload``.  Replayed deliveries are exact copies of a change.

A record's winning change has the greatest ``updated_at`` (NULL lowest),
then the greater ``batch_id``, then the greater ``change_id``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakekit.operators.cdc import (
    LOAD_TYPES,
    TableSpec,
    drop_replays,
    live_rows,
    merge_changes,
    read_snapshot,
    reject_null_keys,
    upsert_partitions,
    upsert_snapshot,
    write_snapshot,
)
from lakekit.functions.json import json_object, member_texts, vget
from lakekit.operators.history import drop_effects, field_changes, live_by_day, record_versions
from lakekit.operators.latest import latest_per_key
from lakekit.session import work_dir
from lakekit.sinks.catalog import register_table
from lakekit.sources import read_table

CHANGE_ORDER = ("updated_at", "batch_id", "change_id")
CHANGE_COLUMNS = ["table_name", "pk", "op", "updated_at", "region", "payload", "change_id"]
SOURCE_TABLES = ("accounts", "policies", "claims")


def change_specs(tables=SOURCE_TABLES) -> list[TableSpec]:
    """The replicated tables: key pk, precombine updated_at, partition region."""
    return [TableSpec(name=t, key=("pk",), order_by=CHANGE_ORDER, partition="region") for t in tables]


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_log")


# ---------------------------------------------------------------- feed reports


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning change of every (table_name, pk), deletes included, with its distinct change count."""
    changes = reject_null_keys(read_changes(spark, data_dir), ["pk"])
    latest = latest_per_key(
        changes.select(*CHANGE_COLUMNS, "batch_id"),
        ["table_name", "pk"],
        CHANGE_ORDER,
        n_changes=F.count_distinct("change_id"),
    )
    return latest.select(*CHANGE_COLUMNS, "n_changes")


def change_dedup_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured change once, with the number of times it was delivered.

    Copies of a change are identical rows, so grouping by every column is
    grouping by ``change_id``; it stays a hash aggregate with map-side combine.
    """
    cols = ["change_id", "batch_id", "op", "table_name", "pk", "updated_at", "region", "payload"]
    return read_changes(spark, data_dir).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))


def change_op_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct changes and distinct keys per (table_name, op)."""
    return (
        read_changes(spark, data_dir)
        .groupBy("table_name", "op")
        .agg(F.count_distinct("change_id").alias("n_changes"), F.count_distinct("pk").alias("n_keys"))
    )


def change_partition_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose changes name two or more regions, with the winner's region."""
    changes = reject_null_keys(read_changes(spark, data_dir), ["pk"]).select(
        "table_name", "pk", "region", *CHANGE_ORDER
    )
    latest = latest_per_key(
        changes,
        ["table_name", "pk"],
        CHANGE_ORDER,
        n_regions=F.count_distinct("region"),
        n_changes=F.count_distinct("change_id"),
    )
    return latest.filter(F.col("n_regions") >= 2).select(
        "table_name", "pk", "n_regions", F.col("region").alias("latest_region"), "n_changes"
    )


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, salt_col: str, salts: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with ``rank_no``.

    Ranked in two stages: first within (group, hash bucket of ``salt_col``),
    keeping ``k`` rows per bucket, then within the group over at most
    ``salts * k`` survivors.  A group with billions of rows is thus never
    sorted by a single task.  ``order`` must break all ties.
    """
    bucket = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts))
    local = df.withColumn("_salt", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order))
    )
    survivors = local.filter(F.col("_r") <= k).drop("_salt", "_r")
    ranked = survivors.withColumn("rank_no", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))
    return ranked.filter(F.col("rank_no") <= k)


def change_key_hotspots(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per source table, the ``k`` records with the most distinct changes and their share of the table's changes.

    Replays count once; rows without a key are left out.  Ties go to the
    smaller key.  Hot records like these are what the skew handling of the
    upsert jobs is for.
    """
    keyed = reject_null_keys(read_changes(spark, data_dir), ["pk"])
    per_key = keyed.groupBy("table_name", "pk").agg(F.count_distinct("change_id").alias("n_changes"))
    totals = keyed.groupBy("table_name").agg(F.count_distinct("change_id").alias("table_changes"))
    top = top_k_per_group(per_key, "table_name", [F.col("n_changes").desc(), F.col("pk").asc()], k, "pk")
    return top.join(totals, "table_name").select(
        "table_name", "rank_no", "pk", "n_changes", (F.col("n_changes") / F.col("table_changes")).alias("share")
    )


def late_changes(changes: DataFrame) -> DataFrame:
    """Changes that arrived after a newer change to the same record.

    A change is late when some change to its (table_name, pk) in an earlier
    batch has a greater ``updated_at``.  The running maximum is taken over a
    per-(record, batch) summary, so a hot record contributes one row per batch
    to the window rather than one row per change.
    """
    keyed = changes.select("change_id", "table_name", "pk", "batch_id", "updated_at").filter(
        F.col("pk").isNotNull() & F.col("updated_at").isNotNull()
    )
    per_batch = keyed.groupBy("table_name", "pk", "batch_id").agg(F.max("updated_at").alias("batch_max"))
    earlier = Window.partitionBy("table_name", "pk").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_batch.select("table_name", "pk", "batch_id", F.max("batch_max").over(earlier).alias("prior_max"))
    return keyed.join(prior, ["table_name", "pk", "batch_id"]).filter(F.col("updated_at") < F.col("prior_max"))


def change_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source table: rows, distinct changes, replays, missing fields and late changes.

    One shuffle de-duplicates the feed while counting each change's copies;
    the per-table counts and the late-change check both read that result
    (Spark reuses the exchange).
    """
    raw = read_changes(spark, data_dir)
    # Copies of a change are identical rows, so the narrow identifying columns
    # de-duplicate as well as all of them, without shuffling payload text.
    narrow = ["change_id", "batch_id", "table_name", "pk", "updated_at", "region"]
    copies = raw.groupBy(*narrow).agg(F.count(F.lit(1)).alias("copies"))
    per_table = copies.groupBy("table_name").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("pk").isNull()).alias("null_pk"),
        F.count_if(F.col("updated_at").isNull()).alias("null_updated_at"),
        F.count_if(F.col("region").isNull()).alias("null_region"),
    )
    late = late_changes(copies.drop("copies")).groupBy("table_name").agg(F.count(F.lit(1)).alias("late_changes"))
    return per_table.join(late, "table_name", "left").select(
        "table_name",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        "changes",
        (F.col("n_rows") - F.col("changes")).cast("bigint").alias("replayed_rows"),
        "null_pk",
        "null_updated_at",
        "null_region",
        F.coalesce("late_changes", F.lit(0)).cast("bigint").alias("late_changes"),
    )


def cdc_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that each record ever had, with the period in which it held."""
    changes = reject_null_keys(read_changes(spark, data_dir), ["pk"])
    versions = record_versions(changes, ["table_name", "pk"], CHANGE_ORDER, F.col("op") == "D")
    return versions.select("table_name", "pk", "version_no", "op", "region", "payload", "change_id", "valid_from", "valid_to", "is_current")


def record_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail: which payload field of which record changed when, from what to what."""
    changes = reject_null_keys(read_changes(spark, data_dir), ["pk"]).select("table_name", "pk", "op", "payload", *CHANGE_ORDER)
    fields = member_texts(F.when(~F.col("op").eqNullSafe("D"), F.col("payload")))
    changes = changes.dropDuplicates(["change_id"]).withColumn("fields", fields).drop("op", "payload")
    found = field_changes(changes, ["table_name", "pk"], CHANGE_ORDER, "fields")
    return found.select("table_name", "pk", "change_id", F.col("updated_at").alias("changed_at"), "field", "old_value", "new_value")


def record_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records of each table were in each status at the end of each day, and their total amount.

    A status is trimmed and lower-cased, NULL when there is none.  Amounts are added up to ten decimal places.
    """
    member = lambda name: F.try_variant_get("_payload", f"$.{name}", "variant")
    kind = lambda name: F.schema_of_variant(member(name))
    status = F.when(kind("status") == "STRING", F.nullif(F.lower(F.trim(vget("_payload", "$.status", "string"))), F.lit("")))
    amount = F.when(kind("amount").rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), vget("_payload", "$.amount", "decimal(28,10)"))
    changes = reject_null_keys(read_changes(spark, data_dir), ["pk"]).withColumn("_payload", json_object("payload"))
    changes = changes.select("table_name", "pk", "op", *CHANGE_ORDER, status.alias("status"), amount.alias("amount"))
    return live_by_day(changes, "table_name", "pk", CHANGE_ORDER, F.col("op") == "D", "status", "amount")


def cdc_drop_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each drop did to each table: records inserted, updated, deleted or left alone, and how many are live afterwards."""
    changes = reject_null_keys(read_changes(spark, data_dir), ["pk"])
    return drop_effects(changes, "table_name", "pk", "batch_id", CHANGE_ORDER, F.col("op") == "D")


# ---------------------------------------------------------------- loads


def _changes_schema(spark: SparkSession, data_dir: str):
    return read_changes(spark, data_dir).select(*CHANGE_COLUMNS, "batch_id").schema


def cdc_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """INIT: bulk-insert drop 0 into ``<table>_stg`` per table, partitioned by region.

    Nothing is merged: repeated rows and keys stay until an upsert touches
    them.  One write lays out every table (``table_name=<t>/region=<r>``);
    each table folder is then registered with its partitions in the catalog.
    """
    root = work_dir(spark, "cdc_initial_load")
    full = reject_null_keys(read_changes(spark, data_dir).filter(F.col("batch_id") == 0), ["pk"])
    write_snapshot(full.select(*CHANGE_COLUMNS), root, ["table_name", "region"])
    tables = [r[0] for r in spark.read.parquet(root).select("table_name").distinct().collect()]
    for table in tables:
        register_table(spark, f"{table}_stg", f"{root}/table_name={table}")
    schema = full.select(*CHANGE_COLUMNS).schema
    return read_snapshot(spark, root, schema, ["table_name", "region"]).select(*CHANGE_COLUMNS)


def cdc_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """UPSERT: apply every drop and return one row per live record.

    Drop 0 seeds the first snapshot; later drops are merged into a new
    snapshot folder (partitioned by table, so each table has its own
    folder).  Tombstones stay stored and are hidden here.
    """
    root = work_dir(spark, "cdc_upsert")
    changes = reject_null_keys(read_changes(spark, data_dir), ["pk"]).select(*CHANGE_COLUMNS, "batch_id")
    identity = ["table_name", "pk"]
    first = merge_changes(None, changes.filter(F.col("batch_id") == 0), identity, CHANGE_ORDER)
    write_snapshot(first, f"{root}/snapshot-0", ["table_name"])
    schema = changes.schema
    base = read_snapshot(spark, f"{root}/snapshot-0", schema, ["table_name"])
    second = upsert_snapshot(base, changes.filter(F.col("batch_id") > 0), identity, CHANGE_ORDER)
    write_snapshot(second, f"{root}/snapshot-1", ["table_name"])
    return live_rows(read_snapshot(spark, f"{root}/snapshot-1", schema, ["table_name"])).select(*CHANGE_COLUMNS)


def cdc_upsert_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """UPSERT into a region-partitioned table: identity is (table_name, region, pk).

    A record whose changes move region leaves its older row in the old
    region.  Each upsert reads and rewrites only the partitions its changes
    touch, staging them before the swap.
    """
    root = work_dir(spark, "cdc_upsert_partitioned")
    changes = reject_null_keys(read_changes(spark, data_dir), ["pk"]).select(*CHANGE_COLUMNS, "batch_id")
    spec = TableSpec(name="changes", key=("table_name", "pk"), order_by=CHANGE_ORDER, partition="region")
    target = f"{root}/table"
    first = merge_changes(None, changes.filter(F.col("batch_id") == 0), spec.identity(), CHANGE_ORDER)
    write_snapshot(first, target, ["region"])
    schema = changes.schema
    upsert_partitions(spark, target, f"{root}/staging-1", changes.filter(F.col("batch_id") > 0), schema, spec)
    out = live_rows(read_snapshot(spark, target, schema, ["region"]))
    return out.select("table_name", "region", "pk", "op", "updated_at", "payload", "change_id")


def _load_one(spark: SparkSession, changes: DataFrame, schema, spec: TableSpec, root: str) -> list[tuple]:
    """INIT then UPSERT for one table; returns (table, load_type, rows_in, rows_after) rows."""
    mine = reject_null_keys(changes.filter(F.col("table_name") == spec.name), spec.key)
    target = f"{root}/{spec.name}_stg"
    init_rows = mine.filter(F.col("batch_id") == 0)
    write_snapshot(init_rows, target, [spec.partition])
    init_in = spark.read.schema(schema).parquet(target).count()
    register_table(spark, f"{spec.name}_stg", target, schema=None if init_in else schema)
    upserts = drop_replays(mine.filter(F.col("batch_id") > 0))
    upsert_in = upserts.count()
    # The staging table was created above in this run, so partitions emptied by
    # deletes may be removed.
    upsert_partitions(
        spark,
        target,
        f"{root}/{spec.name}_staging",
        upserts,
        schema,
        spec,
        collapse_untouched=False,
        drop_deletes=True,
        remove_emptied=True,
    )
    spark.catalog.refreshTable(f"{spec.name}_stg")
    after = read_snapshot(spark, target, schema).count()
    return [(spec.name, "INIT", init_in, init_in), (spec.name, "UPSERT", upsert_in, after)]


def cdc_load_tables_request(
    spark: SparkSession, data_dir: str, load_types=("INIT", "UPSERT"), specs=None, max_parallel: int = 10
) -> DataFrame:
    """Run a load request: INIT on the full load, then UPSERT on later drops, per table.

    Tables run independently, at most ``max_parallel`` at once, each as its
    own Spark jobs.  Identity within a table is (region, pk); on upsert the
    staged rows and changes of each touched identity collapse to the winner,
    which is dropped when it is a delete.  Untouched staged rows stay as
    delivered.  Returns row counts per table and step.
    """
    for lt in load_types:
        if lt not in LOAD_TYPES:
            raise ValueError(f"load type must be one of {LOAD_TYPES}, got {lt!r}")
    if tuple(load_types) != ("INIT", "UPSERT"):
        raise ValueError("a load request runs INIT, then UPSERT")
    specs = specs or change_specs()
    root = work_dir(spark, "cdc_load_tables")
    changes = read_changes(spark, data_dir)
    schema = changes.schema
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(specs)))) as pool:
        results = list(pool.map(lambda s: _load_one(spark, changes, schema, s, root), specs))
    rows = [r for res in results for r in res]
    return spark.createDataFrame(rows, "table_name string, load_type string, rows_in bigint, rows_after bigint")


def cdc_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard request: accounts, policies and claims keyed on pk, ordered by updated_at, partitioned by region."""
    return cdc_load_tables_request(spark, data_dir)


# ---------------------------------------------------------------- DuckDB statements of the results

_DEDUP = "(SELECT DISTINCT * FROM change_log)"
_RANKED = f"""(SELECT *, row_number() OVER (PARTITION BY table_name, pk
                 ORDER BY updated_at DESC NULLS LAST, batch_id DESC, change_id DESC) AS rn
               FROM {_DEDUP} WHERE pk IS NOT NULL)"""

LATEST_CHANGE_PER_KEY_SQL = f"""
SELECT r.table_name, r.pk, r.op, r.updated_at, r.region, r.payload, r.change_id, n.n_changes
FROM {_RANKED} r
JOIN (SELECT table_name, pk, count(DISTINCT change_id) AS n_changes FROM change_log
      WHERE pk IS NOT NULL GROUP BY table_name, pk) n
  ON r.table_name = n.table_name AND r.pk = n.pk
WHERE r.rn = 1
"""

CHANGE_DEDUP_REPLAYS_SQL = """
SELECT change_id, any_value(batch_id) AS batch_id, any_value(op) AS op, any_value(table_name) AS table_name,
       any_value(pk) AS pk, any_value(updated_at) AS updated_at, any_value(region) AS region,
       any_value(payload) AS payload, count(*) AS n_copies
FROM change_log GROUP BY change_id
"""

CHANGE_OP_COUNTS_SQL = """
SELECT table_name, op, count(DISTINCT change_id) AS n_changes, count(DISTINCT pk) AS n_keys
FROM change_log GROUP BY table_name, op
"""

CHANGE_PARTITION_MOVES_SQL = f"""
SELECT a.table_name, a.pk, a.n_regions, r.region AS latest_region, a.n_changes
FROM (SELECT table_name, pk, count(DISTINCT region) AS n_regions, count(DISTINCT change_id) AS n_changes
      FROM change_log WHERE pk IS NOT NULL GROUP BY table_name, pk) a
JOIN {_RANKED} r ON r.table_name = a.table_name AND r.pk = a.pk AND r.rn = 1
WHERE a.n_regions >= 2
"""

CHANGE_KEY_HOTSPOTS_SQL = """
WITH d AS (SELECT DISTINCT table_name, pk, change_id FROM change_log WHERE pk IS NOT NULL),
k AS (SELECT table_name, pk, count(*) AS n_changes FROM d GROUP BY 1, 2),
t AS (SELECT table_name, count(*) AS table_changes FROM d GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY table_name ORDER BY n_changes DESC, pk) AS INTEGER) AS rank_no FROM k)
SELECT r.table_name, r.rank_no, r.pk, r.n_changes, r.n_changes / t.table_changes AS share
FROM r JOIN t USING (table_name) WHERE r.rank_no <= 10
"""

CHANGE_QUALITY_AUDIT_SQL = f"""
WITH d AS {_DEDUP},
late AS (
  SELECT d.table_name, count(*) AS late_changes FROM d
  WHERE d.pk IS NOT NULL AND d.updated_at IS NOT NULL AND EXISTS (
    SELECT 1 FROM d e WHERE e.table_name = d.table_name AND e.pk = d.pk
      AND e.batch_id < d.batch_id AND e.updated_at > d.updated_at)
  GROUP BY d.table_name),
raw AS (SELECT table_name, count(*) AS n_rows FROM change_log GROUP BY table_name),
per AS (SELECT table_name, count(*) AS changes, count(*) FILTER (WHERE pk IS NULL) AS null_pk,
          count(*) FILTER (WHERE updated_at IS NULL) AS null_updated_at,
          count(*) FILTER (WHERE region IS NULL) AS null_region
        FROM d GROUP BY table_name)
SELECT raw.table_name, raw.n_rows, per.changes, raw.n_rows - per.changes AS replayed_rows,
       per.null_pk, per.null_updated_at, per.null_region, coalesce(late.late_changes, 0) AS late_changes
FROM raw JOIN per USING (table_name) LEFT JOIN late USING (table_name)
"""

CDC_CHANGE_HISTORY_SQL = f"""
SELECT table_name, pk, CAST(version_no AS INTEGER) AS version_no, op, region, payload, change_id, updated_at AS valid_from, valid_to, is_current
FROM (SELECT *, count(*) FILTER (WHERE op <> 'D') OVER (PARTITION BY table_name, pk ORDER BY updated_at NULLS FIRST, batch_id, change_id) AS version_no,
        lead(updated_at) OVER w AS valid_to, lead(change_id) OVER w IS NULL AS is_current
      FROM {_DEDUP} WHERE pk IS NOT NULL WINDOW w AS (PARTITION BY table_name, pk ORDER BY updated_at NULLS FIRST, batch_id, change_id))
WHERE op <> 'D'
"""

CDC_DROP_EFFECTS_SQL = f"""
WITH d AS (SELECT * FROM {_DEDUP} WHERE pk IS NOT NULL),
touched AS (SELECT table_name, pk, batch_id, count(*) AS n FROM d GROUP BY ALL),
states AS (
  SELECT t.*, (SELECT (change_id, op) FROM d WHERE d.table_name = t.table_name AND d.pk = t.pk AND d.batch_id < t.batch_id
               ORDER BY updated_at DESC NULLS LAST, batch_id DESC, change_id DESC LIMIT 1) AS b,
         (SELECT (change_id, op) FROM d WHERE d.table_name = t.table_name AND d.pk = t.pk AND d.batch_id <= t.batch_id
               ORDER BY updated_at DESC NULLS LAST, batch_id DESC, change_id DESC LIMIT 1) AS a
  FROM touched t),
flags AS (SELECT *, coalesce(b[2] <> 'D', false) AS was, a[2] <> 'D' AS now FROM states),
drops AS (
  SELECT table_name, batch_id, CAST(sum(n) AS BIGINT) AS n_changes, count(*) FILTER (WHERE now AND NOT was) AS inserted,
         count(*) FILTER (WHERE now AND was AND a[1] <> b[1]) AS updated, count(*) FILTER (WHERE was AND NOT now) AS deleted, count(*) AS touched
  FROM flags GROUP BY ALL)
SELECT table_name, batch_id, n_changes, inserted, updated, deleted, touched - inserted - updated - deleted AS unaffected,
       CAST(sum(inserted - deleted) OVER (PARTITION BY table_name ORDER BY batch_id) AS BIGINT) AS n_live
FROM drops
"""

CDC_INITIAL_LOAD_SQL = """
SELECT table_name, pk, op, updated_at, region, payload, change_id
FROM change_log WHERE batch_id = 0 AND pk IS NOT NULL
"""

CDC_UPSERT_SQL = f"""
SELECT table_name, pk, op, updated_at, region, payload, change_id
FROM {_RANKED} WHERE rn = 1 AND op <> 'D'
"""

CDC_UPSERT_PARTITIONED_SQL = f"""
SELECT table_name, region, pk, op, updated_at, payload, change_id
FROM (SELECT *, row_number() OVER (PARTITION BY table_name, region, pk
        ORDER BY updated_at DESC NULLS LAST, batch_id DESC, change_id DESC) AS rn
      FROM {_DEDUP} WHERE pk IS NOT NULL)
WHERE rn = 1 AND op <> 'D'
"""

CDC_LOAD_TABLES_SQL = f"""
WITH specs AS (SELECT * FROM (VALUES ('accounts'), ('policies'), ('claims')) t(table_name)),
init AS (SELECT * FROM change_log WHERE batch_id = 0 AND pk IS NOT NULL),
ups AS (SELECT DISTINCT * FROM change_log WHERE batch_id > 0 AND pk IS NOT NULL),
touched AS (SELECT DISTINCT table_name, region, pk FROM ups),
untouched AS (SELECT i.* FROM init i WHERE NOT EXISTS (SELECT 1 FROM touched t
   WHERE t.table_name = i.table_name AND t.pk = i.pk AND t.region IS NOT DISTINCT FROM i.region)),
pool AS (SELECT i.* FROM init i WHERE EXISTS (SELECT 1 FROM touched t
   WHERE t.table_name = i.table_name AND t.pk = i.pk AND t.region IS NOT DISTINCT FROM i.region)
   UNION ALL SELECT * FROM ups),
winners AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY table_name, region, pk
   ORDER BY updated_at DESC NULLS LAST, batch_id DESC, change_id DESC) AS rn FROM pool) WHERE rn = 1 AND op <> 'D'),
after AS (SELECT table_name, count(*) AS n FROM (SELECT table_name FROM untouched UNION ALL SELECT table_name FROM winners) GROUP BY table_name),
init_n AS (SELECT table_name, count(*) AS n FROM init GROUP BY table_name),
ups_n AS (SELECT table_name, count(*) AS n FROM ups GROUP BY table_name)
SELECT s.table_name, 'INIT' AS load_type, coalesce(i.n, 0) AS rows_in, coalesce(i.n, 0) AS rows_after
FROM specs s LEFT JOIN init_n i USING (table_name)
UNION ALL
SELECT s.table_name, 'UPSERT', coalesce(u.n, 0), coalesce(a.n, 0)
FROM specs s LEFT JOIN ups_n u USING (table_name) LEFT JOIN after a USING (table_name)
"""

RECORD_FIELD_CHANGES_SQL = """
WITH c AS (
    SELECT DISTINCT table_name, pk, change_id, batch_id, updated_at,
           CASE WHEN op IS DISTINCT FROM 'D' AND json_valid(payload) THEN CAST(payload AS JSON) END AS doc
    FROM change_log WHERE pk IS NOT NULL
), o AS (
    SELECT *, CASE WHEN json_type(doc) = 'OBJECT' THEN doc ELSE CAST('{}' AS JSON) END AS new_doc FROM c
), p AS (
    SELECT *, coalesce(lag(new_doc) OVER (PARTITION BY table_name, pk ORDER BY updated_at NULLS FIRST, batch_id, change_id), CAST('{}' AS JSON)) AS old_doc
    FROM o
), f AS (
    SELECT *, unnest(list_distinct(list_concat(json_keys(old_doc), json_keys(new_doc)))) AS field FROM p
)
SELECT table_name, pk, change_id, updated_at AS changed_at, field,
       old_doc ->> field AS old_value, new_doc ->> field AS new_value
FROM f
WHERE (old_doc ->> field) IS DISTINCT FROM (new_doc ->> field)
"""

RECORD_STATUS_DAILY_SQL = """
WITH c AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc FROM change_log WHERE pk IS NOT NULL
), days AS (
    SELECT DISTINCT CAST(updated_at AS DATE) AS day FROM c WHERE updated_at IS NOT NULL
), winners AS (
    SELECT day, table_name, op, doc
    FROM days JOIN c ON c.updated_at IS NULL OR CAST(c.updated_at AS DATE) <= days.day
    QUALIFY row_number() OVER (PARTITION BY day, table_name, pk ORDER BY updated_at DESC NULLS LAST, batch_id DESC, change_id DESC) = 1
)
SELECT table_name, day,
       CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN nullif(lower(trim(doc ->> '$.status')), '') END AS status,
       count(*) AS n_records,
       CAST(sum(CASE WHEN json_type(doc, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(doc ->> '$.amount' AS DECIMAL(28, 10)) END) AS DOUBLE) AS total_amount
FROM winners
WHERE op IS DISTINCT FROM 'D'
GROUP BY ALL
"""
