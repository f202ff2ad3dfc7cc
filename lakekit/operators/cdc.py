"""Keyed upserts of change records onto Parquet snapshots.

A table is described by a :class:`TableSpec`: record key, ordering
(precombine) fields and an optional partition field.  Snapshots are plain
Parquet folders; every merge writes a new folder (or, for partitioned tables,
stages the touched partitions and then replaces only those), so a snapshot is
never overwritten while it is being read.

Deletes are kept in stored snapshots as tombstones (rows whose operation is a
delete) and hidden on read.  A late change older than a delete therefore
loses to the tombstone and cannot bring the record back, and applying the same
changes again, in any grouping or order, yields the same snapshot: the merge
is a per-key maximum, which is associative, commutative and idempotent.

Single writer per table is assumed; plain Parquet has no atomic
multi-partition commit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.operators.latest import latest_per_key

LOAD_TYPES = ("INIT", "UPSERT")


@dataclass(frozen=True)
class TableSpec:
    """How one keyed table is identified, ordered and laid out."""

    name: str
    key: Sequence[str] = ("pk",)
    order_by: Sequence[str] = ("updated_at",)
    partition: str | None = None
    op_col: str = "op"
    delete_value: str = "D"

    def identity(self, global_key: bool = False) -> list[str]:
        """Columns identifying a record: the key, plus the partition unless ``global_key``."""
        if self.partition and not global_key:
            return [self.partition, *self.key]
        return list(self.key)


def reject_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose key has a NULL part are rejected before any load."""
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def drop_replays(df: DataFrame) -> DataFrame:
    """Replayed deliveries are exact copies of a row; keep one of each."""
    return df.dropDuplicates()


def live_rows(snapshot: DataFrame, op_col: str = "op", delete_value: str = "D") -> DataFrame:
    """Hide tombstones: rows whose operation is a delete."""
    return snapshot.filter(F.col(op_col).isNull() | (F.col(op_col) != F.lit(delete_value)))


def merge_changes(base: DataFrame | None, changes: DataFrame, identity: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """New snapshot = latest row per identity over the old snapshot and the changes.

    Tombstones are kept.  ``base`` may be ``None`` for the first load.
    """
    rows = changes if base is None else base.unionByName(changes.select(*base.columns))
    return latest_per_key(rows, identity, order_by)


def upsert_snapshot(base: DataFrame | None, changes: DataFrame, identity: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """New snapshot from ``base`` and ``changes``: only records with a change are merged.

    Rows of other records pass through as they are, repeated ones included.
    Spark sends the touched keys to all tasks when they are few, so a small drop
    against a huge snapshot shuffles the drop and not the snapshot.  Identity
    columns are compared NULL-safely (a NULL partition value is a value of its own).
    """
    if base is None:
        return merge_changes(None, changes, identity, order_by)
    touched = changes.select(*[F.col(c).alias(f"_k_{c}") for c in identity]).distinct()
    same = [base[c].eqNullSafe(touched[f"_k_{c}"]) for c in identity]
    untouched = base.join(touched, same, "left_anti")
    hit = base.join(touched, same, "left_semi")
    merged = merge_changes(hit, changes, identity, order_by)
    return untouched.unionByName(merged.select(*base.columns))


def exact_column(name: str) -> str:
    """File column that keeps the exact value of partition column ``name``.

    Spark puts empty text and NULL into one partition and reads both back as NULL.
    """
    return f"{name}_value"


def partition_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Writer of ``df`` in partitions, with their exact values in the files.

    The rebalance hint groups rows by partition value, but lets adaptive execution
    split a partition value that holds a large share of the rows.
    """
    rows = df.select("*", *[F.col(c).alias(exact_column(c)) for c in partition_by])
    return rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str] = (), only=None) -> DataFrame:
    """Read a snapshot folder with its declared schema; ``only`` is a condition that selects partitions."""
    stored = T.StructType([*schema.fields, *[T.StructField(exact_column(c), schema[c].dataType) for c in partition_by]])
    df = spark.read.schema(stored).option("basePath", path).parquet(path)
    df = df if only is None else df.filter(only)
    return df.select(*[F.col(exact_column(c) if c in partition_by else c).alias(c) for c in schema.names])


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a complete snapshot into a new folder."""
    if partition_by:
        partition_writer(df, partition_by).mode("errorifexists").parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)


def touched_partitions(changes: DataFrame, partition: str) -> list:
    """Distinct partitions of the changes (partition-count sized); empty text is in that of NULL."""
    return list({None if r[0] == "" else r[0] for r in changes.select(partition).distinct().collect()})


def partition_filter(partition: str, values: list):
    """Predicate selecting exactly the given partition values, NULL included."""
    non_null = [v for v in values if v is not None]
    cond = F.col(partition).isin(non_null) if non_null else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(partition).isNull()
    return cond


# Characters Spark escapes (as %XX) in partition folder names, and the folder
# name it uses for a NULL partition value.
_PATH_ESCAPES = set('"#%\'*/:=?\\\x7f{[]^')
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(column: str, value) -> str:
    """Folder name Spark writes for ``column=value``."""
    if value is None:
        return f"{column}={NULL_PARTITION}"
    text = "".join(f"%{ord(ch):02X}" if ch in _PATH_ESCAPES or ord(ch) < 32 else ch for ch in str(value))
    return f"{column}={text}"


def remove_partition_folders(spark: SparkSession, target: str, column: str, values: list) -> None:
    """Delete the given partition folders of ``target`` (only for tables the caller created)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for value in values:
        path = jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/{partition_folder(column, value)}")
        path.getFileSystem(conf).delete(path, True)


def upsert_partitions(
    spark: SparkSession,
    target: str,
    staging: str,
    changes: DataFrame,
    schema,
    spec: TableSpec,
    collapse_untouched: bool = True,
    drop_deletes: bool = False,
    remove_emptied: bool = False,
) -> int:
    """Merge ``changes`` into the partitioned snapshot at ``target`` in place.

    Only partitions the changes touch are read and rewritten: they are merged,
    written to ``staging`` first, then swapped in with a dynamic partition
    overwrite.  Identity is (partition, key).  With ``collapse_untouched``
    false, staged rows of identities no change touches are kept as they are,
    duplicates included (the bulk-insert layout of an initial load).
    ``drop_deletes`` removes winning deletes instead of keeping tombstones.
    A touched partition left without rows cannot be replaced by a dynamic
    overwrite; with ``remove_emptied`` (for a target the caller created
    itself) its folder is removed instead.  Returns the number of partitions
    rewritten.
    """
    part = spec.partition
    identity = spec.identity()
    parts = touched_partitions(changes, part)
    if not parts:
        return 0
    base = read_snapshot(spark, target, schema, [part], partition_filter(part, parts))
    changes = changes.select(*base.columns)
    if collapse_untouched:
        merged = upsert_snapshot(base, changes, identity, spec.order_by)
    else:
        touched = changes.select(*identity).distinct()
        on = [base[c].eqNullSafe(touched[c]) for c in identity]
        untouched = base.join(touched, on, "left_anti")
        hit = base.join(touched, on, "left_semi")
        merged = merge_changes(hit, changes, identity, spec.order_by)
        if drop_deletes:
            merged = live_rows(merged, spec.op_col, spec.delete_value)
        merged = untouched.unionByName(merged.select(*base.columns))
    if drop_deletes and collapse_untouched:
        merged = live_rows(merged, spec.op_col, spec.delete_value)
    write_snapshot(merged.select(*base.columns), staging, [part])
    staged = read_snapshot(spark, staging, schema, [part])
    partition_writer(staged, [part]).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(target)
    if drop_deletes and remove_emptied:
        kept = touched_partitions(staged, part)
        remove_partition_folders(spark, target, part, [v for v in parts if v not in kept])
    return len(parts)
