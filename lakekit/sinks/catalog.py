"""Catalog registration of files already written."""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_table(spark: SparkSession, name: str, path: str, source: str = "parquet", schema=None) -> str:
    """Make the files at ``path`` queryable as table ``name``, partitions included.

    The schema and partition columns are discovered from the files, unless a
    ``schema`` is given, as a table without any file needs it; an
    existing registration of the same name is replaced when it is an external
    table (dropping it removes only the catalog entry).  A managed table of
    that name owns its data, so it is refused instead.  Returns the table's DDL.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType.upper() == "MANAGED":
            raise ValueError(f"{name} is a managed table holding its own data; not replacing it")
        spark.sql(f"DROP TABLE `{name}`")
    spark.catalog.createTable(name, path=path, source=source, schema=schema)
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"ALTER TABLE `{name}` RECOVER PARTITIONS")
    return spark.sql(f"SHOW CREATE TABLE `{name}`").collect()[0][0]


def append_table(df, name: str) -> None:
    """Append mapped rows to a catalog table (created on first use)."""
    df.write.mode("append").saveAsTable(name)


def truncate_table(spark: SparkSession, name: str) -> None:
    """Remove every row and keep the table's definition.

    Managed tables take ``TRUNCATE TABLE``; external (path-based) tables refuse
    it, so an empty frame with the same schema is written over them instead, which
    replaces all partitions.
    """
    table_type = spark.sql(f"DESCRIBE TABLE EXTENDED `{name}`").filter("col_name = 'Type'").collect()
    if table_type and table_type[0]["data_type"].upper() == "EXTERNAL":
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = spark.conf.get(mode)
        spark.conf.set(mode, "static")
        try:
            spark.createDataFrame([], spark.table(name).schema).write.insertInto(name, overwrite=True)
        finally:
            spark.conf.set(mode, before)
        if any(c.isPartition for c in spark.catalog.listColumns(name)):
            spark.sql(f"MSCK REPAIR TABLE `{name}` SYNC PARTITIONS")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"TRUNCATE TABLE `{name}`")
