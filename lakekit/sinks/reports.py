"""Report exports: a query result as one CSV file with caller-given headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakekit.sinks.files import CSV_EXPORT_OPTIONS


def fill_template(template: str, **values: str) -> str:
    """Literal placeholder replacement: ``{name}`` becomes ``values[name]``."""
    out = template
    for k, v in values.items():
        out = out.replace("{" + k + "}", str(v))
    return out


def export_report(result: DataFrame, headers: Sequence[str], report_id: str, root: str, template: str) -> tuple[str, str]:
    """Write ``result`` under ``root/<report_id>.csv`` as a single CSV file, headers renamed.

    Fields are quoted per RFC 4180 (quotes doubled, blanks kept).  Returns
    (folder of the file, filled notification text).
    """
    if len(headers) != len(result.columns):
        raise ValueError(f"{len(headers)} headers for {len(result.columns)} columns")
    root = root.rstrip("/")
    staging = f"{root}/_staging-{report_id}"
    named = result.toDF(*headers)
    named.coalesce(1).write.mode("errorifexists").options(**CSV_EXPORT_OPTIONS).option("header", "true").csv(staging)
    path = f"{root}/{report_id}.csv"
    _promote_single_part(result.sparkSession, staging, path)
    return path, fill_template(template, report_id=report_id, location=path)


def _promote_single_part(spark, folder: str, path: str) -> None:
    """Give the single part file Spark wrote in ``folder`` the name ``path`` (same file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(folder)
    fs = src_dir.getFileSystem(conf)
    parts = [st.getPath() for st in fs.listStatus(src_dir) if st.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    if not fs.rename(parts[0], jvm.org.apache.hadoop.fs.Path(path)):
        raise RuntimeError(f"could not name the report file {path}")
