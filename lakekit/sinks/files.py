"""File writers: CSV exports, training files, compacted and partitioned outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# CSV dialect for exports read by other tools (RFC 4180): quotes are escaped
# by doubling, leading and trailing blanks are kept, NULL is an empty field.
CSV_EXPORT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists", **options) -> None:
    """CSV with header in the export dialect; fails if ``path`` exists (default mode)."""
    opts = {**CSV_EXPORT_OPTIONS, **options}
    df.write.mode(mode).options(**opts).option("header", str(header).lower()).csv(path)


def write_training_csv(df: DataFrame, path: str, label: str, features: Sequence[str]) -> None:
    """Training file: label first, then the features in order; no header, no index."""
    write_csv(df.select(label, *features), path, header=False)


def compact(df: DataFrame, files: int = 1) -> DataFrame:
    """Reduce the number of output files.

    ``coalesce`` when only a few files are wanted from a result that is already
    small (no shuffle); otherwise ``repartition`` so the stage before keeps its
    parallelism.
    """
    return df.coalesce(files) if files <= 8 else df.repartition(files)


def write_compacted(df: DataFrame, path: str, files: int = 1, fmt: str = "csv", **options) -> None:
    """Write ``df`` as at most ``files`` files."""
    out = compact(df, files)
    writer = out.write.mode("errorifexists")
    if fmt == "csv":
        writer = writer.options(**{**CSV_EXPORT_OPTIONS, "header": "true", **options})
    else:
        writer = writer.options(**options)
    writer.format(fmt).save(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """One folder per partition value (``by``), in any file format; a hot value is split across files."""
    df.hint("rebalance", *by).write.mode(mode).partitionBy(*by).format(fmt).save(path)


def write_parquet_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "errorifexists") -> None:
    """Parquet with one folder per partition value; a hot value is split across files."""
    write_partitioned(df, path, by, "parquet", mode)
