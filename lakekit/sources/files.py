"""File readers: declared-schema CSV with quarantine, charset transcoding,
LIBSVM, JSON-array files and binary file listings.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.sinks.files import CSV_EXPORT_OPTIONS

CORRUPT = "_corrupt_record"


def with_corrupt_column(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])


def read_csv_declared(
    spark: SparkSession, path: str, schema: T.StructType, target: str, quarantine: str | None = None, **options
) -> DataFrame:
    """Load CSV with header using a declared schema (no inference pass).

    Rows that fit are written as Parquet to ``target`` and returned from
    there; rows that do not fit go with their raw text to ``quarantine`` when
    given.  Writing both sides keeps every scan referring to real columns
    (Spark refuses queries on the corrupt-record column alone, such as a
    plain count) and gives later steps a table instead of a CSV re-parse.
    """
    opts = {"header": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, **CSV_EXPORT_OPTIONS, **options}
    raw = spark.read.schema(with_corrupt_column(schema)).options(**opts).csv(path)
    raw.filter(F.col(CORRUPT).isNull()).drop(CORRUPT).write.mode("errorifexists").parquet(target)
    if quarantine:
        raw.filter(F.col(CORRUPT).isNotNull()).write.mode("errorifexists").parquet(quarantine)
    return spark.read.schema(schema).parquet(target)


def transcode_csv(spark: SparkSession, src: str, dst: str, encoding: str, schema: T.StructType | None = None) -> str:
    """Rewrite a CSV file (with header) from ``encoding`` to UTF-8; every row and value kept.

    Without a schema every column is read as text, so nothing is reformatted.
    """
    reader = spark.read.options(**CSV_EXPORT_OPTIONS).option("header", "true").option("encoding", encoding).option("multiLine", "true")
    df = reader.schema(schema).csv(src) if schema is not None else reader.csv(src)
    df.write.mode("errorifexists").options(**CSV_EXPORT_OPTIONS).option("header", "true").option("encoding", "UTF-8").csv(dst)
    return dst


def scan_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """(label, features) from LIBSVM text: 1-based indices in the file, position 0 holds index 1."""
    df = spark.read.format("libsvm").option("numFeatures", num_features).load(path)
    return df.select(F.col("label").cast("double"), vector_to_array("features").alias("features"))


def scan_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Files that each hold one JSON array: one row per array element (files read in parallel)."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def scan_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Files under ``root`` (every sub-folder) whose names match ``pattern``.

    Returns (path relative to root, length, content).  Names starting with
    '_' or '.' and empty files are skipped.
    """
    df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root).toUri().getPath().rstrip("/")
    rel = F.regexp_replace("path", "^([a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?)?" + _escape(base) + "/", "")
    name = F.substring_index(rel, "/", -1)
    return df.filter(F.col("length") > 0).filter(~name.startswith("_") & ~name.startswith(".")).select(
        rel.alias("path"), "length", "content"
    )


def _escape(text: str) -> str:
    import re

    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", text)


def scan_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV with header, every column read as text (no inference pass).

    Large files are read by many tasks, so a record must be one line; pass
    ``multiLine="true"`` for files whose fields hold line breaks.
    """
    return spark.read.options(**{**CSV_EXPORT_OPTIONS, "header": "true", **options}).csv(path)
