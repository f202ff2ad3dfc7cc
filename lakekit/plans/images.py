"""Image-label detections (``image_labels``): mean confidence per label over
each image's latest analysis, and the parts of each object key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.numbers import exact_mean, exact_mean_sql
from lakekit.operators.latest import latest_per_key
from lakekit.sources import read_table


def image_label_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, detections and mean confidence per label, over the latest analysis of each file."""
    labels = read_table(spark, data_dir, "image_labels")
    latest = latest_per_key(labels, ["file"], ["analyzed_at"])
    rows = latest.select("file", F.inline("labels"))
    return rows.groupBy(F.col("name").alias("label")).agg(
        F.count_distinct("file").alias("n_files"),
        F.count(F.lit(1)).alias("n"),
        exact_mean("confidence").alias("mean_confidence"),
    )


def path_parts(path_col: str):
    """(directory, file_name, extension) of an object key."""
    p = F.col(path_col)
    has_dir = F.instr(p, "/") > 0
    file_name = F.substring_index(p, "/", -1)
    directory = F.when(has_dir, F.expr(f"substring(`{path_col}`, 1, length(`{path_col}`) - length(substring_index(`{path_col}`, '/', -1)) - 1)")).otherwise(F.lit(""))
    extension = F.when(F.instr(file_name, ".") > 0, F.lower(F.substring_index(file_name, ".", -1))).otherwise(F.lit(""))
    return directory, file_name, extension


def image_path_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory, file name, lower-case extension and the '.jpg' selection flag per distinct key."""
    files = read_table(spark, data_dir, "image_labels").select("file").distinct()
    directory, file_name, extension = path_parts("file")
    return files.select(
        "file",
        directory.alias("directory"),
        file_name.alias("file_name"),
        extension.alias("extension"),
        F.col("file").contains(".jpg").alias("is_jpg"),
    )


IMAGE_LABEL_CONFIDENCE_SQL = f"""
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file ORDER BY analyzed_at DESC) AS rn
                               FROM image_labels) WHERE rn = 1),
rows AS (SELECT file, unnest(labels, recursive := true) FROM latest)
SELECT name AS label, count(DISTINCT file) AS n_files, count(*) AS n, {exact_mean_sql('confidence')} AS mean_confidence
FROM rows GROUP BY name
"""

IMAGE_PATH_PARTS_SQL = """
SELECT file,
       CASE WHEN instr(file, '/') > 0 THEN left(file, length(file) - length(string_split(file, '/')[-1]) - 1) ELSE '' END AS directory,
       string_split(file, '/')[-1] AS file_name,
       CASE WHEN instr(string_split(file, '/')[-1], '.') > 0 THEN lower(string_split(string_split(file, '/')[-1], '.')[-1]) ELSE '' END AS extension,
       contains(file, '.jpg') AS is_jpg
FROM (SELECT DISTINCT file FROM image_labels)
"""
