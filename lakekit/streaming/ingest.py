"""Streaming file ingest: each new CSV drop is decoded from its charset,
checked against a declared schema and appended to a Parquet table; rows that
do not fit go to a quarantine table.  Both writes are per-epoch and
idempotent, and the checkpoint makes every file count exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.sinks.files import CSV_EXPORT_OPTIONS
from lakekit.sources.files import CORRUPT, with_corrupt_column
from lakekit.streaming.commits import read_epochs, write_epoch


def csv_drops(spark: SparkSession, landing: str, schema: T.StructType, encoding: str, files_per_trigger: int = 50, **options) -> DataFrame:
    """Streaming rows of the CSV files landing under ``landing``."""
    opts = {
        "header": "true",
        "encoding": encoding,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "maxFilesPerTrigger": str(files_per_trigger),
        **CSV_EXPORT_OPTIONS,
        **options,
    }
    return spark.readStream.schema(with_corrupt_column(schema)).options(**opts).csv(landing)


def start_ingest(rows: DataFrame, target: str, quarantine: str, checkpoint: str, available_now: bool = True):
    def each(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.cache()
        write_epoch(batch.filter(F.col(CORRUPT).isNull()).drop(CORRUPT), target, epoch_id)
        write_epoch(batch.filter(F.col(CORRUPT).isNotNull()), quarantine, epoch_id)
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The target table's rows (all epochs)."""
    return read_epochs(spark, target, schema).select(*[f.name for f in schema.fields])
