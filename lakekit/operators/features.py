"""An offline feature store on Parquet: feature groups keyed by record id.

A group is created once from its feature definitions.  Ingest appends
records stamped with one event time for the whole batch, partitioned by the
event date, and rejects records that lack the id or the event time.  The
current record of an id is its record with the greatest event time.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.operators.latest import latest_per_key
from lakekit.session import path_exists

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def feature_type(dtype: T.DataType) -> str:
    """Feature type of a column: Integral, Fractional or String."""
    if isinstance(dtype, INTEGRAL):
        return "Integral"
    if isinstance(dtype, FRACTIONAL):
        return "Fractional"
    return "String"


def feature_definitions(df: DataFrame, event_time: str = "event_time") -> list[tuple[str, str]]:
    """(name, type) of every column; the event time is an epoch-seconds double."""
    defs = [(f.name, feature_type(f.dataType)) for f in df.schema.fields if f.name != event_time]
    return defs + [(event_time, "Fractional")]


def stamp_event_time(df: DataFrame, at: datetime, column: str = "event_time") -> DataFrame:
    """Stamp every record with ``at`` as epoch seconds (a double) and its UTC date."""
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    seconds = at.timestamp()
    day = at.astimezone(timezone.utc).date()
    return df.withColumn(column, F.lit(seconds).cast("double")).withColumn("event_date", F.lit(day))


class FeatureStore:
    """Feature groups stored as Parquet under ``root`` (one folder per group)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _defs_path(self, group: str) -> str:
        return f"{self.root}/{group}/definitions"

    def offline_path(self, group: str) -> str:
        return f"{self.root}/{group}/offline"

    def exists(self, group: str) -> bool:
        # Spark marks a finished write; a folder without the mark was left by one that failed.
        return path_exists(self.spark, f"{self._defs_path(group)}/_SUCCESS")

    def create_group(self, group: str, record_id: str, definitions: list[tuple[str, str]]) -> bool:
        """Create ``group`` from its definitions if absent; returns whether it was created."""
        if self.exists(group):
            return False
        rows = [(group, record_id, name, kind, i) for i, (name, kind) in enumerate(definitions)]
        schema = "feature_group string, record_id string, feature_name string, feature_type string, position int"
        self.spark.createDataFrame(rows, schema).coalesce(1).write.json(self._defs_path(group))
        return True

    def definitions(self, group: str) -> DataFrame:
        return self.spark.read.json(self._defs_path(group)).orderBy("position")

    def ingest(self, group: str, df: DataFrame, record_id: str, at: datetime) -> DataFrame:
        """Append ``df`` to the group's offline store; returns the accepted records' keys.

        The group is created from ``df``'s definitions when absent.
        """
        stamped = stamp_event_time(df, at)
        self.create_group(group, record_id, feature_definitions(stamped.drop("event_date")))
        accepted = stamped.filter(F.col(record_id).isNotNull() & F.col("event_time").isNotNull())
        accepted.write.mode("append").partitionBy("event_date").parquet(self.offline_path(group))
        return accepted.select(F.lit(group).alias("feature_group"), F.col(record_id), "event_time", "event_date")

    def records(self, group: str) -> DataFrame:
        return self.spark.read.parquet(self.offline_path(group))

    def current(self, group: str, record_id: str, ids: DataFrame) -> DataFrame:
        """The current record (greatest event time) of each requested id present in the group."""
        wanted = self.records(group).join(ids.select(record_id).distinct(), record_id, "left_semi")
        return latest_per_key(wanted, [record_id], ["event_time"])
