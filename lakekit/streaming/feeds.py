"""Stateless keyword feed over arriving message lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.functions.text import tokens
from lakekit.plans.messages import parse_created_at, parse_lines


def keyword_feed(lines: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Messages whose tokens include a keyword, with time, text, user name and location.

    Works on a streaming or a batch DataFrame of (received_at, line).  Lines
    that are not JSON objects with a numeric id are skipped, never raised.
    Every delivery of a matching message gives a row.
    """
    words = F.array(*[F.lit(k.lower()) for k in keywords])
    parsed = parse_lines(lines).filter("valid")
    return parsed.filter(F.arrays_overlap(tokens(F.col("m.text")), words)).select(
        F.col("m.id").alias("message_id"),
        parse_created_at(F.col("m.created_at")).alias("created_at"),
        F.col("m.text").alias("text"),
        F.col("m.user.name").alias("user_name"),
        F.col("m.user.location").alias("location"),
        F.col("received_at"),
    )


def start_keyword_feed(lines: DataFrame, keywords: Sequence[str], output: str, checkpoint: str, available_now: bool = True):
    """Append matching messages to Parquet at ``output``; the file sink commits exactly once per micro-batch."""
    writer = keyword_feed(lines, keywords).writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.outputMode("append").start()
