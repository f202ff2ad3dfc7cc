"""Throttled delivery of buffered messages to a slow external target.

Each micro-batch is spread over ``concurrency`` tasks (the number of
concurrent senders the target tolerates); each task sends its rows in
batches of ``batch_size`` through a caller-given sender, retrying failed
messages up to ``max_attempts`` times.  One status row per message
(delivered or failed, attempts, last error) is written per epoch, so a
re-run of an epoch replaces its statuses.  Delivery is at-least-once: the
sender must tolerate a repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakekit.operators.latest import latest_per_key
from lakekit.streaming.commits import read_epochs, write_epoch

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)


def deliver(
    df: DataFrame,
    make_sender: Callable[[], Callable[[pd.DataFrame], list]],
    key: str,
    concurrency: int = 5,
    batch_size: int = 10,
    max_attempts: int = 3,
) -> DataFrame:
    """Send every row; returns (message_id, status, attempts, error) per row.

    The sender receives a pandas batch and returns one error per row (None
    for success); an exception fails the whole batch.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = make_sender()
        for pdf in parts:
            out = []
            for start in range(0, len(pdf), batch_size):
                pending = pdf.iloc[start : start + batch_size]
                attempts = {i: 0 for i in pending.index}
                errors: dict = {}
                while len(pending):
                    for i in pending.index:
                        attempts[i] += 1
                    try:
                        result = list(send(pending))
                    except Exception as exc:
                        result = [f"{type(exc).__name__}: {exc}"] * len(pending)
                    failed = []
                    for i, err in zip(pending.index, result):
                        errors[i] = err
                        if err is not None and attempts[i] < max_attempts:
                            failed.append(i)
                    pending = pending.loc[failed]
                for i in attempts:
                    out.append((str(pdf.at[i, key]), "delivered" if errors[i] is None else "failed", attempts[i], errors[i]))
            yield pd.DataFrame(out, columns=["message_id", "status", "attempts", "error"])

    return df.repartition(concurrency).mapInPandas(run, STATUS_SCHEMA)


def start_delivery(
    messages: DataFrame,
    make_sender,
    key: str,
    status_root: str,
    checkpoint: str,
    concurrency: int = 5,
    batch_size: int = 10,
    available_now: bool = True,
):
    def each(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(deliver(batch, make_sender, key, concurrency, batch_size), status_root, epoch_id)

    writer = messages.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def delivery_status(spark: SparkSession, status_root: str) -> DataFrame:
    """Latest status per message over all epochs."""
    statuses = read_epochs(spark, status_root, STATUS_SCHEMA)
    return latest_per_key(statuses, ["message_id"], ["epoch"]).select("message_id", "status", "attempts", "error")
