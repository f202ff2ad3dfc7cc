"""Streaming jobs on small hand-built drops: restart, replay and batch equality."""

import os
import time

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lakekit.operators.cdc import live_rows, merge_changes
from lakekit.streaming.alarms import current_alarms, start_window_stream, windowed_average
from lakekit.streaming import upsert
from lakekit.streaming.delivery import deliver, delivery_status
from lakekit.streaming.feeds import keyword_feed, start_keyword_feed
from lakekit.streaming.ingest import ingested
from lakekit.streaming.upsert import current_live_rows, start_stream_upsert

CHANGE_SCHEMA = "change_id bigint, batch_id bigint, op string, table_name string, pk bigint, updated_at timestamp, region string, payload string"


def _changes(spark):
    rows = [
        (1, 0, "I", "t", 1, "2024-01-01 00:00:00", "a", "v1"),
        (2, 0, "I", "t", 2, "2024-01-01 00:00:00", "a", "w1"),
        (3, 0, "I", "t", None, "2024-01-01 00:00:00", "a", "no key"),
        (4, 1, "U", "t", 1, "2024-01-03 00:00:00", "b", "v2"),
        (5, 1, "D", "t", 2, "2024-01-04 00:00:00", "a", None),
        (6, 2, "U", "t", 1, "2024-01-02 00:00:00", "a", "late"),
        (7, 2, "U", "t", 2, "2024-01-02 00:00:00", "a", "revive?"),
        (8, 3, "I", "u", 1, None, None, "x"),
    ]
    df = spark.createDataFrame(rows, "change_id bigint, batch_id bigint, op string, table_name string, pk bigint, updated_at string, region string, payload string")
    return df.withColumn("updated_at", F.col("updated_at").cast("timestamp")).select(*[c.split()[0] for c in CHANGE_SCHEMA.split(", ")])


def _land(df, root, drop):
    """Write one parquet folder per drop and order the files oldest first."""
    for b in sorted(r[0] for r in df.select(drop).distinct().collect()):
        path = f"{root}/drop-{b:06d}-{time.time_ns()}"
        df.filter(F.col(drop) == b).coalesce(1).write.parquet(path)
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                t = time.time()
                os.utime(os.path.join(path, name), (t, t))
        time.sleep(0.01)


def test_stream_upsert_survives_restart_and_replay(spark, tmp_path):
    changes = _changes(spark)
    land, table, ck = str(tmp_path / "land"), str(tmp_path / "table"), str(tmp_path / "ck")
    os.makedirs(land)

    def run():
        stream = spark.readStream.schema(changes.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(land)
        start_stream_upsert(stream, table, ck, ["table_name", "pk"], ["updated_at", "batch_id", "change_id"]).awaitTermination()

    _land(changes.filter("batch_id <= 1"), land, "batch_id")
    run()
    _land(changes.filter("batch_id >= 2"), land, "batch_id")
    _land(changes.filter("batch_id = 1"), land, "batch_id")  # drop 1 delivered again
    run()
    got = {(r.table_name, r.pk): r.payload for r in current_live_rows(spark, table, changes.schema).collect()}
    want = live_rows(merge_changes(None, changes.filter("pk is not null"), ["table_name", "pk"], ["updated_at", "batch_id", "change_id"]))
    assert got == {(r.table_name, r.pk): r.payload for r in want.collect()}
    assert got == {("t", 1): "v2", ("u", 1): "x"}


@pytest.mark.parametrize("when", ["snapshot", "log"])
def test_stream_upsert_resumes_after_a_crash(spark, tmp_path, monkeypatch, when):
    """The process stops after the second snapshot is written, or after it is logged but before the stream notes it."""
    changes = _changes(spark)
    land, table, ck = str(tmp_path / "land"), str(tmp_path / "table"), str(tmp_path / "ck")
    order = ["updated_at", "batch_id", "change_id"]
    os.makedirs(land)
    _land(changes, land, "batch_id")

    def run():
        stream = spark.readStream.schema(changes.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(land)
        start_stream_upsert(stream, table, ck, ["table_name", "pk"], order).awaitTermination()

    write, written = DataFrameWriter.json, []

    def stop(self, target, **options):
        written.append(target)
        if len(written) == 2:
            raise OSError("stopped")
        return write(self, target, **options)

    if when == "snapshot":
        monkeypatch.setattr(DataFrameWriter, "json", stop)
    else:
        applied = upsert.apply_micro_batch

        def stop_after(*args):
            written.append(applied(*args))
            if len(written) == 2:
                raise OSError("stopped")

        monkeypatch.setattr(upsert, "apply_micro_batch", stop_after)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.undo()
    run()
    got = {(r.table_name, r.pk): r.payload for r in current_live_rows(spark, table, changes.schema).collect()}
    assert got == {("t", 1): "v2", ("u", 1): "x"}


def test_streams_without_any_row(spark, tmp_path):
    assert current_alarms(spark, str(tmp_path / "none"), "queue_name", 1.0).collect() == []
    assert delivery_status(spark, str(tmp_path / "none")).collect() == []
    assert ingested(spark, str(tmp_path / "none"), spark.range(1).schema).collect() == []
    assert current_live_rows(spark, str(tmp_path / "none"), _changes(spark).schema).collect() == []


def test_keyword_feed_batch_and_stream_agree(spark, tmp_path):
    # Made-up message lines for the test, including a truncated one and a string id.
    lines = [
        ("2024-01-10 11:05:00", '{"created_at": "Wed Jan 10 11:04:52 +0000 2024", "id": 1, "text": "Nuevo #DataLake!", "user": {"name": "Ana", "location": "Lima"}}'),
        ("2024-01-10 11:06:00", '{"created_at": "Wed Jan 10 11:04:52 +0000 2024", "id": 1, "text": "Nuevo #DataLake!", "user": {"name": "Ana", "location": "Lima"}}'),
        ("2024-01-10 11:07:00", '{"created_at": "Wed Jan 10 11:05:00 +0000 2024", "id": 2, "text": "datalakes everywhere"}'),
        ("2024-01-10 11:08:00", '{"created_at": "Wed Jan 10 11:06:00 +0000 2024", "id": "3", "text": "datalake"}'),
        ("2024-01-10 11:09:00", '{"created_at": "Wed Jan 10 11:06:00 +0000 2024", "id": 4, "text": "DATALAKE'),
        ("2024-01-10 11:10:00", '{"created_at": "Wed Jan 10 11:07:00 +0000 2024", "id": 5, "text": "mi datalake"}'),
    ]
    df = spark.createDataFrame(lines, "received_at string, line string").withColumn("received_at", F.col("received_at").cast("timestamp"))
    batch = keyword_feed(df, ["datalake"])
    assert sorted(r.message_id for r in batch.collect()) == [1, 1, 5]
    row = batch.filter("message_id = 5").collect()[0]
    assert row.user_name is None and str(row.created_at) == "2024-01-10 11:07:00"
    land = str(tmp_path / "land")
    os.makedirs(land)
    _land(df.withColumn("d", F.minute("received_at")), land, "d")
    stream = spark.readStream.schema(df.schema).option("recursiveFileLookup", "true").parquet(land)
    start_keyword_feed(stream, ["datalake"], str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    assert sorted(r.message_id for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [1, 1, 5]


def test_alarm_windows_equal_batch_average(spark, tmp_path):
    rows = [
        ("2024-01-01 00:01:00", "q", 1000.0), ("2024-01-01 00:02:00", "q", 2500.0), ("2024-01-01 00:03:00", "q", None),
        ("2024-01-01 00:06:00", "q", 1500.0), ("2024-01-01 00:07:00", "q", 1500.0),
        ("2024-01-01 03:00:00", "q", 1600.0), ("2024-01-01 00:04:00", "r", 1501.0),
    ]
    df = spark.createDataFrame(rows, "ts string, queue_name string, value double").withColumn("ts", F.col("ts").cast("timestamp"))
    land = str(tmp_path / "land")
    os.makedirs(land)
    _land(df.withColumn("h", F.hour("ts")), land, "h")
    stream = spark.readStream.schema(df.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(land)
    win = windowed_average(stream, "queue_name", "ts", "value", "5 minutes", "2 hours")
    start_window_stream(win, str(tmp_path / "w"), str(tmp_path / "ck")).awaitTermination()
    got = {(r.queue_name, str(r.window_start)): (r.avg_value, r.n_samples) for r in current_alarms(spark, str(tmp_path / "w"), "queue_name", 1500.0).collect()}
    assert got == {("q", "2024-01-01 00:00:00"): (1750.0, 2), ("q", "2024-01-01 03:00:00"): (1600.0, 1), ("r", "2024-01-01 00:00:00"): (1501.0, 1)}


def test_delivery_retries_and_bounds(spark, tmp_path):
    calls = str(tmp_path / "calls")
    os.makedirs(calls)

    def make_sender():
        def send(batch: pd.DataFrame) -> list:
            assert len(batch) <= 3
            with open(os.path.join(calls, f"{time.time_ns()}"), "w") as fh:
                fh.write(str(len(batch)))
            return [None if v % 4 else "rejected" for v in batch["v"]]

        return send

    df = spark.range(1, 21).select(F.col("id").cast("string").alias("message_id"), F.col("id").alias("v"))
    out = {r.message_id: (r.status, r.attempts) for r in deliver(df, make_sender, "message_id", concurrency=2, batch_size=3, max_attempts=2).collect()}
    assert len(out) == 20
    assert all(out[str(i)] == ("failed", 2) for i in (4, 8, 12, 16, 20))
    assert all(out[str(i)] == ("delivered", 1) for i in range(1, 21) if i % 4)


def test_csv_ingest_quarantines_and_counts_each_file_once(spark, tmp_path):
    from pyspark.sql import types as T

    from lakekit.streaming.commits import read_epochs
    from lakekit.streaming.ingest import csv_drops, start_ingest

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("fare", T.DoubleType())])
    land = tmp_path / "land"
    land.mkdir()
    # Made-up rows for the test, Latin-1 encoded, with one row whose fare is not a number.
    (land / "a.csv").write_bytes("id,name,fare\n1,José,10.5\n2,Zoë,not-a-number\n".encode("latin-1"))

    def run():
        rows = csv_drops(spark, str(land), schema, "ISO-8859-1")
        start_ingest(rows, str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "ck")).awaitTermination()

    run()
    (land / "b.csv").write_bytes("id,name,fare\n3,Ana,7.0\n".encode("latin-1"))
    run()
    got = sorted(tuple(r) for r in ingested(spark, str(tmp_path / "t"), schema).collect())
    assert got == [(1, "José", 10.5), (3, "Ana", 7.0)]
    assert read_epochs(spark, str(tmp_path / "q"), schema).count() == 1


def test_delivery_stream_statuses(spark, tmp_path):
    from lakekit.streaming.delivery import start_delivery

    def make_sender():
        def send(batch: pd.DataFrame) -> list:
            return [None if v % 2 else "refused" for v in batch["v"]]

        return send

    df = spark.range(1, 11).select(F.col("id").cast("string").alias("message_id"), F.col("id").alias("v"))
    land = str(tmp_path / "land")
    os.makedirs(land)
    _land(df.withColumn("d", F.col("v") % 3), land, "d")
    stream = spark.readStream.schema(df.schema).option("recursiveFileLookup", "true").parquet(land)
    start_delivery(stream, make_sender, "message_id", str(tmp_path / "s"), str(tmp_path / "ck"), concurrency=2, batch_size=3).awaitTermination()
    got = {r.message_id: (r.status, r.attempts) for r in delivery_status(spark, str(tmp_path / "s")).collect()}
    assert got == {str(i): ("delivered", 1) if i % 2 else ("failed", 3) for i in range(1, 11)}
