"""Keyed batch loads into a key-value target (items of string attributes).

Rows are turned into items (a key plus a map of attribute texts, NULLs
omitted), spread over tasks by key, and handed to a caller-given writer in
batches of bounded size from inside each task (``foreachPartition``).  The
writer must be idempotent (a put of an existing key replaces the item), so
a retried task or a rerun leaves the same items.

:class:`FileKeyValueTable` is a file-backed target: each batch is one
JSON-lines file named by the hash of its keys (a retried batch replaces
itself), and emptying the target starts a new generation folder rather than
deleting anything.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions.numbers import plain_number_text


def attribute_text(field: T.StructField) -> Column:
    """Text of a column as an item attribute: plain numbers, text unchanged."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType, T.DecimalType, T.IntegralType)):
        return plain_number_text(c)
    return c.cast("string")


def to_items(df: DataFrame, key: str) -> DataFrame:
    """(item_key, attributes): the key as text and a map of every other non-NULL column."""
    pairs = [F.struct(F.lit(f.name).alias("k"), attribute_text(f).alias("v")) for f in df.schema.fields if f.name != key]
    kept = F.filter(F.array(*pairs), lambda p: p["v"].isNotNull())
    return df.select(
        F.col(key).cast("string").alias("item_key"),
        F.map_from_entries(F.transform(kept, lambda p: F.struct(p["k"], p["v"]))).alias("attributes"),
    )


def write_keyed_batches(items: DataFrame, make_writer: Callable[[], Callable[[list[dict]], None]], batch_size: int = 20, tasks: int | None = None) -> None:
    """Put items through a writer in batches of at most ``batch_size``.

    ``make_writer`` is called once per task; its result receives lists of
    ``{"item_key": ..., "attributes": {...}}``.  ``tasks`` bounds the number
    of concurrent writers (the target's write capacity).
    """
    if tasks:
        items = items.repartition(tasks, "item_key")

    def run(rows):
        put = make_writer()
        batch = []
        for r in rows:
            batch.append({"item_key": r["item_key"], "attributes": dict(r["attributes"] or {})})
            if len(batch) >= batch_size:
                put(batch)
                batch = []
        if batch:
            put(batch)

    items.foreachPartition(run)


def _fs(root: str):
    """(file system, path) for a local path or a URI such as s3://bucket/prefix."""
    from pyarrow import fs

    if "://" in root:
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), root[len("file:"):] if root.startswith("file:") else root


class FileKeyValueTable:
    """A key-value target stored as JSON-lines batch files under ``root``.

    File access goes through ``pyarrow.fs``, so ``root`` may be a local path
    or a shared-storage URI reachable from every task.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _current_file(self, path: str) -> str:
        return f"{path}/CURRENT"

    def generation(self) -> str:
        filesystem, path = _fs(self.root)
        with filesystem.open_input_stream(self._current_file(path)) as fh:
            gen = fh.read().decode("utf-8").strip()
        return gen

    def truncate(self) -> None:
        """Empty the table, keeping it: later reads and writes use a fresh generation."""
        filesystem, path = _fs(self.root)
        gen_name = f"gen-{uuid.uuid4().hex}"
        filesystem.create_dir(f"{path}/{gen_name}", recursive=True)
        gen = f"{self.root}/{gen_name}"
        tmp = f"{path}/.CURRENT-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(tmp) as fh:
            fh.write(gen.encode("utf-8"))
        filesystem.move(tmp, self._current_file(path))

    def writer(self) -> Callable[[], Callable[[list[dict]], None]]:
        gen = self.generation()

        def make():
            filesystem, gen_path = _fs(gen)

            def put(batch: list[dict]) -> None:
                if len(batch) > 25:
                    raise ValueError("a batch holds at most 25 items")
                keys = "\n".join(sorted(item["item_key"] for item in batch))
                name = hashlib.sha1(keys.encode()).hexdigest()
                tmp = f"{gen_path}/.{name}.tmp"
                body = "".join(json.dumps(item, ensure_ascii=False) + "\n" for item in batch)
                with filesystem.open_output_stream(tmp) as fh:
                    fh.write(body.encode("utf-8"))
                filesystem.move(tmp, f"{gen_path}/{name}.json")

            return put

        return make

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored items, one per key (a key put twice keeps one copy)."""
        schema = "item_key string, attributes map<string,string>"
        raw = spark.read.schema(schema).json(self.generation())
        return raw.groupBy("item_key").agg(F.first("attributes").alias("attributes"))
