"""Finding and removing benchmark passages in training documents.

Benchmark items and documents are normalised to lower-case words.  Every run of
``window`` words of an item goes into a hash set that is sent to all tasks; each
document is scanned once, and a hit counts only after its words have been
compared with the item's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakekit.llm.stages import whole_row, written
from lakekit.llm.words import ALPHANUMERIC, LOWER, slices, text_bytes, window_hashes, word_hashes, word_spans
from lakekit.sources.tables import read_table

WINDOW = 13
#: Most windows sent to the tasks at once, about 200 bytes each. A larger benchmark is searched in parts.
MAX_WINDOWS = 500_000



def _row_and(docs: DataFrame, others: str) -> StructType:
    """A schema of the whole row of ``docs`` as a struct, and other columns."""
    return StructType([*docs.select(whole_row(docs)).schema, *StructType.fromDDL(others)])


def _words(column: pa.Array):
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, firsts = word_spans(data, offsets, ALPHANUMERIC)
    return data, starts, ends, firsts


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``(words, length, items)``: each distinct window of the items, blank-joined, and the items that have it.

    An item with fewer words is one window; an item without words or with a NULL
    text has none.  Items with a NULL id go by an empty name.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, starts, ends, firsts = _words(part.column(1))
                whole = data.tobytes()
                for i, item in enumerate(part.column(0).to_pylist()):
                    words = [whole[a:b].decode(errors="replace") for a, b in zip(starts[firsts[i] : firsts[i + 1]], ends[firsts[i] : firsts[i + 1]])]
                    length = min(window, len(words))
                    found = [" ".join(words[k : k + length]) for k in range(len(words) - length + 1)] if words else []
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([length] * len(found), pa.int32()), pa.array([item] * len(found), pa.string())], ["words", "length", "item"])

    chosen = benchmark.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("item"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(run, "words string, length int, item string").groupBy("words", "length").agg(F.sort_array(F.collect_set("item")).alias("items"))


class WindowSet:
    """Benchmark windows, ready to be looked up in the words of many texts."""

    def __init__(self, rows: list):
        self.items = {r["words"].encode(): r["items"] for r in rows}
        self.hashes: dict[int, np.ndarray] = {}
        for length in {r["length"] for r in rows}:
            texts = [r["words"] for r in rows if r["length"] == length]
            data, starts, ends, firsts = _words(pa.array(texts, pa.string()))
            self.hashes[length] = np.sort(window_hashes(word_hashes(data, starts, ends), length)[firsts[:-1]])

    def find(self, column: pa.Array) -> list[list]:
        """For each text: first words, lengths and items of all windows that occur in it."""
        data, starts, ends, firsts = _words(column)
        names = word_hashes(data, starts, ends)
        found: list[list] = [[[], [], set()] for _ in range(len(column))]
        for length, known in self.hashes.items():
            runs = window_hashes(names, length)
            filter_bits = max(16, len(known).bit_length() + 4)
            maybe = np.zeros(1 << filter_bits, dtype=bool)
            maybe[known >> np.uint64(64 - filter_bits)] = True
            places = np.flatnonzero(maybe[runs >> np.uint64(64 - filter_bits)])
            places = places[known[np.minimum(np.searchsorted(known, runs[places]), len(known) - 1)] == runs[places]]
            texts = np.searchsorted(firsts, places, side="right") - 1
            for place, text in zip(places.tolist(), texts.tolist()):
                if place + length <= firsts[text + 1]:
                    words = b" ".join(data[starts[k] : ends[k]].tobytes() for k in range(place, place + length))
                    if items := self.items.get(words):
                        found[text][0].append(place - int(firsts[text]))
                        found[text][1].append(length)
                        found[text][2].update(items)
        return found


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_column: str = "text", max_windows: int = MAX_WINDOWS) -> DataFrame:
    """``row`` (the whole input row as a struct) with ``starts``, ``lengths`` and ``items`` of the benchmark windows in it.

    The number of windows is counted before they are sent out; above
    ``max_windows`` the documents are searched in several passes, each with a part
    of the set, and the finds are put together.
    """
    spark = docs.sparkSession
    windows = written(benchmark_windows(benchmark, window), "benchmark-windows")
    parts = max(1, -(-windows.count() // max_windows))
    none = (F.array().cast(kind).alias(name) for name, kind in (("starts", "array<int>"), ("lengths", "array<int>"), ("items", "array<string>")))
    found = docs.select(whole_row(docs), *none)
    for part in range(parts):
        known = spark.sparkContext.broadcast(windows.filter(F.pmod(F.xxhash64("words"), F.lit(parts)) == part).collect())

        def run(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            windows = WindowSet(known.value)
            for batch in batches:
                texts = pa.RecordBatch.from_arrays([pc.struct_field(batch.column(0), text_column)], ["text"])
                start = 0
                for some in slices(texts, "text"):
                    rows = batch.slice(start, some.num_rows)
                    start += some.num_rows
                    new = windows.find(some.column(0))
                    columns = [
                        pa.array([old + list(x[k]) for old, x in zip(rows.column(k + 1).to_pylist(), new)], kind)
                        for k, kind in enumerate((pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.string())))
                    ]
                    yield pa.RecordBatch.from_arrays([rows.column(0), *columns], ["row", "starts", "lengths", "items"])

        found = found.mapInArrow(run, _row_and(docs, "starts array<int>, lengths array<int>, items array<string>"))
        if part + 1 < parts:
            found = written(found, "benchmark-hits")
    return found


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text", per_hit: int = 20, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """``row`` with its word count, the words inside benchmark windows, the items found, and ``contaminated``.

    A document is contaminated when it has a hit and at least one word in
    ``per_hit`` is inside one.  A NULL text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([pc.struct_field(batch.column(0), text_column)], ["text"])
            counts = [n for part in slices(texts, "text") for n in np.diff(_words(part.column(0))[3]).tolist()]
            hits, items = [], []
            for total, starts, lengths, names in zip(counts, *(batch.column(k).to_pylist() for k in (1, 2, 3))):
                inside = np.zeros(total + 1, dtype=np.int64)
                if starts:
                    np.add.at(inside, starts, 1)
                    np.add.at(inside, np.add(starts, lengths), -1)
                hits.append(int((np.cumsum(inside) > 0).sum()))
                items.append(sorted(set(names)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(hits, pa.int64()), pa.array(items, pa.list_(pa.string()))], ["row", "n_words", "n_hit", "items"])

    found = find_contamination(docs, benchmark, window, text_column, max_windows)
    counted = found.mapInArrow(run, _row_and(docs, "n_words long, n_hit long, items array<string>"))
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (per_hit * F.col("n_hit") >= F.col("n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without its contaminated documents; the others stay unchanged."""
    return contamination_report(docs, benchmark).filter("not contaminated").select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark hits of every row of ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    report = contamination_report(docs, read_table(spark, data_dir, "benchmark"))
    return report.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )
