"""Mixing sources to target weights in an even, repeatable order.

Each source's documents, shuffled by a hash of their ids, form one long line of
words that is cut into blocks of equal length.  A schedule decides which source
the next block comes from: multiples of the golden ratio, taken modulo one, fall
evenly into the sources' shares of the interval from 0 to 1, so every stretch of
the mix has nearly the target weights.  The n-th slot of a source takes its n-th
block; a source whose target exceeds its size starts over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.llm.stages import written
from lakekit.sources.tables import read_table

#: 2**64 divided by the golden ratio: steps of this size modulo 2**64 spread evenly.
GOLDEN_STEP = 0x9E3779B97F4A7C15
#: Groups of documents (by hash) and of slots within which positions are counted one by one.
GROUPS, SLOT_GROUP = 1024, 65_536


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words that the mix takes from each source.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and together
    get ``share`` times all words.  No target exceeds ``most`` times its source's
    size; what is above goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, active = {}, share * sum(sizes.values()), order
    while active:
        level = left / sum(weight[s] for s in active)
        full = [s for s in active if level * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: level * weight[s] for s in active}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        active = [s for s in active if s not in targets]
    return targets


def schedule(spark: SparkSession, shares: list[float], slots: int) -> DataFrame:
    """``(slot, source_no, rank)``: the source of every slot, and how many slots it had before."""
    bounds = np.minimum(np.cumsum(shares) / sum(shares), 1.0)
    edges = np.array([min(int(b * 2**64), 2**64 - 1) for b in bounds[:-1]], dtype=np.uint64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy().astype(np.uint64) * np.uint64(GOLDEN_STEP)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.searchsorted(edges, points, side="right"), pa.int64())], ["slot", "source_no"])

    drawn = spark.range(slots).mapInArrow(assign, "slot long, source_no long").withColumn("part", F.floor(F.col("slot") / SLOT_GROUP))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = drawn.groupBy("part", "source_no").count().select("part", "source_no", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("part", "source_no").orderBy("slot"))
    return drawn.withColumn("within", within).join(counts, ["part", "source_no"]).select("slot", "source_no", (F.col("before") + F.col("within") - 1).alias("rank"))


def word_lines(sizes: DataFrame) -> DataFrame:
    """Add ``start``: where each document begins in its source's shuffled line of words.

    Positions are summed inside groups of a source and then over the groups, so a
    source that holds most documents is still counted by many tasks.
    """
    shuffled = sizes.withColumn("order", F.xxhash64("doc_id", F.lit("mix"))).withColumn("part", F.pmod("order", F.lit(GROUPS)))
    up_to = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    parts = shuffled.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    parts = parts.select("source_no", "part", F.coalesce(F.sum("words").over(up_to("source_no").orderBy("part")), F.lit(0)).alias("before"))
    inside = F.coalesce(F.sum("size").over(up_to("source_no", "part").orderBy("order", "doc_id", "row")), F.lit(0))
    return shuffled.withColumn("inside", inside).join(parts, ["source_no", "part"]).withColumn("start", F.col("before") + F.col("inside")).drop("order", "part", "before", "inside")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, block_words: int = 4096) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and the mix itself.

    The first table has ``row`` (a number of its own for each row of ``docs``),
    ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``.  The second
    lists what to read, in the order of ``slot``: ``row``, ``from_word`` and
    ``to_word``.  A NULL text has no words; documents without words are never
    read.  The driver sees one row per source.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count("text", F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")
    sizes = written(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "source", words.alias("size")), "source-sizes")
    totals = {r.source: r.words for r in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = source_targets(totals, weights, share, most)
    rows = [(i, s, totals[s], float(targets[s]), round(targets[s])) for i, s in enumerate(targets)]
    sources = spark.createDataFrame(rows, "source_no long, name string, source_size long, target double, quota long")
    known = sizes.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    blocks = sum(-(-r[4] // block_words) for r in rows)

    def rounds(row_start):
        """Where a document lies in the words that its source gives, once for each time they are repeated."""
        repeats = F.sequence(F.lit(0), F.ceil(F.col("quota") / F.col("source_size")) - 1)
        return F.explode(F.transform(repeats, lambda i: row_start + i * F.col("source_size")))

    pieces = (
        word_lines(known.filter("size > 0 and quota > 0"))
        .withColumn("first", rounds(F.col("start")))
        .withColumn("last", F.least(F.col("first") + F.col("size"), F.col("quota")))
        .filter("first < last")
        .withColumn("rank", F.explode(F.sequence(F.floor(F.col("first") / block_words), F.floor((F.col("last") - 1) / block_words))))
        .select(
            "source_no",
            "rank",
            "row",
            (F.greatest("first", F.col("rank") * block_words) - F.col("first")).alias("from_word"),
            (F.least("last", (F.col("rank") + 1) * block_words) - F.col("first")).alias("to_word"),
        )
    )
    slots = schedule(spark, [r[4] for r in rows], blocks) if blocks else spark.createDataFrame([], "slot long, source_no long, rank long")
    # The schedule may end a few slots before a source's last blocks; those follow at the end.
    mix = pieces.join(slots, ["source_no", "rank"], "left").select(F.coalesce("slot", blocks + F.col("rank")).alias("slot"), "row", "from_word", "to_word")
    return known.drop("source_no", "quota"), mix


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes from it."""
    known, mix = mix_sources(docs)
    taken = mix.groupBy("row").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return known.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all ``documents`` at weights 5, 2 and 1 by source in turn."""
    return mixed_documents(read_table(spark, data_dir, "documents"))
