"""Exact search for the vectors with the greatest inner products.

All vectors are indexed once: each shard becomes a KD-tree, split at medians of its
widest dimension, with a tight box around every node.  Queries come in waves of bounded
size.  A box bounds the inner product of a query with everything inside it, so a tree
is walked from its most promising node on, and nodes that cannot hold a better answer
are skipped.  The worst of a query's best answers so far goes with it from tree to
tree: the first trees are searched before all others to find a good one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.llm.stages import written
from lakekit.llm.vectors import finite, matrix
from lakekit.sources.tables import read_table

SCALE, NEAREST = 1024, 10
#: Bytes of vectors in one tree and in one wave of queries.
TREE_BYTES, WAVE_BYTES = 1 << 23, 1 << 25
#: Vectors in a leaf, queries that walk a tree together, and the share of trees searched first.
LEAF, TOGETHER, FIRST = 256, 256, 32
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def tree_ranges(count: int) -> list[tuple[int, int]]:
    """Rows of every node of a tree over ``count`` rows; node i has the children 2i + 1 and 2i + 2."""
    nodes, leaves = [(0, count)], max(1, -(-count // LEAF))
    for i in range(2 ** (leaves - 1).bit_length() - 1):
        start, end = nodes[i]
        middle = (start + end + 1) // 2
        nodes += [(start, middle), (middle, end)]
    return nodes


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and vectors in tree order, and the least and greatest values of every node."""
    order, nodes = np.argsort(ids, kind="stable"), tree_ranges(len(ids))
    low, high = np.empty((2, len(nodes), vectors.shape[1]))
    for i, (start, end) in enumerate(nodes):
        inside = vectors[order[start:end]]
        low[i], high[i] = inside.min(axis=0), inside.max(axis=0)
        if 2 * i + 2 < len(nodes):
            widest = np.argmax(high[i] - low[i])
            order[start:end] = order[start:end][np.argsort(inside[:, widest], kind="stable")]
    return ids[order], vectors[order], low, high


def _products(queries: np.ndarray, vectors: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products as whole numbers; those that a long can't hold become the nearest long."""
    if exact:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(queries).dot(whole(vectors).T), LEAST, MOST).astype(np.int64)


class Best:
    """The best answers so far to each of several queries, and what a new one must beat."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, score: np.ndarray, vec_id: np.ndarray, count: int):
        self.ids, self.vectors, self.score, self.vec_id, self.count = ids, vectors, score.copy(), vec_id.copy(), count
        self.found = np.empty((3, 0), dtype=np.int64)
        self.reach = np.abs(vectors).sum(axis=1).max(initial=0)

    def offer(self, some: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take what is good enough among the ``scores`` of the queries ``some`` with the vectors ``ids``."""
        least, last = self.score[some, None], self.vec_id[some, None]
        good = ((scores > least) | ((scores == least) & (ids <= last))) & (ids != self.ids[some, None])
        query, place = np.nonzero(good)
        found = np.hstack([self.found, [some[query], scores[query, place], ids[place]]])
        # The complement of a whole number falls as the number rises.
        found = found[:, np.lexsort((found[2], ~found[1], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, rank < self.count]
        full = found[:, rank == self.count - 1]
        self.score[full[0]], self.vec_id[full[0]] = full[1], full[2]

    def search(self, ids: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Walk one tree, most promising node first."""
        exact = self.reach * max(np.abs(low[0]).max(initial=0), np.abs(high[0]).max(initial=0)) < 2.0**53
        bounds = np.maximum(self.vectors, 0) @ high.T + np.minimum(self.vectors, 0) @ low.T if exact else np.full((len(self.ids), len(low)), np.inf)
        ranges, best = tree_ranges(len(ids)), bounds.max(axis=0)
        waiting = [(-best[0], 0)]
        while waiting:
            node = heapq.heappop(waiting)[1]
            some = np.flatnonzero(bounds[:, node] >= self.score)
            if not len(some):
                continue
            if 2 * node + 2 < len(ranges):
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(waiting, (-best[child], child))
            else:
                start, end = ranges[node]
                self.offer(some, ids[start:end], _products(self.vectors[some], vectors[start:end], exact))


def _trees(rows: DataFrame, width: int, shards: int) -> DataFrame:
    """Every shard of ``rows`` (vec_id, v) as KD-trees, one to a row."""
    size = max(LEAF, TREE_BYTES // (8 * width))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], 0
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                if held and number + len(part) > size:
                    yield packed(held)
                    held, number = [], 0
                held.append((part.column(0).to_numpy(), matrix(part.column(1), width)))
                number += len(part)
        if number:
            yield packed(held)

    def packed(held: list) -> pa.RecordBatch:
        tree = build_tree(*(np.concatenate(x) for x in zip(*held)))
        return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in tree], ["ids", "vectors", "low", "high"])

    return rows.repartition(shards).mapInArrow(build, "ids binary, vectors binary, low binary, high binary")


def greatest_products(vectors: DataFrame, is_query: Column, nearest: int = NEAREST, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row with ``is_query``, the rows with the greatest inner products.

    Entries count in whole steps of 1/1024, rounded down, so scores are exact; equal
    scores go to the smaller id.  A query is compared with every row of another id and
    has fewer than ``nearest`` answers only if there are no more such rows.

    Rows without an id, and vectors that are NULL or have NULL or non-finite entries,
    take no part.  Shorter vectors count as if they ended in zeros.  Rows that repeat an
    id are compared each for itself, but a repeated query is answered once, by its first
    vector in order.
    """
    steps = F.transform(F.col(vector_column).cast("array<double>"), lambda c: F.when(F.abs(c) < 1e300, c * SCALE).otherwise(c))
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), steps.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")).filter(finite(F.col("v")) & F.col("vec_id").isNotNull())
    # FLOOR gives longs, which can't hold every entry; the remainder leads to the same whole number.
    rows = rows.withColumn("v", F.transform("v", lambda c: c - F.pmod(c, F.lit(1.0))))
    about = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("queries"), F.max(F.size("v")).alias("width")).first()
    width = max(1, about.width or 0)
    spark = vectors.sparkSession
    least_shards = min(spark.sparkContext.defaultParallelism, 1 + about.n // (4 * LEAF))
    trees = written(_trees(rows.select("vec_id", "v"), width, max(least_shards, -(-about.n * 8 * width // TREE_BYTES))), "search-trees")
    waves = -(-about.queries * 8 * width // WAVE_BYTES)
    wave = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, waves)))
    queries = written(rows.filter("asks").groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("wave", wave), "search-queries")

    def search(some: DataFrame, sent) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            groups = [Best(*(x[i : i + TOGETHER] for x in sent.value), nearest) for i in range(0, len(sent.value[0]), TOGETHER)]
            for batch in batches:
                for row in range(len(batch)):
                    ids, *boxes = (np.frombuffer(c[row].as_buffer(), dtype=kind) for c, kind in zip(batch.columns, (np.int64, float, float, float)))
                    for group in groups:
                        group.search(ids, *(b.reshape(-1, width) for b in boxes))
            for group in groups:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (group.ids[group.found[0]], group.found[2], group.found[1])], ["query_id", "vec_id", "score"])

        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found = some.mapInArrow(run, "query_id long, vec_id long, score long")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest)

    answers = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for number in range(waves):
        asked = queries.filter(F.col("wave") == number).select("vec_id", "v").toArrow().combine_chunks()
        if not len(asked):
            continue
        ids, own = asked.column("vec_id").to_numpy(), matrix(pa.concat_arrays(asked.column("v").chunks), width)
        score, last = np.full(len(ids), LEAST), np.full(len(ids), MOST)
        early = search(trees.filter(F.pmod(F.xxhash64(F.substring("ids", 1, 64)), F.lit(FIRST)) == 0), spark.sparkContext.broadcast((ids, own, score, last)))
        place = {q: i for i, q in enumerate(ids.tolist())}
        for row in early.filter(F.col("rank") == nearest).collect():
            score[place[row.query_id]], last[place[row.query_id]] = row.score, row.vec_id
        found = written(search(trees, spark.sparkContext.broadcast((ids, own, score, last))), "search-answers")
        answers = answers.unionByName(found)
    return answers


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 rows of ``embeddings`` with the greatest inner products, for every hundredth id."""
    return greatest_products(read_table(spark, data_dir, "embeddings"), F.pmod("vec_id", F.lit(100)) == 0)
