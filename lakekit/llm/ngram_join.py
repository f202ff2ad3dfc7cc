"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Two documents are linked when their sets of n-grams overlap enough.  All sets are put in
one order, n-grams of rare classes first, where frequencies are counted over a fixed number
of classes.  The first n-grams of a set, its *prefix*, then hold the first one that it
shares with any set it is linked to, and all n-grams before that are not shared.

N-grams of rare classes are indexed one by one.  Frequent ones would bring together many
unrelated documents.  Sets that share no rare n-gram must share nearly all others, so
somewhere in a longer prefix two frequent ones follow each other in both sets; these pairs
are indexed instead.

Every index entry knows how many n-grams of its set can't be shared if the entry is the
first common one.  That limits the size of the sets it can be linked to (its *room*) and
what the two may differ in altogether (their *slacks* must not add up to less than zero).
In a large group of documents that each differ from the others by more than is allowed, no
entry has room for a set of its own size, and nothing has to be compared.

The others are compared with one pivot of each entry at a time, and those already
connected not at all.  Sizes and short outlines rule out most pairs: the bits in which two outlines
differ are a lower bound for the n-grams that only one set has.  The texts of the rest are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.stages import whole_row, written
from lakekit.llm.words import LOWER, NOT_SPACE, U64, combine, mix, slices, text_bytes, window_hashes, word_hashes, word_spans
from lakekit.sources.tables import read_table

GRAM, PERCENT = 4, 85
#: Classes of n-grams, and how many times the mean a class must have to count as frequent.
CLASSES, FREQUENT = 1 << 18, 8
PIVOT_ROUNDS = 2
#: From this percentage on, linked sets without a common rare n-gram have two frequent ones that follow each other in both.
PAIRED = 75
#: Bits of a set's outline; each tells whether an odd number of its n-grams fall there.
OUTLINE = 1024


def gram_sets(column: pa.Array, size: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text, as text numbers and hashes in order; a shorter text is one n-gram."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, firsts = word_spans(data, offsets, NOT_SPACE)
    words = word_hashes(data, starts, ends)
    texts = np.repeat(np.arange(len(column)), np.diff(firsts))
    found = []
    for length in range(1, size + 1):
        grams = window_hashes(words, length)
        place = np.arange(len(grams))
        whole = firsts[texts[place] + 1] - firsts[texts[place]]
        chosen = (whole >= size if length == size else whole == length) & (place + length <= firsts[texts[place] + 1])
        found.append((texts[place][chosen], combine(grams[chosen], np.full(chosen.sum(), length, dtype=U64))))
    texts, grams = map(np.concatenate, zip(*found))
    order = np.lexsort((grams, texts))
    texts, grams = texts[order], grams[order]
    new = np.append(True, (texts[1:] != texts[:-1]) | (grams[1:] != grams[:-1]))[: len(texts)]
    return texts[new], grams[new]


def _class_counts(docs: DataFrame, size: int) -> np.ndarray:
    """In how many documents the n-grams of each class occur, added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount((gram_sets(part.column(0), size)[1] & U64(CLASSES - 1)).astype(np.int64), minlength=CLASSES)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())], ["class", "n"])

    counts = np.zeros(CLASSES, dtype=np.int64)
    totals = docs.select("text").mapInArrow(count, "class int, n long").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    counts[totals["class"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _entries(texts: np.ndarray, grams: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Text, key, room and slack of the index entries: rare n-grams of each prefix, and neighbours among the frequent ones.

    Linked sets of n and m n-grams share ``percent * (n + m) / (100 + percent)``.  If ``apart`` of
    the n can't be shared, m is at most ``(100 * n - (100 + percent) * apart) / percent``.  Slacks count
    in thirds, as among frequent n-grams only every third one is sure to differ.
    """
    weight = counts[(grams & U64(CLASSES - 1)).astype(np.int64)]
    frequent = weight > FREQUENT * max(1, counts.mean()) if percent >= PAIRED else np.zeros(len(grams), dtype=bool)
    order = np.lexsort((grams, weight, frequent, texts))
    texts, grams, frequent = texts[order], grams[order], frequent[order]
    first = np.flatnonzero(np.append(True, texts[1:] != texts[:-1]))[: len(texts)]
    sizes = np.diff(np.append(first, len(texts)))
    rank = np.arange(len(texts)) - np.repeat(first, sizes)
    rare = np.repeat(np.add.reduceat(~frequent, first, dtype=np.int64) if len(first) else first, sizes)
    sizes = np.repeat(sizes, sizes)
    room = (100 * sizes - (100 + percent) * np.where(frequent, rare, rank)) // percent
    slack = 3 * (100 - percent) * sizes - (100 + percent) * np.where(frequent, 3 * rare + np.maximum(rank - rare - 1, 0), 3 * rank)
    # The other set is not smaller than ``percent`` of this one, and not larger than the room.
    chosen = (100 * room >= percent * sizes) & (slack + 3 * (100 - percent) * room >= 0) & (~frequent | (rank > rare))
    keys = np.where(frequent, combine(np.roll(grams, 1), grams), grams)
    return texts[chosen], keys[chosen], room[chosen], slack[chosen]


def _outlines(texts: np.ndarray, grams: np.ndarray, count: int) -> pa.Array:
    """The parity of the number of n-grams at each bit, as lists of 64-bit numbers."""
    places = texts * OUTLINE + (grams >> U64(40)).astype(np.int64) % OUTLINE
    odd = (np.bincount(places, minlength=count * OUTLINE) & 1).astype(np.uint8)
    bits = np.packbits(odd).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * (OUTLINE // 64), pa.int32()), pa.array(bits, pa.int64()))


def _linked(pairs: DataFrame, outlines: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of sets whose overlap is large enough; ``outlines`` names a document of ``docs`` for each set."""
    about = lambda name: outlines.select(F.col("digest").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("outline").alias(f"outline_{name}"))
    apart = F.aggregate(F.zip_with("outline_a", "outline_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    both = F.col("n_a") + F.col("n_b")
    # With d n-grams in one set only, the sets share (both - d) / 2 of (both + d) / 2.
    possible = (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (100 * (both - apart) >= percent * (both + apart))
    pairs = written(pairs.join(about("a"), "a").join(about("b"), "b").filter(possible).select("a", "b"), "near-copy-pairs")
    spread = pairs.withColumn("part", F.pmod("b", F.lit(16)))
    both = spread.select("a", "part", "b").unionByName(spread.select("a", "part", F.lit(None).cast("long").alias("b")).distinct())
    # The pivot's own row has no b.
    places = both.join(outlines.select("digest", "key"), F.coalesce("b", "a") == F.col("digest")).groupBy("key").agg(F.collect_list(F.struct("a", "part", "b")).alias("places"))
    rows = docs.select("key", "text").join(places, "key").withColumn("place", F.explode("places")).select("place.a", "place.part", "place.b", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot = None
        for batch in batches:
            for part in slices(batch, "text"):
                owners, grams = gram_sets(part.column(3), size)
                bounds = np.searchsorted(owners, np.arange(len(part) + 1))
                found = []
                for i, (a, b) in enumerate(zip(part.column(0).to_pylist(), part.column(2).to_pylist())):
                    own = grams[bounds[i] : bounds[i + 1]]
                    if b is None:
                        pivot = own
                    else:
                        shared = len(np.intersect1d(pivot, own, assume_unique=True))
                        if 100 * shared >= percent * (len(pivot) + len(own) - shared):
                            found.append((a, b))
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    ordered = rows.repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
    return ordered.mapInArrow(compare, "a long, b long")


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels (digest, label) after links: every set gets the lowest label that it can reach."""
    edges = links.join(labels.select(F.col("digest").alias("a"), F.col("label").alias("x")), "a").join(labels.select(F.col("digest").alias("b"), F.col("label").alias("y")), "b")
    edges = written(edges.filter("x != y").select(F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y"))))).select("col.*").distinct(), "near-copy-links")
    best = written(edges.groupBy("x").agg(F.least("x", F.min("y")).alias("low")), "near-copy-labels")
    while True:
        # A label takes the lowest one among its neighbours', and then the one that this has taken itself.
        near = edges.join(best.select(F.col("x").alias("y"), "low"), "y").groupBy("x").agg(F.min("low").alias("near"))
        step = best.join(near, "x").select("x", "low", F.least("low", "near").alias("next"))
        jump = best.select(F.col("x").alias("next"), F.col("low").alias("far"))
        after = written(step.join(jump, "next", "left").select("x", F.least("next", "far").alias("low"), (F.least("next", "far") != F.col("low")).alias("moved")), "near-copy-labels")
        best = after.select("x", "low")
        if after.filter("moved").isEmpty():
            break
    return written(labels.join(best.withColumnRenamed("x", "label"), "label", "left").select("digest", F.coalesce("low", "label").alias("label")), "near-copy-labels")


def _key(id_column: str, text_column: str) -> Column:
    return F.xxhash64(F.col(id_column), F.col(text_column))


def _components(docs: DataFrame, size: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """``key``, ``doc_id``, ``n_shingles`` and component ``label`` of every row; copies are joined first and compared once."""
    chosen = docs.select(_key(id_column, text_column).alias("key"), F.coalesce(text_column, F.lit("")).alias("text"), F.col(id_column).cast("long").alias("doc_id"))
    counts = docs.sparkSession.sparkContext.broadcast(_class_counts(chosen, size))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, grams = gram_sets(part.column(1), size)
                first = np.searchsorted(texts, np.arange(len(part) + 1))
                digests = np.diff(np.append(U64(0), np.cumsum(mix(grams)))[first]).view(np.int64)
                owners, keys, room, slack = _entries(texts, grams, counts.value, percent)
                offsets = pa.array(np.searchsorted(owners, np.arange(len(part) + 1)), pa.int32())
                entries = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(keys.view(np.int64)), pa.array(room), pa.array(slack)], ["entry", "room", "slack"]))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(np.diff(first), pa.int64()), pa.array(digests, pa.int64()), entries, _outlines(texts, grams, len(part))], ["key", "doc_id", "n_shingles", "digest", "entries", "outline"])

    indexed = written(chosen.mapInArrow(index, "key long, doc_id long, n_shingles long, digest long, entries array<struct<entry:long,room:long,slack:long>>, outline array<long>"), "near-copy-index")
    members = indexed.drop("entries", "outline")
    sets = indexed.filter("n_shingles > 0").groupBy("digest").agg(F.min("key").alias("key"))
    entries = indexed.join(sets, ["digest", "key"], "left_semi").dropDuplicates(["digest"]).select("digest", F.col("n_shingles").alias("n"), F.inline("entries"))
    # The smaller of two linked sets has room for one of its own size.
    shared = entries.groupBy("entry").agg(F.count("*").alias("sets"), F.max(F.when(F.col("room") >= F.col("n"), F.col("room"))).alias("most")).filter("sets > 1 AND most IS NOT NULL")
    shared = written(entries.join(shared.select("entry", "most"), "entry").filter("n <= most").drop("most"), "near-copy-entries")
    labels = written(shared.select("digest").distinct().withColumn("label", F.col("digest")), "near-copy-labels")
    outlines = indexed.select("key", "digest", "n_shingles", "outline").join(sets, ["digest", "key"], "left_semi").dropDuplicates(["digest"])
    outlines = written(outlines.join(labels.select("digest"), "digest", "left_semi"), "near-copy-outlines")

    def apart() -> DataFrame:
        """Entries whose sets are not all connected yet."""
        known = shared.join(labels, "digest")
        return known.join(known.groupBy("entry").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high").select("entry"), "entry")

    fits = "label != _label AND n <= _room AND slack + _slack >= 0"
    for number in range(PIVOT_ROUNDS):
        left = written(apart(), "near-copy-apart")
        # The first pivot is the set that is most like the others: it has the fewest rare n-grams.
        order = F.struct((F.xxhash64("digest", F.lit(number)) if number else -F.col("slack")).alias("order"), *(F.col(c).alias(f"_{c}") for c in ("digest", "label", "n", "room", "slack")))
        pivots = left.filter("room >= n").groupBy("entry").agg(F.min(order).alias("pivot")).select("entry", "pivot.*")
        pairs = left.join(pivots, "entry").filter(f"{fits} AND _n <= room").select(F.col("_digest").alias("a"), F.col("digest").alias("b")).distinct()
        labels = _joined(labels, _linked(pairs, outlines, chosen, size, percent))
    left = written(apart(), "near-copy-apart")
    smaller = left.filter("room >= n").select("entry", *(F.col(c).alias(f"_{c}") for c in ("digest", "label", "n", "room", "slack")))
    pairs = left.join(smaller, "entry").filter(f"{fits} AND _n <= room AND (_n < n OR _n = n AND _digest < digest)").select(F.col("_digest").alias("a"), F.col("digest").alias("b")).distinct()
    labels = _joined(labels, _linked(pairs, outlines, chosen, size, percent))

    return members.join(labels, "digest", "left").select("key", "doc_id", "n_shingles", F.coalesce("label", "digest").alias("label"))


def near_copies(docs: DataFrame, size: int = GRAM, percent: int = PERCENT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked when ``100 * shared >= percent * union`` of their
    distinct ``size``-word shingles, lower-cased in A-Z; ``component_id`` is the
    smallest id that links reach.  Documents without words link with nothing and
    form a component of their own.  Rows without an id take part in links; their
    component is NULL if no member has an id.  Rows that repeat an id are
    documents of their own.
    """
    grouped = _components(docs, size, percent, id_column, text_column)
    lowest = grouped.filter("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("lowest"))
    component = F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id"))
    return grouped.join(lowest, "label", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    Documents without words are all kept, but rows equal in id and text count as one.
    """
    grouped = _components(docs, size, percent, id_column, text_column)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("first")
    kept = grouped.filter("n_shingles > 0").groupBy("label").agg(first).select("first.key").unionByName(grouped.filter("n_shingles = 0").select("key").distinct())
    rows = docs.select(_key(id_column, text_column).alias("key"), whole_row(docs))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every row of ``documents``."""
    return near_copies(read_table(spark, data_dir, "documents"))
