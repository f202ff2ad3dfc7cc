"""The prefix trie of conversations: which openings they share, and what sharing saves.

A turn becomes an id, a conversation a sequence of ids.  Sequences are dealt into ranges
of their order, so conversations with a common opening lie side by side.  A task pads the
sequences of its range to matrices, sorts them, and marks in every column where a row
leaves the opening of the row before: there a node starts.  Each node is a run of rows, so
one pass over a column's starts gives the figures of all nodes of that depth.

Only the openings shared by the last row of one range and the first of the next are nodes
of several ranges.  Their figures are sums over rows, and are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.llm.stages import written
from lakekit.llm.words import NOT_SPACE, text_bytes, word_spans

#: Turns in one range, on average, and columns of a padded matrix.
RANGE_TURNS, COLUMNS = 1_000_000, 32
RANGE = "shard int, conv array<long>, length array<int>, turns array<long>, words array<long>, first array<long>, last array<long>"
FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = "shard int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, opening binary, parent binary, ends string"
NOBODY = hashlib.sha256().hexdigest()


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, id, words) of every turn; ids are positive and only compared among turns that follow the same opening."""
    identity = F.greatest(F.shiftrightunsigned(F.xxhash64("role", "text"), 1), F.lit(1))
    filled = turns.select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                words = np.diff(word_spans(*text_bytes(part.column(3)), NOT_SPACE)[2])
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(words, pa.int64())], ["conv_id", "turn", "id", "words"])

    chosen = filled.select("conv_id", "turn", identity.alias("id"), "text")
    return chosen.mapInArrow(count, chosen.drop("text").withColumn("words", F.lit(0).cast("long")).schema)


def sorted_rows(lengths: np.ndarray, begins: np.ndarray, turns: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Order of the rows by their sequences, a shorter one before those that go on, then by id: from the last columns to the first."""
    order = np.argsort(ids, kind="stable")
    for left in range((lengths.max(initial=0) - 1) // COLUMNS * COLUMNS, -1, -COLUMNS):
        goes_on = lengths[order] > left
        some = order[goes_on]
        block = _padded(lengths[some], begins[some], turns, left)
        order = np.concatenate([order[~goes_on], some[np.lexsort(block.T[::-1])]])
    return order


def _padded(lengths: np.ndarray, begins: np.ndarray, turns: np.ndarray, left: int) -> np.ndarray:
    """Turns ``left`` and following of rows that reach that far, padded with zeros."""
    places = left + np.arange(COLUMNS)
    inside = places < lengths[:, None]
    return np.where(inside, turns[np.where(inside, begins[:, None] + places, 0)], 0)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each range: its conversations in order."""
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
    lengths = rows.column(2).value_lengths().to_numpy().astype(np.int64)
    begins, turns, words, ids = np.cumsum(lengths) - lengths, rows.column(2).flatten().to_numpy(), rows.column(3).flatten().to_numpy(), rows.column(1).to_numpy()
    order = sorted_rows(lengths, begins, turns, ids)
    places = np.repeat(begins[order] - np.cumsum(lengths[order]) + lengths[order], lengths[order]) + np.arange(len(turns))
    ends = [turns[begins[i] : begins[i] + lengths[i]] for i in (order[0], order[-1])]
    values = zip((ids[order], lengths[order], turns[places], words[places], *ends), (pa.int64(), pa.int32(), *[pa.int64()] * 4))
    yield pa.RecordBatch.from_arrays([rows.column(0).slice(0, 1), *(pa.array([v], pa.list_(kind)) for v, kind in values)], _names(RANGE))


def _common(a: Column, b: Column) -> Column:
    """Turns that two sequences share from the start; -1 if one is missing."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.when(a.isNull() | b.isNull(), -1).when(differs > 0, differs - 1).otherwise(F.size(a)).cast("long")


def _openings(turns: np.ndarray) -> list[bytes]:
    """A name for every opening of a sequence, the empty one included."""
    running, names = hashlib.blake2b(digest_size=16), []
    for turn in (b"", *(t.tobytes() for t in turns)):
        running.update(turn)
        names.append(running.copy().digest())
    return names


def shared_turns(lengths: np.ndarray, begins: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """How many turns each row of a sorted range shares with the row before it (the first: none)."""
    shared, left = np.zeros(len(lengths), dtype=np.int64), 0
    least = np.minimum(lengths[1:], lengths[:-1])
    equal = np.flatnonzero(least > 0) + 1
    while len(equal):
        own, before = (_padded(lengths[rows], begins[rows], turns, left) for rows in (equal, equal - 1))
        # From the first column that differs on, a row has left the opening of the row before.
        shared[equal] += COLUMNS - np.logical_or.accumulate(own != before, axis=1).sum(axis=1)
        left += COLUMNS
        equal = equal[(shared[equal] == left) & (least[equal - 1] > left)]
    shared[1:] = np.minimum(shared[1:], least)
    return shared


def _nodes(ids: np.ndarray, lengths: np.ndarray, turns: np.ndarray, words: np.ndarray, before: int, after: int) -> Iterator[list[pa.Array]]:
    """Figures of the nodes of one range, a depth at a time; it shares ``before`` and ``after`` turns with its neighbours.

    A row saves the words of the turns that it shares with the row before it.  In a
    subtree, that holds for every row but the one that begins it, from its top on.
    """
    begins, so_far = np.cumsum(lengths) - lengths, np.append(0, np.cumsum(words))
    shared = shared_turns(lengths, begins, turns)
    shared[0] = before
    spoken = lambda rows, depth: so_far[begins[rows] + np.maximum(depth, 0)] - so_far[begins[rows]]
    known = spoken(np.arange(len(ids)), shared)
    is_leaf = np.append(shared[1:], after) < lengths
    left, right = _openings(turns[: max(before, 0)]), _openings(turns[begins[-1] :][: max(after, 0)])
    texts, rows, above = ids.astype(str), np.arange(len(ids)), None
    for depth in range(int(lengths.max()) + 1):
        rows = rows[lengths[rows] >= depth]
        new = shared[rows] < depth
        new[0] = True
        starts = np.flatnonzero(new)
        heads = rows[starts]
        count = lambda values: np.add.reduceat(values.astype(np.int64), starts)
        convs, earlier = np.diff(np.append(starts, len(rows))), spoken(heads, depth - 1)
        saved = count(known[rows]) - convs * earlier + np.where(shared[heads] < depth, earlier - known[heads], 0)
        children = count((shared[rows] <= depth) & (lengths[rows] > depth))
        smallest = np.minimum.reduceat(ids[rows], starts)

        opening = np.full(len(heads), None)
        if depth <= before:
            opening[0] = left[depth]
        if depth <= after:
            opening[-1] = right[depth]
        # Those that end at a node are its first rows, by id.
        ended = [",".join(texts[h : h + n]) if n else "" for h, n in zip(heads.tolist(), count(lengths[rows] == depth).tolist())]
        digests = [None if o else hashlib.sha256(e.encode()).hexdigest() if e else NOBODY for o, e in zip(opening, ended)]
        if above:
            place = np.searchsorted(above[0], heads, side="right") - 1
            parent, parent_opening = above[1][place], above[2][place]
        else:
            parent, parent_opening = np.full(len(heads), None), np.full(len(heads), None)
        above = heads, smallest.astype(object), opening
        parent = np.where(parent_opening == None, parent, None)
        numbers = [np.full(len(heads), depth), smallest, parent, convs, children, count(is_leaf[rows]), saved]
        yield [*(pa.array(x, pa.int64()) for x in numbers), pa.array(digests, pa.string()), pa.array(opening, pa.binary()), pa.array(parent_opening, pa.binary()), pa.array([e if o else None for o, e in zip(opening, ended)], pa.string())]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each opening, over its texts in order, which may come in any number of rows."""
    opening, running = None, None
    finished = lambda: pa.RecordBatch.from_arrays([pa.array([opening], pa.binary()), pa.array([running.hexdigest()])], ["opening", "ends_sha256"])
    for batch in batches:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if name != opening:
                if running:
                    yield finished()
                opening, running = name, hashlib.sha256(text.encode())
            else:
                running.update(f",{text}".encode())
    if running:
        yield finished()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix trie of ``turns`` (conv_id, turn, role, text), one row each.

    A node stands for an opening that conversations share; ``conv_id`` is the smallest of
    them and names, with ``depth``, the node.  ``n_convs`` counts them, ``n_children`` the
    ways in which they go on, ``n_leaves`` the openings below that nobody continues.
    ``saved_tokens`` are the words that need not be processed again at and below the node if
    each opening is processed once, and ``ends_sha256`` is the digest of the ids of
    conversations that end here, in order and joined by commas.

    ``conversations`` may name conversations that have no turns; they end at the root.
    NULL roles and texts count as empty, turns with a NULL number come first, and rows
    that repeat a turn number are all kept, in an order that depends on what they say.
    Rows without a conversation are left out.  Without conversations there is no node.
    A conversation's turn ids must fit one task, its texts need not.
    """
    spark = turns.sparkSession
    said = F.sort_array(F.collect_list(F.struct("turn", "id", "words")))
    rows = _turns(turns).filter("conv_id IS NOT NULL").groupBy("conv_id").agg(said.alias("said"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long")).filter("conv_id IS NOT NULL").distinct()
        rows = rows.join(named, "conv_id", "full")
    part = lambda name: F.coalesce(F.col(f"said.{name}"), F.array().cast("array<long>"))
    rows = written(rows.select("conv_id", part("id").alias("turns"), part("words").alias("words")), "trie-rows")
    size = rows.agg(F.count("*").alias("n"), F.sum(F.size("turns")).alias("turns")).first()
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + size.n // 2000)
    dealt = rows.repartitionByRange(max(parts, -(-(size.turns or 0) // RANGE_TURNS)), "turns", "conv_id").select(F.spark_partition_id().alias("shard"), "conv_id", "turns", "words")
    ranges = written(dealt.mapInArrow(_pack, RANGE), "trie-ranges")
    # One row for about a million turns.
    beside = Window.orderBy("shard")
    around = ranges.select("shard", _common(F.lag("last").over(beside), F.col("first")).alias("before"), _common(F.col("last"), F.lead("first").over(beside)).alias("after"))
    around = spark.sparkContext.broadcast({r.shard: (r.before, r.after) for r in around.collect()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard = batch.column(0)[row].as_py()
                ids, lengths, turns, words = (batch.column(i)[row].values.to_numpy() for i in range(1, 5))
                for columns in _nodes(ids, lengths.astype(np.int64), turns, words, *around.value[shard]):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), shard), pa.int32()), *columns], _names(NODE))

    nodes = written(ranges.drop("first", "last").mapInArrow(run, NODE), "trie-nodes")
    split, whole = nodes.filter("opening IS NOT NULL"), nodes.filter("opening IS NULL")
    ends = split.filter("ends != ''").select("opening", "shard", "ends").repartition("opening").sortWithinPartitions("opening", "shard").mapInArrow(_digests, "opening binary, ends_sha256 string")
    joined = split.groupBy("depth", "opening").agg(F.min("conv_id").alias("conv_id"), F.min("parent").alias("parent"), *(F.sum(f).alias(f) for f in FIGURES))
    joined = written(joined.join(ends, "opening", "left").fillna(NOBODY, ["ends_sha256"]), "trie-joined")
    smallest = joined.select(F.col("opening").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # By range as well, so that no parent's children all meet in one task.
    nearby = split.select("shard", F.col("opening").alias("parent")).join(smallest, "parent")
    columns = ["conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256"]
    return (
        whole.filter("parent IS NULL").select(columns)
        .unionByName(whole.filter("parent IS NOT NULL").drop("parent_conv_id").join(nearby, ["shard", "parent"]).select(columns))
        .unionByName(joined.join(smallest, "parent", "left").select(columns))
    )
