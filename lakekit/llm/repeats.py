"""Finding every repeated window of a corpus without listing all windows.

Texts are sequences of units (words or bytes).  The question is which windows of
``W`` consecutive units also occur elsewhere.  A parser names landmarks: stretches
whose place depends only on the units around them, so equal windows hold equal
landmarks.  Each window belongs to one landmark inside it, and neighbouring
windows mostly share theirs; they form a *run*.

1. Every run is sent once, by its landmark: equal runs settle all their windows,
   and a landmark that occurs once settles that nothing repeats.
2. Only where equal landmarks lie in different runs, the single windows of those
   runs are compared the same way.

Runs that repeat inside one task are settled there and sent on once, so a passage
that a third of all texts share puts no load on a single task.

Answers name places and not contents, so a text is parsed for landmarks once, and the
last pass only marks ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.llm.stages import written
from lakekit.llm.words import U64, combine, mix, slices

#: Runs that a task compares and sends on at a time; its memory grows with them.
FLUSH = 1 << 18
#: Parts in which a task sorts what it received, one after the other.
PARTS = 8
#: Bytes of text worked on at a time: the arrays over them stay in a core's cache.
SLICE = 1 << 16
#: A span packs the tag of its text, the first window and the number of windows.
TAG_BITS, COUNT_BITS = 23, 9
MESSAGE = "bucket int, landmarks array<int>, contents array<long>, keys array<long>, spans array<long>"
REPLY = "bucket int, settled_keys array<long>, settled array<long>, unclear_keys array<long>, unclear array<long>"
ANSWER = "key long, settled array<long>, unclear array<long>"


@dataclass
class Landmarks:
    """The windows of several texts and the landmarks in them, both in order.

    ``windows`` names the content of the window at each unit (those that cross
    into the next text are ignored).  ``firsts`` holds the index of each text's
    first unit and the total.  A landmark spans units ``starts`` to ``ends``;
    neither decreases.
    """

    windows: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    names: np.ndarray


@dataclass
class Runs:
    """Runs of windows: landmark and content names, first and last window, and text of each."""

    landmarks: np.ndarray
    contents: np.ndarray
    first: np.ndarray
    last: np.ndarray
    texts: np.ndarray


def _lowest(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Index of the lowest value in each range ``start`` to ``end`` (not empty); the first of equal ones."""
    best, width = np.arange(len(values)), 1
    out = np.zeros(len(start), dtype=np.int64)
    length = end - start
    while len(values):
        some = np.flatnonzero((length >= width) & (length < 2 * width))
        a, b = best[start[some]], best[end[some] - width]
        out[some] = np.where(values[b] < values[a], b, a)
        if 2 * width > length.max(initial=0):
            break
        a, b = best[:-width], best[width:]
        best = np.where(values[b] < values[a], b, a)
        width *= 2
    return out


def window_runs(marks: Landmarks, window: int) -> Runs:
    """Give every window the landmark inside it whose scrambled name is lowest, and join neighbours that share it.

    A window without a landmark is a run of its own, named by its content.
    """
    sizes = np.diff(marks.firsts)
    begin = marks.firsts[:-1][sizes >= window]
    end = marks.firsts[1:][sizes >= window] - window + 1
    cut = np.zeros(marks.firsts[-1] + 2, dtype=bool)
    for places in (begin, end, marks.starts + 1, marks.ends - window):
        cut[places[places >= 0]] = True
    cuts = np.flatnonzero(cut)
    inside = np.searchsorted(begin, cuts, side="right") - 1
    valid = (inside >= 0) & (cuts < end[np.maximum(inside, 0)]) if len(begin) else np.zeros(len(cuts), dtype=bool)
    starts = cuts[valid]
    stops = np.append(cuts[1:], 0)[np.flatnonzero(valid)]
    a, b = np.searchsorted(marks.starts, starts), np.searchsorted(marks.ends, starts + window, side="right")
    held = a < b
    chosen = np.full(len(starts), -1)
    chosen[held] = _lowest(mix(marks.names), a[held], b[held])
    joined = np.zeros(len(starts), dtype=bool)
    joined[1:] = held[1:] & (chosen[1:] == chosen[:-1]) & (starts[1:] == stops[:-1])
    heads = np.flatnonzero(~joined)
    first, last, chosen = starts[heads], stops[np.append(heads[1:], len(starts)) - 1] - 1 if len(heads) else heads, chosen[heads]
    alone = np.flatnonzero(chosen < 0)
    if len(alone):
        counts = last[alone] - first[alone] + 1
        each = np.repeat(first[alone] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        keep = chosen >= 0
        first, last = np.concatenate([first[keep], each]), np.concatenate([last[keep], each])
        chosen = np.concatenate([chosen[keep], np.full(len(each), -1)])
    contents = combine(combine(marks.windows[first], marks.windows[last]), (last - first).astype(U64))
    names = np.where(chosen >= 0, mix(marks.names)[chosen] if len(marks.names) else contents, contents)
    return Runs(names, contents, first, last, np.searchsorted(marks.firsts, first, side="right") - 1)


def _lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values, kind))


def _packed(bucket: np.ndarray, columns: list[np.ndarray | None], kinds: list[pa.DataType], by: int) -> list[pa.Array]:
    """One row for each bucket, with lists of the values that go there in order of column ``by``; None gives NULL lists."""
    order = np.lexsort((columns[by], bucket))
    bucket = bucket[order]
    ends = np.append(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, len(bucket)) if len(bucket) else np.zeros(0, dtype=np.int64)
    lists = [pa.nulls(len(ends), pa.list_(kind)) if c is None else _lists(c[order], ends, kind) for c, kind in zip(columns, kinds)]
    return [pa.array(bucket[ends - 1], pa.int32()), *lists]


def _bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(keys.astype(U64)) % U64(buckets)).astype(np.int32)


def _compared(keys: np.ndarray, heads: np.ndarray, earlier: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which rows repeat another of their group, and which must stand for the group elsewhere.

    Groups start at ``heads`` and are ordered by key.  With ``earlier``, all rows of the
    smallest key stand for the group, as none of them is settled yet; otherwise one does.
    """
    counts = np.diff(np.append(heads, len(keys)))
    if earlier:
        repeated = keys > np.repeat(keys[heads], counts)
        return repeated, ~repeated
    standing = np.zeros(len(keys), dtype=bool)
    standing[heads] = True
    return np.repeat(counts > 1, counts), standing


def _messages(landmarks: np.ndarray, contents: np.ndarray, keys: np.ndarray, spans: np.ndarray, buckets: int, earlier: bool, single: bool = False) -> pa.RecordBatch:
    """Settle what repeats among these runs, and pack what stands for each content for the others to see."""
    order = np.lexsort((keys, contents))
    landmarks, contents, keys, spans = landmarks[order], contents[order], keys[order], spans[order]
    heads = np.flatnonzero(np.append(True, contents[1:] != contents[:-1])) if len(order) else order
    settled, standing = _compared(keys, heads, earlier)
    known_keys, known = keys[settled], spans[settled]
    landmarks, contents, keys, spans = landmarks[standing], contents[standing], keys[standing], spans[standing]
    bucket = ((landmarks >> U64(32)) % U64(buckets)).astype(np.int32)
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    # Single windows are compared by content alone, so their landmarks are left out.
    names = np.zeros(len(keys), dtype=np.int32) if single else landmarks.astype(np.uint32).view(np.int32)
    seen = _packed(bucket, [names, contents.view(np.int64), keys, spans], kinds, 2)
    answered = _packed(_bucket_of(known_keys, buckets), [None, None, known_keys, known], kinds, 2)
    return pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(seen, answered)], ["bucket", "landmarks", "contents", "keys", "spans"])


def _match(batches: Iterator[pa.RecordBatch], buckets: int, earlier: bool, single: bool) -> Iterator[pa.RecordBatch]:
    """Compare the runs of one partition by landmark and content, and answer the texts that have a repeat.

    What is settled already is passed on as it comes.
    """
    seen, names = [], ["bucket", "settled_keys", "settled", "unclear_keys", "unclear"]
    for batch in batches:
        # Rows of one batch hold long lists, so a few are taken at a time.
        for start in range(0, len(batch), 256):
            some = batch.slice(start, 256)
            seen_rows = some.column(1).is_valid()
            for final, b in ((False, some.filter(seen_rows)), (True, some.filter(pc.invert(seen_rows)))):
                if not len(b):
                    continue
                if final:
                    none = pa.nulls(len(b), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([b.column(0), b.column(3), b.column(4), none, none], names)
                else:
                    flat = [b.column(k).flatten().to_numpy(zero_copy_only=False) for k in range(1, 5)]
                    bucket = np.repeat(b.column(0).to_numpy(), b.column(3).value_lengths().to_numpy())
                    marks = flat[0] if single else flat[0].view(np.uint32).astype(np.int64) + (bucket.astype(np.int64) << 32)
                    seen.append([marks, *flat[1:]])
    settled_keys, settled, unclear_keys, unclear = [], [], [], []
    if seen:
        received = [np.concatenate([part.pop(0) for part in seen]) for _ in range(4)]
        chosen_by = (received[1 if single else 0] & (PARTS - 1)).astype(np.int8)
        for number in range(PARTS):
            own = np.flatnonzero(chosen_by == number)
            if not len(own):
                continue
            marks, contents, keys, spans = (column[own] for column in received)
            order = np.lexsort((keys, contents) if single else (keys, contents, marks))
            contents, keys, spans = contents[order], keys[order], spans[order]
            new = np.append(True, contents[1:] != contents[:-1])
            if not single:
                marks = marks[order]
                new_mark = np.append(True, marks[1:] != marks[:-1])
                new |= new_mark
            repeated, standing = _compared(keys, np.flatnonzero(new), earlier)
            settled_keys.append(keys[repeated])
            settled.append(spans[repeated])
            if not single:
                group = np.cumsum(new_mark) - 1
                ask = standing & (np.bincount(group[new])[group] > 1)
                unclear_keys.append(keys[ask])
                unclear.append(spans[ask])
        del received, chosen_by
    for place, (keys, values) in enumerate(((settled_keys, settled), (unclear_keys, unclear))):
        if keys:
            columns: list = [None] * 4
            columns[2 * place : 2 * place + 2] = np.concatenate(keys), np.concatenate(values)
            kinds = [pa.int64()] * 4
            packed = _packed(_bucket_of(columns[2 * place], buckets), columns, kinds, 2 * place)
            yield pa.RecordBatch.from_arrays(packed, names)
    # The worker process goes on to other tasks.
    pa.default_memory_pool().release_unused()


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text of this partition that got a reply."""
    got = [[c.flatten().to_numpy() for c in batch.columns[1:]] for batch in batches]
    if not got:
        return
    settled_keys, settled, unclear_keys, unclear = map(np.concatenate, zip(*got))
    texts = np.unique(np.concatenate([settled_keys, unclear_keys]))
    lists = []
    for keys, values in ((settled_keys, settled), (unclear_keys, unclear)):
        order = np.argsort(keys, kind="stable")
        lists.append((values[order], np.searchsorted(keys[order], texts), np.searchsorted(keys[order], texts, side="right")))
    for start in range(0, len(texts), 5000):
        columns = [pa.array(texts[start : start + 5000], pa.int64())]
        for values, begin, end in lists:
            first = begin[start]
            columns.append(_lists(values[first : end[start : start + 5000][-1]], end[start : start + 5000] - first, pa.int64()))
        yield pa.RecordBatch.from_arrays(columns, ["key", "settled", "unclear"])


def _exchange(sent: DataFrame, buckets: int, earlier: bool, single: bool = False) -> DataFrame:
    """Per key, the spans that repeat and those whose windows must be compared singly."""
    replies = sent.repartition(buckets, "bucket").mapInArrow(lambda batches: _match(batches, buckets, earlier, single), REPLY)
    return replies.repartition(buckets, "bucket").mapInArrow(_answers, ANSWER)


@dataclass
class Spans:
    """Stretches of units in the texts of a batch: text, first unit and number of units of each."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def mask(self, firsts: np.ndarray) -> np.ndarray:
        """Which units lie in a stretch, where ``firsts`` holds the index of each text's first unit and the total."""
        change = np.zeros(firsts[-1] + 1, dtype=np.int64)
        begin = firsts[self.texts] + self.starts
        np.add.at(change, begin, 1)
        np.add.at(change, begin + self.lengths, -1)
        return np.cumsum(change[:-1]) > 0


def _pack_spans(tags: np.ndarray, starts: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    return (tags << (63 - TAG_BITS)) | (starts << COUNT_BITS) | counts


def _unpack_spans(part: pa.RecordBatch, name: str) -> Spans:
    """The windows listed in column ``name`` that belong to the row's own text and not to another text of its key."""
    column = lambda c: part.column(part.schema.get_field_index(c))
    lists = column(name)
    lists = lists.fill_null([]) if lists.null_count else lists
    texts = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    spans = lists.flatten().to_numpy()
    own = spans >> (63 - TAG_BITS) == column("tag").to_numpy()[texts]
    texts, spans = texts[own], spans[own]
    starts = (spans & ((1 << (63 - TAG_BITS)) - 1)) >> COUNT_BITS
    return Spans(texts, starts, spans & ((1 << COUNT_BITS) - 1))


def repeated_units(docs: DataFrame, parse: Callable, names: Callable, window: int, earlier: bool, finish: Callable, schema: str) -> DataFrame:
    """Find the units of every text that lie in repeated windows, and hand them to ``finish``.

    ``docs`` has ``key`` (long), ``text`` (string) and any other columns.  With
    ``earlier`` a window counts only if it also occurs under a smaller key;
    otherwise any second occurrence counts.  ``parse(column)`` gives the ``Landmarks`` of
    a column of texts and ``names(column)`` only their ``windows`` and ``firsts``.
    ``finish(batch, spans)`` turns a batch of ``docs`` with its repeated ``Spans`` of
    units (None: nothing repeats) into columns of ``schema``.
    """
    if not 0 < window < 1 << COUNT_BITS:
        raise ValueError(f"a window has 1 to {(1 << COUNT_BITS) - 1} units, not {window}")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in docs.columns if c not in ("key", "text")]
    # Texts that share a key are told apart by the tag.
    docs = docs.select("key", "text", *others, F.xxhash64("text").bitwiseAND(F.lit((1 << TAG_BITS) - 1)).alias("tag"))

    def send(batches: Iterator[pa.RecordBatch], runs_of: Callable, single: bool) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                marks, contents, texts, starts, counts = runs_of(part)
                tags = part.column(part.schema.get_field_index("tag")).to_numpy()[texts]
                held.append((marks, contents, part.column(0).to_numpy()[texts], _pack_spans(tags, starts, counts)))
                total += len(marks)
                if total > FLUSH:
                    yield _messages(*map(np.concatenate, zip(*held)), buckets, earlier, single)
                    held, total = [], 0
        if total:
            yield _messages(*map(np.concatenate, zip(*held)), buckets, earlier, single)

    def runs_in(part: pa.RecordBatch) -> tuple:
        marks = parse(part.column(1))
        runs = window_runs(marks, window)
        return runs.landmarks, runs.contents, runs.texts, runs.first - marks.firsts[runs.texts], runs.last - runs.first + 1

    def unclear_windows(part: pa.RecordBatch) -> tuple:
        windows, firsts = names(part.column(1))
        asked = _unpack_spans(part, "unclear")
        counts = asked.lengths
        texts = np.repeat(asked.texts, counts)
        starts = np.repeat(asked.starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        found = windows[firsts[texts] + starts]
        return found, found, texts, starts, 1

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                answered = pc.or_(part.column(part.schema.get_field_index("settled")).is_valid(), part.column(part.schema.get_field_index("single")).is_valid())
                for some, repeats in ((part.filter(answered), True), (part.filter(pc.invert(answered)), False)):
                    if not len(some):
                        continue
                    runs, alone = _unpack_spans(some, "settled"), _unpack_spans(some, "single")
                    both = [np.concatenate(pair) for pair in ((runs.texts, alone.texts), (runs.starts, alone.starts), (runs.lengths, alone.lengths))]
                    yield finish(some, Spans(both[0], both[1], both[2] + window - 1) if repeats else None)

    texts = docs.select("key", "text", "tag")
    runs = written(_exchange(texts.mapInArrow(lambda batches: send(batches, runs_in, False), MESSAGE), buckets, earlier), "repeated-runs")
    # Both joins below use the same shuffle of the texts.
    asked = docs.join(runs.filter(F.size("unclear") > 0).select("key", "unclear"), "key")
    single = _exchange(asked.mapInArrow(lambda batches: send(batches, unclear_windows, True), MESSAGE), buckets, earlier, True).select("key", F.col("settled").alias("single"))
    return docs.join(runs.select("key", "settled"), "key", "left").join(single, "key", "left").mapInArrow(complete, schema)
