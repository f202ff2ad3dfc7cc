"""Removing passages of words that occur more than once, by recompression.

Recompression rewrites a text round by round: equal neighbouring symbols become
one symbol, then pairs of symbols do, where a symbol's own name decides whether it
may open or close a pair.  A new symbol is named by a hash of what it replaces, so
the same words get the same names in every document without any coordination, and
equal passages have equal symbols inside.  Symbols shared by two places reveal
their repeats; the passages around them are then compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.repeats import Landmarks, Spans, repeated_units
from lakekit.llm.words import NOT_SPACE, U64, combine, mix, text_bytes, window_hashes, word_hashes, word_spans
from lakekit.sources.tables import read_table

WINDOW, ROUNDS = 35, 3


def recompress(units: np.ndarray, firsts: np.ndarray, window: int = WINDOW, rounds: int = ROUNDS) -> Landmarks:
    """The symbols left after some rounds, each with the stretch of units that its existence depends on.

    A symbol depends on its neighbours where they could have joined it.  At the
    edge of a text that neighbour is unknown, so the symbol is no landmark.
    """
    names, starts = units, np.arange(len(units))
    ends = starts + 1
    texts = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    nowhere = np.iinfo(np.int64).max // 2

    def neighbours(starts, ends, texts):
        """Where the symbols to the left start and those to the right end."""
        left, right = np.full(len(starts), -1), np.full(len(starts), nowhere)
        same = texts[1:] == texts[:-1]
        left[1:][same] = starts[:-1][same]
        right[:-1][same] = ends[1:][same]
        return left, right

    for number in range(rounds):
        left, right = neighbours(starts, ends, texts)
        head = np.append(True, (names[1:] != names[:-1]) | (texts[1:] != texts[:-1]))[: len(names)]
        first = np.flatnonzero(head)
        last = np.append(first[1:], len(names))[: len(first)] - 1
        length = (last - first + 1).astype(U64)
        names, starts, ends, texts = np.where(length > 1, combine(names[first], length), names[first]), left[first], right[last], texts[first]

        left, right = neighbours(starts, ends, texts)
        opens = (mix(names + U64(number + 1)) & U64(1)).astype(bool)
        pair = np.append(opens[:-1] & ~opens[1:] & (texts[1:] == texts[:-1]), False)[: len(names)]
        second = np.append(False, pair[:-1])[: len(names)]
        following = np.minimum(np.arange(len(names)) + 1, len(names) - 1)
        starts = np.where(opens, starts, left)
        ends = np.where(pair, ends[following], np.where(opens, right, ends))
        names = np.where(pair, combine(names, names[following]), names)
        names, starts, ends, texts = names[~second], starts[~second], ends[~second], texts[~second]
    known = (starts >= 0) & (ends < nowhere)
    return Landmarks(window_hashes(units, window), firsts, starts[known], ends[known], names[known])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text", digest: bool = False) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``docs``.

    A word is removed when it lies in a run of ``window`` words that also starts
    anywhere else, in the same document or another; all copies go.  ``kept`` holds
    the other words joined by one blank, or with ``digest`` their SHA-256.  A NULL
    text has no words.  Rows that repeat an id are documents of their own, so two
    equal rows repeat each other.  Other columns are ignored.
    """

    def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(column)
        starts, ends, firsts = word_spans(data, offsets, NOT_SPACE)
        return word_hashes(data, starts, ends), firsts

    def parse(column: pa.Array) -> Landmarks:
        return recompress(*words(column), window)

    def names(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        units, firsts = words(column)
        return window_hashes(units, window), firsts

    def finish(part: pa.RecordBatch, spans: Spans | None) -> pa.RecordBatch:
        data, offsets = text_bytes(part.column(1))
        firsts = word_spans(data, offsets, NOT_SPACE)[2]
        covered = np.zeros(firsts[-1], dtype=bool) if spans is None else spans.mask(firsts)
        whole, kept = data.tobytes(), []
        for a, b, start, end in zip(firsts, firsts[1:], offsets, offsets[1:]):
            gone = covered[a:b]
            words = whole[start:end].split()
            text = b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if gone.any() else b" ".join(words)
            kept.append(hashlib.sha256(text).hexdigest() if digest else text.decode())
        removed = np.diff(np.append(0, np.cumsum(covered))[firsts])
        return pa.RecordBatch.from_arrays([part.column(2), pa.array(np.diff(firsts), pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    chosen = docs.select(F.xxhash64(F.col(id_column), F.col(text_column)).alias("key"), F.coalesce(text_column, F.lit("")).alias("text"), F.col(id_column).cast("long").alias("doc_id"))
    return repeated_units(chosen, parse, names, window, False, finish, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every row of ``documents`` that remain once repeated passages of 35 words are gone."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), digest=True).withColumnRenamed("kept", "kept_sha256")
