"""Token counts of whole texts without encoding every text.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then splits
each pre-token into pieces on its own.  So the pieces of a pre-token are counted
once, and a text's count is the sum over its pre-tokens, each times how often it
occurs.  No list of a text's token ids is ever built.  Pre-tokens are taken as they
lie between blanks, with the marks and line breaks that follow a word.
"""

from __future__ import annotations

import functools
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.words import slices
from lakekit.sources.tables import read_table

#: A blank before any other character than white space always starts a new pre-token.
BOUNDARY = regex.compile(r" (?=\P{White_Space})")
#: Finds every text with another blank, and a few without.
MAYBE_OTHER_BLANK = re.compile(r" (?:\s|\Z)")

#: Marks the pre-token at the start of a text, which has no blank before it. No other one starts with a blank.
FIRST = " "

#: Pre-tokens that a worker remembers, about 130 bytes each.
MEMO_SIZE = 1_000_000


class PieceCounter:
    """Token counts of texts under one tokenizer file, remembering pre-tokens between batches."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = special
        self.any_special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))))
        self.pieces: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; special strings inside a text are one token each."""
        frequencies, totals = [], []
        for text in texts:
            parts = [text or ""]
            if any(special in parts[0] for special in self.special):
                parts = self.any_special.split(parts[0])
            frequency = Counter()
            for part in parts:
                first, *others = BOUNDARY.split(part) if MAYBE_OTHER_BLANK.search(part) else part.split(" ")
                frequency.update(others)
                frequency[FIRST + first] += 1
            frequencies.append(frequency)
            totals.append(len(parts) - 1)
        if len(self.pieces) > MEMO_SIZE:
            self.pieces.clear()
        new = list(set().union(*frequencies).difference(self.pieces))
        for start in range(0, len(new), 10_000):
            some = new[start : start + 10_000]
            whole = [t[len(FIRST) :] if t.startswith(FIRST) else " " + t for t in some]
            self.pieces.update(zip(some, map(len, self.tokenizer.encode_batch(whole, add_special_tokens=False))))
        pieces = self.pieces
        return [total + sum(n * pieces[t] for t, n in frequency.items()) for total, frequency in zip(totals, frequencies)]


@functools.lru_cache(maxsize=1)
def piece_counter(path: str) -> PieceCounter:
    """This worker's counter, kept from task to task."""
    return PieceCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs``, in one pass and without a shuffle.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library,
    readable on every executor.  A NULL text counts as empty; repeated ids give a
    row each; no other column is read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                totals = counter.count(part.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), size.alias("n_bytes"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every row of ``documents``, and whether it exceeds the context of ``limit`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
