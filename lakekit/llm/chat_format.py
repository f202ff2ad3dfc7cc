"""Chat conversations as training text with a loss mask.

A declarative template says how each role's turns are written and whether the
model learns from them.  A small state machine over the roles checks the order
of the turns.  The output is a table of text segments, each with its loss flag;
joined in order, the segments of a conversation are its training text.

Texts may hold the template's own control strings.  They are escaped, so that a
conversation can always be read back from its segments exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "conv_id long, segment long, text string, loss boolean, in_order boolean"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
BATCH_CHARS = 4_000_000


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written.

    ``opening`` holds ``{role}``.  A backslash in front of a control string's
    first character, of a role's line break and of a backslash escapes it.
    ``turns_after`` gives the roles that may follow each role; ``""`` is the start.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    learned_roles: frozenset = frozenset({"assistant"})
    turns_after: dict = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def escape(self, text: str) -> str:
        return text.replace("\\", "\\\\").replace("<|", "\\<|")

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The opening, the text and the closing of one turn, with their loss flags."""
        opening = self.opening.format(role=self.escape(role).replace("\n", "\\n"))
        return [(opening, False), (self.escape(text), role in self.learned_roles), (self.closing, False)]

    def role_of(self, opening: str) -> str | None:
        """The role that an opening segment names, or None for other segments."""
        before, after = self.opening.split("{role}")
        if opening.startswith(before) and opening.endswith(after):
            return self.unescape(opening[len(before) : len(opening) - len(after)])
        return None


def _batches(rows: Iterator[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size; ``text`` is the column that may be long."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text] or "") + 50
        if chars > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 1000).columns))


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Segments of every conversation, sorted by turn inside each partition.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  NULL roles and texts count as empty, turns with a NULL number come
    first, and rows that repeat a turn number are all kept, ordered by role and
    text.  ``in_order`` says whether the roles up to this segment follow the
    template; conversations that break the order are formatted all the same.  A
    conversation streams through its task, so its length is not limited by memory.
    """
    template = template or ChatTemplate()
    schema = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("text", pa.string()), ("loss", pa.bool_()), ("in_order", pa.bool_())])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, number, state, valid = object(), 0, "", True
        for conversation, role, text in _rows(batches):
            if conversation != current:
                current, number, state, valid = conversation, 0, "", True
            valid = valid and role in template.turns_after.get(state, ())
            state = role
            for part, loss in template.segments(role, text):
                yield conversation, number, part, loss, valid
                number += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(segments(batches), schema, 2)

    filled = turns.select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ordered = filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, SEGMENTS)


def conversation_digests(segments: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation, read back from the output of :func:`format_conversations`.

    Turns are rebuilt from the segments and unescaped.  ``turns_sha256`` covers
    role, line break, text and line break of each turn, ``loss_sha256`` the text
    under the loss mask.
    """
    template = template or ChatTemplate()
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current = None
        for conversation, number, text, loss, in_order in _rows(batches):
            if number == 0:
                if current:
                    yield finished(current)
                current = {"id": conversation, "turns": 0, "all": hashlib.sha256(), "learned": hashlib.sha256(), "loss_chars": 0, "chars": 0}
            current["chars"] += len(text)
            current["in_order"] = in_order
            if number % 3 == 0:
                current["turns"] += 1
                current["all"].update(f"{template.role_of(text)}\n".encode())
            elif number % 3 == 1:
                plain = template.unescape(text)
                current["all"].update(f"{plain}\n".encode())
                if loss:
                    current["learned"].update(plain.encode())
                    current["loss_chars"] += len(plain)
        if current:
            yield finished(current)

    def finished(c: dict) -> tuple:
        return c["id"], c["turns"], c["all"].hexdigest(), c["loss_chars"], c["learned"].hexdigest(), c["chars"], c["in_order"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(digests(batches), schema, 2)

    return segments.mapInArrow(run, DIGESTS)
