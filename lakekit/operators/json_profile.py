"""Which fields JSON documents hold, at any depth, and of which types."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}
#: Paths that a task counts before it passes them on.
PATHS = 100_000


def _reject(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def json_values(text: str | None) -> dict[tuple[str, str], int] | None:
    """How often each (path, type) occurs in a text that is one JSON object; None for any other text.

    A path has ``/key`` for each key and ``/[]`` for each array element on the way.
    """
    try:
        # Numbers of any length are only looked at by type.
        level = [("", json.loads(text or "", parse_constant=_reject, parse_int=float))]
    except (ValueError, RecursionError):
        return None
    if not isinstance(level[0][1], dict):
        return None
    found: dict[tuple[str, str], int] = {}
    while level:
        below = []
        for path, value in level:
            inner = value.items() if isinstance(value, dict) else (("[]", item) for item in value)
            for key, item in inner:
                place = f"{path}/{key}"
                kind = TYPES[type(item)]
                found[place, kind] = found.get((place, kind), 0) + 1
                if item and kind in ("object", "array"):
                    below.append((place, item))
        level = below
    return found


def schema_profile(lines: DataFrame, column: str) -> DataFrame:
    """(path, json_type, n_values, n_lines, is_mixed) over all texts that are one JSON object.

    ``is_mixed`` marks paths seen with two or more types other than null.  Each task counts
    its own lines, so only distinct paths are shuffled.  Text that is not JSON, or nested
    deeper than the parser can follow, is left out; half surrogate pairs in keys count as ``?``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, str], list[int]] = {}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for place, n in (json_values(text) or {}).items():
                    total = totals.setdefault(place, [0, 0])
                    total[0] += n
                    total[1] += 1
                if len(totals) > PATHS:
                    yield packed(totals)
                    totals = {}
        if totals:
            yield packed(totals)

    def packed(totals: dict) -> pa.RecordBatch:
        paths = [path.encode(errors="replace").decode() for path, _ in totals]
        kinds = [kind for _, kind in totals]
        return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(kinds, pa.string()), *(pa.array([t[i] for t in totals.values()], pa.int64()) for i in (0, 1))], ["path", "json_type", "n_values", "n_lines"])

    counted = lines.select(column).mapInArrow(count, "path string, json_type string, n_values long, n_lines long")
    totals = counted.groupBy("path", "json_type").agg(F.sum("n_values").alias("n_values"), F.sum("n_lines").alias("n_lines"))
    kinds = F.count_if(F.col("json_type") != "null").over(Window.partitionBy("path"))
    return totals.withColumn("is_mixed", kinds > 1)
