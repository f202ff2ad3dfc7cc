"""Latest record per key.

The winner of a key is the row with the greatest ordering tuple, NULL counting
as the lowest value of a field.  Rows whose ordering tuples tie are broken by
the remaining columns, so the choice never depends on partitioning.

This is written as ``max(struct(order..., rest...))`` grouped by the key rather
than ``row_number()`` over a window: the aggregate is combined map-side before
the shuffle, so a key holding a third of all rows reaches its reducer as one
row per input partition instead of as one giant sorted window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def winner_struct(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """``struct`` whose maximum is the latest row of a key."""
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    return F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], *[F.col(c) for c in rest])


def _pick_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], pick, extra: dict) -> DataFrame:
    keys = list(keys)
    order_by = list(order_by)
    win = winner_struct(df, keys, order_by)
    aggs = [pick(win).alias("_win")] + [col.alias(name) for name, col in extra.items()]
    grouped = df.groupBy(*keys).agg(*aggs)
    out = []
    for c in df.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in order_by:
            out.append(F.col(f"_win._o{order_by.index(c)}").alias(c))
        else:
            out.append(F.col(f"_win.{c}").alias(c))
    return grouped.select(*out, *[F.col(name) for name in extra])


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra: Column) -> DataFrame:
    """One row per key: the row with the smallest ``order_by`` tuple (NULL sorts first)."""
    return _pick_per_key(df, keys, order_by, F.min, extra)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra: Column) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    ``extra`` names further aggregates computed over the same groups (for
    example a count of distinct changes); they are appended as columns.
    """
    return _pick_per_key(df, keys, order_by, F.max, extra)
