"""Category encoding and reproducible splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.functions.numbers import key_draw

def category_name(value) -> str:
    """Column-name form of a category: NULL is '0', blanks become underscores."""
    return "0" if value is None else str(value).replace(" ", "_")


def distinct_names(names: Sequence[str]) -> list[str]:
    """``names`` as column names: one that equals an earlier one but for case gets a number."""
    taken: set[str] = set()
    out = []
    for name in names:
        new, n = name, 2
        while new.lower() in taken:
            new, n = f"{name}_{n}", n + 1
        taken.add(new.lower())
        out.append(new)
    return out


def fit_vocabulary(df: DataFrame, cols: Sequence[str]) -> dict[str, list]:
    """Sorted distinct values of each column (NULL included).

    Only the distinct values travel to the driver; each becomes a column there,
    so this is for columns whose categories fit a table's schema.
    """
    return {c: sorted((r[0] for r in df.select(c).distinct().collect()), key=lambda v: (v is not None, v)) for c in cols}


def indicator(c: str, value) -> Column:
    """1 when ``c`` equals ``value`` exactly (NULL value: when ``c`` is NULL), else 0."""
    hit = F.col(c).isNull() if value is None else (F.col(c) == F.lit(value))
    return F.when(hit, 1).otherwise(0).cast("int")


def one_hot(
    df: DataFrame,
    vocabulary: dict[str, list],
    prefixes: dict[str, str] | None = None,
    keep: bool = True,
    null_category: bool = True,
) -> DataFrame:
    """Add a 0/1 column ``<prefix>_<value>`` per category of each vocabulary column.

    No category is dropped.  With ``null_category`` a NULL gets its own
    ``<prefix>_0`` column; otherwise NULL gives 0 in every column.  With
    ``keep`` false the encoded source columns are removed.  All indicators are
    added in one ``select``.  Of values that differ only in case, the first keeps
    the plain name and the others get a number.
    """
    prefixes = prefixes or {}
    new_cols = []
    for c, values in vocabulary.items():
        prefix = prefixes.get(c, c)
        # Values whose names coincide once blanks become underscores share a column.
        by_name: dict[str, list] = {}
        for v in values:
            if v is None and not null_category:
                continue
            by_name.setdefault(f"{prefix}_{category_name(v)}", []).append(v)
        for name, members in by_name.items():
            hits = [indicator(c, v) for v in members]
            new_cols.append((name, F.greatest(*hits) if len(hits) > 1 else hits[0]))
    names = distinct_names([name for name, _ in new_cols])
    base = [F.col(x) for x in df.columns if keep or x not in vocabulary]
    return df.select(*base, *[hit.alias(name) for name, (_, hit) in zip(names, new_cols)])


def train_test_split(df: DataFrame, key: str, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Add ``part`` = 'train' or 'test' from a per-key hash draw.

    The part of a row depends only on its key and the seed, so it is the
    same on any partitioning, row order or subset of rows.
    """
    return df.withColumn("part", F.when(key_draw(key, seed) < F.lit(fraction), "train").otherwise("test"))
