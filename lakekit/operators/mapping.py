"""Column mapping: select, rename and cast from one spec."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_mapping(df: DataFrame, mapping: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Keep only the mapped columns, renamed and cast: (source, source type, target, target type).

    A value that cannot be cast becomes NULL.  Names are quoted, so dotted or
    blank names work.
    """
    cols = []
    for src, _src_type, dst, dst_type in mapping:
        cols.append(F.col(f"`{src}`").try_cast(dst_type).alias(dst))
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; an unknown source name raises instead of being ignored."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.withColumnsRenamed(mapping)
