"""Key-value items, each a list of names and text values, as typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.functions.json import feature_value
from lakekit.functions.numbers import parse_slash_date


def typed_value(text: Column, kind: str) -> Column:
    """``text`` read as ``kind``; NULL if it isn't one.  Dates have the form year/month/day, with or without padding."""
    return parse_slash_date(text) if kind == "date" else text if kind == "string" else text.try_cast(kind)


def typed_items(items: DataFrame, pairs: str, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per item; ``columns`` names, for each column, the value to look up and its type.

    ``pairs`` holds (name, value) structs in any order.  The first pair of a name
    counts, and a missing name gives NULL.
    """
    found = {column: typed_value(feature_value(pairs, name, "name", "value"), kind) for column, (name, kind) in columns.items()}
    return items.select(*[value.alias(column) for column, value in found.items()])
