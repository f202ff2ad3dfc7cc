"""Readers: Parquet tables and the file formats the jobs consume."""

from lakekit.sources.tables import read_table

__all__ = ["read_table"]
