"""Readers for stored tables and landed feed files, and table sinks."""

from hoptime.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
