"""Typed reads of landed tables, schema checks and stored tables."""

from hirelake.sources.tables import Landing, read_table, table_path

__all__ = ["Landing", "read_table", "table_path"]
