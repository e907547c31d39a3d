"""Readers with declared schemas for every input table."""

from creditlens.sources.tables import (
    SCHEMAS,
    read_csv_table,
    read_table,
    read_text_lines,
    table_path,
)

__all__ = ["SCHEMAS", "read_csv_table", "read_table", "read_text_lines", "table_path"]
