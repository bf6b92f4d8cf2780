"""Readers: Parquet tables, text lines, CSV tables and feed folders."""

from kiln.sources.tables import read_table, read_settings
from kiln.sources.text import read_lines
from kiln.sources.csv import read_csv_table, MISSING_TOKENS
from kiln.sources.feeds import list_feed_files, read_feed_lines

__all__ = [
    "read_table", "read_settings", "read_lines", "read_csv_table",
    "MISSING_TOKENS", "list_feed_files", "read_feed_lines",
]
