"""Readers: Parquet tables, whole-text folders, CSV exports and line streams."""

from wordloom.sources.tables import (
    CRIME_REPORT_SCHEMA,
    STREAM_LINE_SCHEMA,
    from_texts,
    read_csv,
    read_table,
    read_text_folder,
    spread,
    spread_table,
)

__all__ = [
    "CRIME_REPORT_SCHEMA",
    "STREAM_LINE_SCHEMA",
    "from_texts",
    "read_csv",
    "read_table",
    "read_text_folder",
    "spread",
    "spread_table",
]
