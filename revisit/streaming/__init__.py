"""Structured Streaming jobs over landing folders, with restart-safe state."""

from revisit.streaming.jobs import (
    area_month_count_stream,
    clean_stream,
    export_pages_stream,
    history_stream,
    landed_pages,
    late_row_stream,
    late_rows,
    read_landing,
    upsert_stream,
)
from revisit.streaming.state import BatchVersions

__all__ = [
    "BatchVersions",
    "area_month_count_stream",
    "clean_stream",
    "export_pages_stream",
    "history_stream",
    "landed_pages",
    "late_row_stream",
    "late_rows",
    "read_landing",
    "upsert_stream",
]
