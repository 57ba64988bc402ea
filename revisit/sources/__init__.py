"""Readers and writers: landed tables, boundaries, export pages, CSV and sinks."""

from revisit.sources.tables import (
    dataset_slug,
    export_pages,
    inspection_rows,
    output_dir,
    publication,
    read_table,
    zip_boundaries,
)

__all__ = ["dataset_slug", "export_pages", "inspection_rows", "output_dir", "publication", "read_table", "zip_boundaries"]
