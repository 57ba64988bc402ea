"""Landing of export pages and export of the cleaned table as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.plans import common
from revisit.sources import dataset_slug, export_pages, output_dir
from revisit.sources.pages import land_pages, page_headers, parse_pages
from revisit.sources.sinks import read_csv, write_csv, write_parquet


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    target = output_dir(spark, "export_pages_parsed", dataset_slug(data_dir))
    return write_parquet(parse_pages(export_pages(spark, data_dir)), target)


def land_export_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logical export download parsed into string rows and written as a table."""
    landed = land_pages(_parsed(spark, data_dir))
    return write_parquet(landed, output_dir(spark, "export_rows", dataset_slug(data_dir)))


def first_rows_of_download(spark: SparkSession, data_dir: str, limit: int | None = 50) -> DataFrame:
    """The first ``limit`` rows of each logical download, as a capped trial download.

    A limit of 0 or None keeps every row.
    """
    rows = land_pages(_parsed(spark, data_dir))
    if limit:
        rows = rows.where(F.col("row_order") <= limit)
    return rows.select(
        "download_id", "page_id", "line_in_page", "row_order", "camis", "inspection_date", "violation_code", "score", "grade"
    )


def export_page_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct header layouts of successful pages, with their field names and consistency."""
    return page_headers(export_pages(spark, data_dir))


CSV_COLUMNS = ("source_page", "source_line", "camis", "dba", "inspection_date", "violation_description", "RAW_grade", "zipcode")


def export_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as CSV with a header and read it back as text."""
    target = output_dir(spark, "cleaned_csv", dataset_slug(data_dir))
    write_csv(common.cleaned(spark, data_dir).select(*CSV_COLUMNS), target)
    return read_csv(spark, target, CSV_COLUMNS)


# DuckDB SQL stating the rows read back from the CSV, used as a test oracle (see ``common``).
EXPORT_CLEANED_CSV_SQL = f"""WITH {common.CLEANED_ROWS_SQL}
SELECT CAST(source_page AS VARCHAR) AS source_page, CAST(source_line AS VARCHAR) AS source_line, camis, dba,
       strftime(inspection_date, '%Y-%m-%d %H:%M:%S') AS inspection_date, violation_description, RAW_grade, zipcode
FROM cleaned"""
