"""CSV exports landed as files: all text, missing-value tokens to null, landing order kept.

Spark's CSV reader takes a single null token, so every token of ``NULL_TOKENS``
is mapped to null after the scan.  Header names are trimmed of blanks.  Each
row gets ``source_file`` and ``source_line`` (increasing within a file, in file
order) so that "first value in landing order" stays well defined.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisit.functions import NULL_TOKENS, null_if_token
from revisit.operators.cleaning import trim_column_names


def load_csv(
    spark: SparkSession,
    paths: str | list,
    null_tokens: Iterable[str] = NULL_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header row into string columns.

    ``multi_line`` keeps newlines inside quoted fields; turn it off for one
    very large file so that Spark can split it.
    """
    raw = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
    tidy = trim_column_names(raw)
    tokens = list(null_tokens)
    typed = tidy.select(*[null_if_token(F.col(f"`{c}`"), tokens).alias(c) for c in tidy.columns])
    return typed.withColumn("source_file", F.col("_metadata.file_name")).withColumn(
        "source_line", F.monotonically_increasing_id()
    )


def load_csv_pages(spark: SparkSession, paths: str | list, null_tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Landed CSV page files (one downloaded page each) as one table of text rows.

    Each file is read whole as one page and parsed like an export response, so
    pages with reordered or padded headers land in the right columns, newlines
    inside quoted fields survive, duplicates are kept, and a page naming a
    column the first page lacks fails the load.  Pages are ordered by file name,
    so page files need zero-padded names.  Rows are numbered across all pages
    in ``row_order``; a page must fit in one task's memory.
    """
    from revisit.sources.pages import land_pages, parse_pages

    files = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")
    )
    # Only the list of files is put in order; a binary scan lists them without reading them.
    listed = spark.read.format("binaryFile").load(paths).select(F.col("_metadata.file_path").alias("path"))
    numbered = listed.select("path", (F.row_number().over(Window.orderBy("path")) - 1).cast("long").alias("place"))
    pages = files.join(numbered, "path").select(
        F.col("place").alias("page_id"),
        F.lit(0).cast("long").alias("run_id"),
        F.lit(None).cast("long").alias("resumes_run_id"),
        F.col("place").alias("request_offset"),
        F.lit(200).alias("http_status"),
        "body",
    )
    return land_pages(parse_pages(pages), tokens=null_tokens)
