"""Writers: Parquet tables, CSV with a header and text files of JSON features.

Every writer replaces earlier output at its path and returns a fresh scan of
what it wrote, which also cuts the lineage of long plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing ``path``, and return a scan of it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header, double-quote quoting and blanks kept.

    Null is written as an empty field and the empty string as ``""``, so the
    two stay apart when read back with ``read_csv``.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark, path: str, columns) -> DataFrame:
    """Read CSV written by ``write_csv`` with every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        # An unquoted empty field is null and a quoted one ("") the empty
        # string; the NUL marker keeps Spark from folding the two together.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )


def write_text(df: DataFrame, column: str, path: str) -> None:
    """Write one value of ``column`` per line as text."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)
