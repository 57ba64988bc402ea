"""Queries over the landed violation rows: parsing rules and the standardised record.

Each function takes a Spark session and a data folder and returns a lazy
DataFrame.  The value-level queries (dates, scores, grades, ZIPs) list every
distinct raw text with its parsed value, which makes the parsing rules easy to
audit on real exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.functions import (
    critical_keyword_flag,
    normalize_grade,
    normalize_zip,
    parse_number,
    parse_timestamp,
)
from revisit.operators.cleaning import standardize
from revisit.sources import inspection_rows


def standardize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row typed, tidied and flagged, with raw copies of changed fields."""
    std = standardize(inspection_rows(spark, data_dir))
    return std.select(
        "source_page",
        "source_line",
        "camis",
        "inspection_date",
        "RAW_inspection_date",
        "score",
        "RAW_score",
        "grade",
        "RAW_grade",
        "violation_code",
        "violation_description",
        "RAW_violation_description",
        "is_critical_description",
        "action",
    )


def _distinct_values(spark: SparkSession, data_dir: str, col: str) -> DataFrame:
    rows = inspection_rows(spark, data_dir)
    return rows.select(F.col(col).alias("raw")).where(F.col("raw").isNotNull()).distinct()


def parse_inspection_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw visit-time text with its parsed timestamp."""
    return _distinct_values(spark, data_dir, "inspection_date").select("raw", parse_timestamp("raw").alias("parsed"))


def parse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw score text with its numeric value."""
    return _distinct_values(spark, data_dir, "score").select("raw", parse_number("raw").alias("value"))


def normalize_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw grade with its normalised form."""
    return _distinct_values(spark, data_dir, "grade").select("raw", normalize_grade("raw").alias("grade"))


def normalize_stated_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stated ZIP with its five-character form."""
    return _distinct_values(spark, data_dir, "zipcode").select("raw", normalize_zip("raw").alias("zipcode"))


def critical_keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per (code, description, export flag) with the keyword flag beside them."""
    rows = inspection_rows(spark, data_dir)
    keys = ["violation_code", "violation_description", "critical_flag"]
    return (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(*keys, critical_keyword_flag("violation_description").alias("flagged"), "rows")
    )


# DuckDB SQL stating the same results over the raw tables, used as test oracles.

# The parsed visit time: the first layout that matches the whole text.
PARSED_DATE_SQL = r"""
CASE
  WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}\.\d{{3}}')
    THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%g')
  WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d')
  WHEN regexp_full_match({c}, '\d{{2}}/\d{{2}}/\d{{4}}') THEN try_strptime({c}, '%m/%d/%Y')
END"""

# The numeric value of score-like text, or null.
PARSED_NUMBER_SQL = r"""
CASE WHEN regexp_full_match({c}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
     AND NOT isinf(TRY_CAST(regexp_extract({c}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS DOUBLE))
  THEN TRY_CAST(regexp_extract({c}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS DOUBLE) END"""

# The tidied grade.
NORMALIZED_GRADE_SQL = r"""
CASE WHEN regexp_replace(upper({c}), '^\s+|\s+$', '', 'g') = 'N/A' THEN 'NOT APPLICABLE'
     ELSE regexp_replace(upper({c}), '^\s+|\s+$', '', 'g') END"""

# The keyword flag of a description.
CRITICAL_FLAG_SQL = """coalesce(
  lower({c}) LIKE '%rodent%' OR lower({c}) LIKE '%roaches%' OR lower({c}) LIKE '%sewage%'
  OR lower({c}) LIKE '%no hot water%' OR lower({c}) LIKE '%no hot%'
  OR lower({c}) LIKE '%improper holding%' OR lower({c}) LIKE '%critical%'
  OR lower({c}) LIKE '%major%' OR lower({c}) LIKE '%risk%' OR lower({c}) LIKE '%imminent%'
  OR lower({c}) LIKE '%closure%', false)"""

PARSE_INSPECTION_DATES_SQL = f"""
SELECT raw, CAST({PARSED_DATE_SQL.format(c='raw')} AS TIMESTAMP) AS parsed
FROM (SELECT DISTINCT inspection_date AS raw FROM inspection_rows WHERE inspection_date IS NOT NULL)
"""

PARSE_SCORES_SQL = f"""
SELECT raw, {PARSED_NUMBER_SQL.format(c='raw')} AS value
FROM (SELECT DISTINCT score AS raw FROM inspection_rows WHERE score IS NOT NULL)
"""

NORMALIZE_GRADES_SQL = f"""
SELECT raw, {NORMALIZED_GRADE_SQL.format(c='raw')} AS grade
FROM (SELECT DISTINCT grade AS raw FROM inspection_rows WHERE grade IS NOT NULL)
"""

NORMALIZE_STATED_ZIP_SQL = """
SELECT raw, lpad(substring(raw, 1, 5), 5, '0') AS zipcode
FROM (SELECT DISTINCT zipcode AS raw FROM inspection_rows WHERE zipcode IS NOT NULL)
"""

CRITICAL_KEYWORD_FLAGS_SQL = f"""
SELECT violation_code, violation_description, critical_flag,
       {CRITICAL_FLAG_SQL.format(c='violation_description')} AS flagged, count(*) AS rows
FROM inspection_rows
GROUP BY violation_code, violation_description, critical_flag
"""

STANDARDIZE_RECORDS_SQL = f"""
SELECT source_page, source_line, camis,
       CAST({PARSED_DATE_SQL.format(c='inspection_date')} AS TIMESTAMP) AS inspection_date,
       inspection_date AS RAW_inspection_date,
       {PARSED_NUMBER_SQL.format(c='score')} AS score, score AS RAW_score,
       {NORMALIZED_GRADE_SQL.format(c='grade')} AS grade, grade AS RAW_grade,
       violation_code, violation_description, violation_description AS RAW_violation_description,
       {CRITICAL_FLAG_SQL.format(c='violation_description')} AS is_critical_description,
       action
FROM inspection_rows
"""
