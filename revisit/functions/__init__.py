"""Column expressions shared by every step: parsers, normalisers and flags.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM, take part in whole-stage code generation and behave the same whatever the
session time zone or ANSI setting.
"""

from revisit.functions.parsing import (
    CRITICAL_KEYWORDS,
    NULL_TOKENS,
    closure_flag,
    critical_keyword_flag,
    days_between,
    epoch_days,
    normalize_grade,
    normalize_zip,
    null_if_token,
    parse_number,
    parse_timestamp,
    period_start,
)

__all__ = [
    "CRITICAL_KEYWORDS",
    "NULL_TOKENS",
    "closure_flag",
    "critical_keyword_flag",
    "days_between",
    "epoch_days",
    "normalize_grade",
    "normalize_zip",
    "null_if_token",
    "parse_number",
    "parse_timestamp",
    "period_start",
]
