"""Parsers and normalisers for raw export text.

Export fields arrive as untyped text.  These helpers turn that text into typed
values with explicit, documented rules so that results never depend on the
session time zone, the ANSI setting or on which value happens to come first:
a value that does not follow the rule becomes null instead of failing the job.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]

# Substrings that mark a violation description as critical.  They match
# anywhere in the lower-cased text, so "brisket" and "enclosure" are flagged.
CRITICAL_KEYWORDS = (
    "rodent",
    "roaches",
    "sewage",
    "no hot water",
    "no hot",
    "improper holding",
    "critical",
    "major",
    "risk",
    "imminent",
    "closure",
)

# Text that CSV exports use for a missing value; each becomes null on landing.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Accepted visit-time layouts, tried in this order; each must match the whole text.
_ISO_MILLIS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\z"  # yyyy-MM-dd'T'HH:mm:ss.SSS
_ISO_DAY = r"^\d{4}-\d{2}-\d{2}\z"  # yyyy-MM-dd
_US_DAY = r"^\d{2}/\d{2}/\d{4}\z"  # MM/dd/yyyy

# A decimal number with optional blanks around it, sign, fraction and exponent.
_NUMBER = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

_PERIOD_UNITS = {"W": "week", "M": "month", "Q": "quarter", "Y": "year"}

_MICROS_PER_DAY = 86_400_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).try_cast("int")


def _timestamp(c: Column, year, month, day, hour=None, minute=None, second=None) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        year,
        month,
        day,
        zero if hour is None else hour,
        zero if minute is None else minute,
        F.lit(0).cast("decimal(8,3)") if second is None else second,
    )


def parse_timestamp(c: ColumnOrName) -> Column:
    """Parse visit-time text into ``timestamp_ntz``.

    Layouts, first match wins: ``yyyy-MM-dd'T'HH:mm:ss.SSS``, ``yyyy-MM-dd`` and
    ``MM/dd/yyyy`` (two-digit month and day).  The text must match a layout
    exactly, blanks included; impossible calendar dates and anything else give
    null.  The result carries no zone, so no session setting can shift it.
    """
    c = _col(c)
    secs = F.substring(c, 18, 6).try_cast("decimal(8,3)")
    iso = F.when(
        c.rlike(_ISO_MILLIS) & (secs < 60),
        _timestamp(c, _int(c, 1, 4), _int(c, 6, 2), _int(c, 9, 2), _int(c, 12, 2), _int(c, 15, 2), secs),
    )
    day = F.when(c.rlike(_ISO_DAY), _timestamp(c, _int(c, 1, 4), _int(c, 6, 2), _int(c, 9, 2)))
    us = F.when(c.rlike(_US_DAY), _timestamp(c, _int(c, 7, 4), _int(c, 1, 2), _int(c, 4, 2)))
    return F.coalesce(iso, day, us)


def parse_number(c: ColumnOrName) -> Column:
    """Parse numeric text into a double, or null.

    Blanks around the number, a sign, a fraction and an exponent are allowed.
    Empty text, NaN, Infinity, trailing letters (``12d``) and words give null,
    which Spark's own cast would not guarantee.
    """
    c = _col(c)
    value = F.when(c.rlike(_NUMBER), F.regexp_extract(c, _NUMBER, 1).try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def normalize_grade(c: ColumnOrName) -> Column:
    """Upper-case, strip surrounding white space, and rename ``N/A``.

    Only the exact value ``N/A`` becomes ``NOT APPLICABLE``; every other grade,
    ``Z`` and ``GRADE PENDING`` included, is kept as tidied.  Null stays null.
    """
    tidy = F.regexp_replace(F.upper(_col(c)), r"(?U)^\s+|\s+$", "")
    return F.when(tidy == "N/A", F.lit("NOT APPLICABLE")).otherwise(tidy)


def normalize_zip(c: ColumnOrName) -> Column:
    """First five characters, left-padded with zeros; no trimming or validation."""
    return F.lpad(F.substring(_col(c), 1, 5), 5, "0")


def critical_keyword_flag(c: ColumnOrName, keywords: Iterable[str] = CRITICAL_KEYWORDS) -> Column:
    """True when the lower-cased text contains any keyword; false for null."""
    lowered = F.lower(_col(c))
    hit = reduce(lambda a, b: a | b, [lowered.contains(k.lower()) for k in keywords])
    return F.coalesce(hit, F.lit(False))


def closure_flag(c: ColumnOrName) -> Column:
    """True when the action text mentions ``closed`` in any letter case."""
    return F.coalesce(F.lower(_col(c)).contains("closed"), F.lit(False))


def null_if_token(c: ColumnOrName, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the text is exactly one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def period_start(ts: ColumnOrName, freq: str = "M") -> Column:
    """Midnight at the start of the period holding ``ts``, as ``timestamp_ntz``.

    ``D`` day, ``W`` ISO week starting Monday, ``M`` month, ``Q`` quarter and
    ``Y`` year.
    """
    day = F.to_date(_col(ts))
    if freq == "D":
        start = day
    elif freq in _PERIOD_UNITS:
        start = F.trunc(day, _PERIOD_UNITS[freq])
    else:
        raise ValueError(f"unsupported period {freq!r}; use one of D, W, M, Q, Y")
    return start.cast("timestamp_ntz")


def days_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Whole 24-hour spans from ``earlier`` to ``later``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("long")


def epoch_days(ts: ColumnOrName) -> Column:
    """Fractional days since 1970-01-01 00:00 of a zone-free timestamp."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_diff("MICROSECOND", epoch, _col(ts)) / F.lit(float(_MICROS_PER_DAY))
