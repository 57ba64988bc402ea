"""Cleaning of landed violation rows: typing, tidying, flagging, ZIP assignment.

``standardize`` is one projection: it keeps a raw copy of each field it
changes, parses dates and scores, tidies grades and flags critical
descriptions.  ``assign_zip`` adds the boundary ZIP of each row's point with the
stated ZIP as fallback.  Neither step shuffles the records.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.functions import (
    CRITICAL_KEYWORDS,
    critical_keyword_flag,
    normalize_grade,
    normalize_zip,
    parse_number,
    parse_timestamp,
)
from revisit.operators.spatial import DEFAULT_CELL, containing_feature, polygon_zip

# Fields that are copied to RAW_<name> before they are parsed or tidied.
RAW_COPIES = ("violation_description", "grade", "score", "inspection_date")

# Columns the cleaning job cannot do without.
REQUIRED = ("camis", "inspection_date", "score", "grade", "action")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise naming every required column that ``df`` lacks."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip blanks around column names, keeping case; raise on a collision."""
    stripped = [c.strip() for c in df.columns]
    if len(set(stripped)) != len(stripped):
        raise ValueError(f"column names collide after trimming: {stripped}")
    return df.toDF(*stripped) if stripped != df.columns else df


def standardize(
    df: DataFrame,
    keywords: Iterable[str] = CRITICAL_KEYWORDS,
    id_col: str = "camis",
    fallback_id_cols: Iterable[str] | None = None,
) -> DataFrame:
    """Type and tidy raw violation rows in one projection.

    Adds ``RAW_*`` copies of the description, grade, score and date (each when
    present), parses ``inspection_date`` and ``score``, normalises ``grade`` and
    adds ``is_critical_description``.  A missing description becomes the empty
    string.  Without an id column the id is built from ``fallback_id_cols``.
    Column order and every other column are kept.
    """
    df = trim_column_names(df)
    if id_col not in df.columns:
        if not fallback_id_cols:
            raise ValueError(f"no {id_col!r} column and no fallback id columns given")
        df = df.withColumn(id_col, F.concat_ws("|", *[F.col(c).cast("string") for c in fallback_id_cols]))
    if "violation_description" not in df.columns:
        df = df.withColumn("violation_description", F.lit(""))
    present = [c for c in RAW_COPIES if c in df.columns]
    out = df.withColumns({f"RAW_{c}": F.col(c) for c in present})
    typed = {id_col: F.col(id_col).cast("string")}
    if "inspection_date" in df.columns:
        typed["inspection_date"] = parse_timestamp("inspection_date")
    if "score" in df.columns:
        typed["score"] = parse_number("score")
    if "grade" in df.columns:
        typed["grade"] = normalize_grade("grade")
    typed["is_critical_description"] = critical_keyword_flag("violation_description", keywords)
    return out.withColumns(typed)


def assign_zip(
    df: DataFrame,
    boundaries: DataFrame | None,
    stated_col: str = "zipcode",
    fallback: bool = True,
    cell_size: float = DEFAULT_CELL,
) -> DataFrame:
    """Add ``stated_zipcode``, ``polygon_zipcode`` and the chosen ``zipcode``.

    The stated ZIP (``zipcode``, else ``postal_code``) is normalised to five
    characters.  Given boundaries and both coordinates, ``polygon_zipcode`` is
    the smallest ZIP among features strictly containing the row's point.
    ``zipcode`` is the polygon ZIP, falling back to the stated one unless
    ``fallback`` is off.  Coordinates are parsed into ``_x``/``_y`` doubles for
    the test and dropped again; the row count never changes.
    """
    if stated_col not in df.columns and "postal_code" in df.columns:
        stated_col = "postal_code"
    stated = normalize_zip(stated_col) if stated_col in df.columns else F.lit(None).cast("string")
    out = df.withColumn("stated_zipcode", stated)
    has_points = boundaries is not None and {"latitude", "longitude"} <= set(df.columns)
    if has_points:
        out = out.withColumn("_x", parse_number(F.col("longitude").cast("string"))).withColumn(
            "_y", parse_number(F.col("latitude").cast("string"))
        )
        out = polygon_zip(out, "_x", "_y", boundaries, cell_size).drop("_x", "_y")
    else:
        out = out.withColumn("polygon_zipcode", F.lit(None).cast("string"))
    chosen = F.coalesce("polygon_zipcode", "stated_zipcode") if fallback else F.col("polygon_zipcode")
    if stated_col != "zipcode" and stated_col in out.columns:
        out = out.drop(stated_col)
    return out.withColumn("zipcode", chosen)


# Column layout of the cleaned table.
CLEANED_COLUMNS = (
    "source_file",
    "source_page",
    "source_line",
    "download_id",
    "row_order",
    "landed_at",
    "camis",
    "dba",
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
    "critical_flag",
    "action",
    "record_date",
    "cuisine",
    "boro",
    "nta",
    "latitude",
    "longitude",
    "zipcode",
)


def clean_records(
    raw: DataFrame, boundaries: DataFrame | None, cell_size: float = DEFAULT_CELL, keep: Iterable[str] = ()
) -> DataFrame:
    """Cleaned violation rows: standardised, coordinates typed, ZIP assigned.

    One row per input row, repeated rows kept, in the column layout of
    ``CLEANED_COLUMNS`` (columns the input lacks are left out), followed by
    any ``keep`` columns passed through unchanged.
    """
    require_columns(raw, REQUIRED)
    std = standardize(raw)
    zipped = assign_zip(std, boundaries, cell_size=cell_size)
    typed = zipped
    for c in ("latitude", "longitude"):
        if c in typed.columns:
            typed = typed.withColumn(c, parse_number(F.col(c).cast("string")))
    extra = [c for c in keep if c in typed.columns and c not in CLEANED_COLUMNS]
    return typed.select(*[c for c in CLEANED_COLUMNS if c in typed.columns], *extra)


def clean_export(raw: DataFrame, boundaries: DataFrame, attributes: DataFrame, cell_size: float = DEFAULT_CELL) -> DataFrame:
    """Cleaned rows that keep every input column and name the boundary feature around each row's point.

    One row per input row.  Each changed field is followed by its ``RAW_`` copy.
    ``boundaries`` are loaded features; ``attributes`` has their ``feature_id`` (each
    once) and any columns to add, which are named ``boundary_<column>``.  ``zipcode``
    is the feature's, else the stated one (``zipcode`` or ``postal_code``) in five characters.
    """
    require_columns(trim_column_names(raw), (*REQUIRED, "latitude", "longitude"))
    rows = standardize(raw)
    kept = [c for c in rows.columns if not c.startswith("RAW_") and c != "is_critical_description"]
    if "zipcode" not in kept:
        stated = F.col("postal_code") if "postal_code" in kept else F.lit(None).cast("string")
        rows, kept = rows.withColumn("zipcode", stated), [*kept, "zipcode"]
    for c in ("latitude", "longitude"):
        rows = rows.withColumn(c, parse_number(F.col(c).cast("string")))
    named = [F.col(c).alias(f"boundary_{c}") for c in attributes.columns]
    found = containing_feature(rows, "longitude", "latitude", boundaries, cell_size)
    found = found.join(attributes.select(*named), "boundary_feature_id", "left")
    found = found.withColumn("zipcode", F.coalesce("boundary_zipcode", normalize_zip("zipcode")))
    columns = [n for c in kept for n in (c, f"RAW_{c}") if n in found.columns]
    return found.select(*columns, "is_critical_description", *[f"boundary_{c}" for c in attributes.columns])
