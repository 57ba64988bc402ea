"""Visit history per establishment.

Violation rows collapse to one row per (establishment, visit time); visits are
then numbered in time order with the previous visit and the gap to it.

Numbering is done in two levels so that one establishment with a large share of
all visits (a bulk permit) never lands in a single task:

1. rows are numbered within (key, month bucket) by a window;
2. a summary with one row per (key, bucket) gives each bucket its running
   offset and the last visit of the bucket before it;
3. the summary is joined back on (key, bucket).

The summary has at most one row per establishment and month, so its own window
over the key stays small however hot the key is.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revisit.functions import days_between


def row_order(df: DataFrame) -> Column | None:
    """Landing order of the rows, when the table records it.

    Landed tables carry ``source_page, source_line``; CSV files read with
    ``load_csv`` carry ``source_file, source_line``, and landed export pages
    ``download_id, row_order``.
    """
    for cols in (("source_page", "source_line"), ("source_file", "source_line"), ("download_id", "row_order")):
        if all(c in df.columns for c in cols):
            return F.struct(F.col(cols[0]).alias("source_page"), F.col(cols[1]).alias("source_line"))
    return None


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    number_col: str = "seq",
    prev_col: str | None = "prev",
    bucket: Column | None = None,
) -> DataFrame:
    """Number rows 1, 2, ... within ``keys`` by ``order``, with the previous ``order``.

    ``order`` must be unique within ``keys`` and not null.  ``bucket`` must not
    decrease with ``order``; it defaults to the calendar month of ``order``.
    """
    keys = list(keys)
    bucket = F.trunc(F.to_date(F.col(order)), "month") if bucket is None else bucket
    local = Window.partitionBy(*keys, "_bucket").orderBy(order)
    staged = df.withColumn("_bucket", bucket).withColumn("_local", F.row_number().over(local))
    if prev_col:
        staged = staged.withColumn("_local_prev", F.lag(order).over(local))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    summary = (
        staged.groupBy(*keys, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"), F.max(order).alias("_last"))
        .withColumn(
            "_offset",
            F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .withColumn("_before", F.lag("_last").over(across))
        .drop("_n", "_last")
    )
    out = staged.join(summary, [*keys, "_bucket"], "inner")
    out = out.withColumn(number_col, (F.col("_offset") + F.col("_local")).cast("long"))
    if prev_col:
        out = out.withColumn(prev_col, F.coalesce(F.col("_local_prev"), F.col("_before")))
    return out.drop("_bucket", "_local", "_local_prev", "_offset", "_before")


HISTORY_COLUMNS = (
    "camis",
    "inspection_date",
    "violation_count",
    "critical_violations",
    "score",
    "grade",
    "action",
    "inspection_number",
    "prev_inspection_date",
    "days_since_prev",
)


def visit_partials(
    cleaned: DataFrame,
    carry: Iterable[str] = ("zipcode",),
    id_col: str = "camis",
    date_col: str = "inspection_date",
    within: Sequence[str] = (),
) -> DataFrame:
    """Mergeable per-visit aggregates of cleaned rows.

    One row per (id, visit time) with the violation and critical counts and, for
    score, grade, action and each ``carry`` column, ``struct(order, value)`` of
    its first non-null value in landing order.  Partials of disjoint row sets
    merge with ``merge_partials``, which is how the streaming history keeps up.
    """
    carry = [c for c in carry]
    missing = [c for c in ("score", "grade", "action", "is_critical_description", *carry) if c not in cleaned.columns]
    if missing:
        raise ValueError(f"history needs column(s): {', '.join(missing)}")
    count_col = "violation_code" if "violation_code" in cleaned.columns else "violation_description"
    order = row_order(cleaned)
    if order is None:
        raise ValueError("history needs the rows' landing order, such as source_page and source_line")

    def first(c):
        return F.min(F.when(F.col(c).isNotNull(), F.struct(order.alias("order"), F.col(c).alias("value")))).alias(c)

    return (
        cleaned.where(F.col(id_col).isNotNull() & F.col(date_col).isNotNull())
        .groupBy(*within, id_col, date_col)
        .agg(
            F.count(count_col).alias("violation_count"),
            F.count_if(F.col("is_critical_description")).alias("critical_violations"),
            *[first(c) for c in ("score", "grade", "action", *carry)],
        )
    )


def merge_partials(partials: DataFrame, id_col: str = "camis", date_col: str = "inspection_date") -> DataFrame:
    """Combine visit partials of several row sets into one row per visit."""
    firsts = [c for c in partials.columns if c not in (id_col, date_col, "violation_count", "critical_violations")]
    return partials.groupBy(id_col, date_col).agg(
        F.sum("violation_count").cast("long").alias("violation_count"),
        F.sum("critical_violations").cast("long").alias("critical_violations"),
        *[F.min(c).alias(c) for c in firsts],
    )


def history_from_partials(
    partials: DataFrame,
    carry: Iterable[str] = ("zipcode",),
    id_col: str = "camis",
    date_col: str = "inspection_date",
    within: Sequence[str] = (),
) -> DataFrame:
    """Number the visits of merged partials and add the gap to the previous visit."""
    carry = [c for c in carry]
    visits = partials.select(
        *within,
        id_col,
        date_col,
        "violation_count",
        "critical_violations",
        *[F.col(f"{c}.value").alias(c) for c in ("score", "grade", "action", *carry)],
    )
    numbered = number_within(visits, [*within, id_col], date_col, "inspection_number", "prev_inspection_date")
    numbered = numbered.withColumn("days_since_prev", days_between("prev_inspection_date", date_col))
    rest = [c for c in HISTORY_COLUMNS if c not in (id_col, date_col)]
    return numbered.select(*within, id_col, date_col, *carry, *rest)


def establishment_history(
    cleaned: DataFrame,
    carry: Iterable[str] = ("zipcode",),
    id_col: str = "camis",
    date_col: str = "inspection_date",
    within: Sequence[str] = (),
) -> DataFrame:
    """One row per establishment visit, numbered in time order.

    Rows without id or visit time are dropped.  ``violation_count`` counts
    non-null codes (descriptions when the code column is absent);
    ``critical_violations`` counts flagged rows; score, grade, action and the
    ``carry`` columns take the first non-null value in landing order, each on
    its own.  Visits at the same instant merge.  Columns: id, date, the carried
    columns, then ``HISTORY_COLUMNS`` from ``violation_count`` on.  With ``within``,
    such as a download id, each of its values has a history of its own, and these
    columns come first.
    """
    partials = visit_partials(cleaned, carry, id_col, date_col, within)
    return history_from_partials(partials, carry, id_col, date_col, within)
