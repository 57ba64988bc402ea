"""Summaries of scored visits by area and period.

One ``groupBy(area, period)`` with partial aggregation on every task.  The area
column is a parameter, so the same operator summarises by ZIP, neighbourhood,
cuisine or district; the period is a calendar day, week, month, quarter or year.

The exact median keeps one entry per distinct index value of a group.  Index
values come from a handful of discrete inputs (score, critical count, violation
count), so that stays small even for a very large group.  ``approx=True``
switches to a mergeable quantile sketch and a HyperLogLog distinct count for
inputs where even that is too much.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.functions import closure_flag, period_start

# Relative rank accuracy of the approximate median is 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000
# log2 of the register count of the distinct-count sketch (relative error ~0.4%).
HLL_LG_K = 16

SUMMARY_MEASURES = (
    "mean_hygiene_index",
    "median_hygiene_index",
    "inspections",
    "unique_establishments",
    "mean_score",
    "mean_critical_violations",
    "closure_share",
)


def area_period_summary(
    scored: DataFrame,
    area_col: str = "zipcode",
    date_col: str = "inspection_date",
    freq: str = "M",
    approx: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Seven measures per (area, period) present; empty periods are not filled.

    Rows with a null area or date are dropped.  Means skip nulls; the median is
    exact (mean of the middle pair) unless ``approx``; ``closure_share`` counts
    a null action as not closed.  The columns ``within`` keep tables of their own apart.
    """
    rows = scored.where(F.col(area_col).isNotNull() & F.col(date_col).isNotNull()).withColumn(
        "period", period_start(date_col, freq)
    )
    if approx:
        median = F.percentile_approx("hygiene_index", 0.5, APPROX_ACCURACY)
        distinct = F.hll_sketch_estimate(F.hll_sketch_agg("camis", HLL_LG_K))
    else:
        median = F.median("hygiene_index")
        distinct = F.count_distinct("camis")
    return rows.groupBy(*within, area_col, "period").agg(
        F.avg("hygiene_index").alias("mean_hygiene_index"),
        median.cast("double").alias("median_hygiene_index"),
        F.count("inspection_number").alias("inspections"),
        distinct.cast("long").alias("unique_establishments"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("critical_violations").cast("double")).alias("mean_critical_violations"),
        F.avg(closure_flag("action").cast("double")).alias("closure_share"),
    )


def latest_per_area(summary: DataFrame, area_col: str = "zipcode") -> DataFrame:
    """Each area's own newest period row, all columns kept.

    ``max_by`` over a struct of the row is a plain aggregation with partial
    results on every task, so a large area never sorts in one task.
    """
    if "period" not in summary.columns:
        return summary
    rest = [c for c in summary.columns if c != area_col]
    latest = summary.groupBy(area_col).agg(F.max_by(F.struct(*rest), F.col("period")).alias("_row"))
    return latest.select(area_col, *[F.col(f"_row.{c}").alias(c) for c in rest])


def area_time_series(summary: DataFrame, area: str, value_col: str = "mean_hygiene_index", area_col: str = "zipcode") -> DataFrame:
    """The ordered ``(period, value)`` points of one area; missing periods stay missing."""
    return (
        summary.where(F.col(area_col) == F.lit(area))
        .select("period", F.col(value_col).cast("double").alias("value"))
        .orderBy("period")
    )


def distinct_areas(summary: DataFrame, area_col: str = "zipcode") -> DataFrame:
    """Areas with at least one summary row."""
    return summary.select(area_col).where(F.col(area_col).isNotNull()).distinct()


def sample_area_series(summary: DataFrame, value_col: str = "mean_hygiene_index", area_col: str = "zipcode") -> DataFrame:
    """The series of the smallest area, with the area on every row; empty if none.

    The smallest area is a scalar subquery, so the choice stays inside the plan.
    """
    smallest = summary.select(F.min(area_col)).scalar()
    return (
        summary.where(F.col(area_col) == smallest)
        .select(area_col, "period", F.col(value_col).cast("double").alias("value"))
        .orderBy("period")
    )
