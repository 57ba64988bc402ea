"""Weighted hygiene index over the visit history.

    scale(v)          = (v - min v) / (max v - min v + 1e-9)
    score_filled      = score, or the exact median score where null
    hygiene_index_raw = w_s scale(score_filled) + w_c scale(critical) + w_v scale(violations)
    hygiene_index     = 100 (raw - min raw) / (max raw - min raw + 1e-9)

Minimum, maximum and median are taken over the whole table.  They are scalar
subqueries: Spark computes each one-row aggregate once (partial aggregates on
every task, one small merge) and uses the value as a constant, so no window
over the whole table and no join is needed.  The median of a score column holds
one entry per distinct score, which stays small however many visits there are.
Higher means worse.  Nothing is clipped; a constant component adds 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPSILON = 1e-9


def _scale(v: Column, lo: Column, hi: Column) -> Column:
    return (v - lo) / (hi - lo + F.lit(EPSILON))


def _with_statistics(rows: DataFrame, name: str, statistics: Column, within: Sequence[str]) -> DataFrame:
    """Add one struct of statistics to every row: of the whole table, or of the rows equal in ``within``.

    Attached once as a column, so the plan holds one subquery or join per
    statistics row however many expressions read its fields.
    """
    if not within:
        return rows.withColumn(name, rows.select(statistics).scalar())
    return rows.join(rows.groupBy(*within).agg(statistics.alias(name)), list(within))


def _measured(history: DataFrame, within: Sequence[str]) -> tuple[DataFrame, Column, list[Column]]:
    """The history with its statistics in ``_stats``, the filled score, and the three scaled measures."""
    crit = F.coalesce(F.col("critical_violations"), F.lit(0)).cast("double")
    viol = F.coalesce(F.col("violation_count"), F.lit(0)).cast("double")
    statistics = F.struct(
        F.median("score").alias("median"),
        # The median lies between them, so these bound score_filled too.
        F.min("score").alias("s_lo"),
        F.max("score").alias("s_hi"),
        F.min(crit).alias("c_lo"),
        F.max(crit).alias("c_hi"),
        F.min(viol).alias("v_lo"),
        F.max(viol).alias("v_hi"),
    )
    st = F.col("_stats")
    filled = F.coalesce(F.col("score"), st["median"])
    scaled = [_scale(filled, st["s_lo"], st["s_hi"]), _scale(crit, st["c_lo"], st["c_hi"]), _scale(viol, st["v_lo"], st["v_hi"])]
    return _with_statistics(history, "_stats", statistics, within), filled, scaled


def scaled_measures(history: DataFrame) -> DataFrame:
    """Add ``score_scaled``, ``critical_scaled`` and ``count_scaled``, the measures that the index weighs."""
    staged, _, scaled = _measured(history, ())
    names = ("score_scaled", "critical_scaled", "count_scaled")
    return staged.select("*", *[c.alias(n) for n, c in zip(names, scaled)]).drop("_stats")


def hygiene_index(
    history: DataFrame,
    weight_score: float = 0.4,
    weight_critical: float = 0.5,
    weight_violation_count: float = 0.1,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``score_filled``, ``hygiene_index_raw`` and ``hygiene_index``.

    Null violation counts are taken as 0 for scaling only; the stored columns
    are unchanged.  If every score is null, so are all three new columns.  With
    ``within`` (columns that are never null), each of its values is scored by itself.
    """
    staged, filled, (score, critical, count) = _measured(history, within)
    raw = F.lit(weight_score) * score + F.lit(weight_critical) * critical + F.lit(weight_violation_count) * count
    with_raw = staged.withColumn("score_filled", filled.cast("double")).withColumn("hygiene_index_raw", raw).drop("_stats")
    bounds = F.struct(F.min("hygiene_index_raw").alias("lo"), F.max("hygiene_index_raw").alias("hi"))
    rs = F.col("_raw_stats")
    index = F.lit(100.0) * _scale(F.col("hygiene_index_raw"), rs["lo"], rs["hi"])
    return _with_statistics(with_raw, "_raw_stats", bounds, within).withColumn("hygiene_index", index).drop("_raw_stats")
