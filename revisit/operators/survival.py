"""Survival curves: the share of units still without an event so long after their start."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_curves(units: DataFrame, group: str) -> DataFrame:
    """``<group>, days, at_risk, closures, survival`` at every time with an event (Kaplan and Meier).

    ``units`` has one row per unit with its ``group``, ``days`` observed until its
    event or the end, and ``closed`` (true: it ended with the event).  Units observed
    for less than ``days`` no longer count as at risk.

    Units are counted per group and day first, so the running sums see at most one
    row for each day of the calendar however many units a group has.
    """
    days = units.groupBy(group, "days").agg(F.count("days").alias("n"), F.count_if("closed").alias("closures"))
    later = Window.partitionBy(group).orderBy(F.desc("days"))
    so_far = Window.partitionBy(group).orderBy("days")
    events = days.withColumn("at_risk", F.sum("n").over(later)).where("closures > 0")
    left = F.product((F.col("at_risk") - F.col("closures")) / F.col("at_risk")).over(so_far)
    return events.select(group, "days", "at_risk", "closures", left.alias("survival"))
