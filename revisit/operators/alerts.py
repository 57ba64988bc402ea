"""Months in which critical violations rose by more than chance explains."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Months that a month is compared with, and the chance of a false alert among all areas of a month.
BASE_MONTHS = 12
FALSE_ALERTS = 0.05


def chance_of_at_least(hits: int, drawn: int, marked: int, total: int) -> float:
    """Chance of ``hits`` or more marked ones among ``drawn`` out of ``total``, of which ``marked`` are marked.

    Every possible count is weighed against the most likely one, each weight following from
    the one before, so the result is exact up to rounding.
    """
    fewest, most = max(0, drawn - (total - marked)), min(drawn, marked)
    if hits <= fewest:
        return 1.0
    if hits > most:
        return 0.0
    i = np.arange(fewest, most, dtype=np.float64)
    steps = np.log((marked - i) * (drawn - i)) - np.log((i + 1) * (total - marked - drawn + i + 1))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.exp(weights - weights.max())
    return float(min(1.0, weights[hits - fewest :].sum() / weights.sum()))


@F.pandas_udf(DoubleType())
def _p_value(hits: pd.Series, drawn: pd.Series, marked: pd.Series, total: pd.Series) -> pd.Series:
    return pd.Series([chance_of_at_least(*row) for row in zip(hits, drawn, marked, total)], dtype="float64")


def critical_rises(monthly: DataFrame, area: str = "zipcode") -> DataFrame:
    """Compare each month's share of critical visits with the area's twelve months before.

    ``monthly`` has ``period, visits, critical_visits`` per area.  Months whose
    area had no visit in the twelve before are left out.  An alert needs a
    chance that stays small when multiplied by the number of areas compared in that month.
    """
    month = F.year("period") * 12 + F.month("period")
    before = Window.partitionBy(area).orderBy("_month").rangeBetween(-BASE_MONTHS, -1)
    based = monthly.withColumn("_month", month).select(
        area,
        "period",
        "visits",
        "critical_visits",
        F.sum("visits").over(before).alias("base_visits"),
        F.sum("critical_visits").over(before).alias("base_critical_visits"),
    )
    critical, total = F.col("critical_visits") + F.col("base_critical_visits"), F.col("visits") + F.col("base_visits")
    judged = based.where("base_visits >= 1").withColumn("p_value", _p_value("critical_visits", "visits", critical, total))
    compared = F.count("period").over(Window.partitionBy("period"))
    return judged.withColumn("alert", F.col("p_value") * compared <= FALSE_ALERTS)
