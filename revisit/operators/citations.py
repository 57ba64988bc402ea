"""Sets of violations that are often cited together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.sources.storage import RunFolder

# A set must be cited together at one visit in so many.
ONE_VISIT_IN = 100


def cited_together(rows: DataFrame, one_in: int = ONE_VISIT_IN) -> DataFrame:
    """``codes, visits, share, lift`` of every set of two or more codes that one visit in ``one_in`` cites.

    ``rows`` has ``camis, inspection_date, violation_code``; rows without a date or
    code are ignored, and repeated rows count once.  ``lift`` compares the set's share of
    visits with what unrelated codes would give.
    """
    run = RunFolder(rows.sparkSession, "cited-together")
    cited = rows.where("inspection_date IS NOT NULL AND violation_code IS NOT NULL")
    visits = run.keep(cited.groupBy("camis", "inspection_date").agg(F.collect_set("violation_code").alias("items")).select("items"), "visits")
    total = visits.count()
    # Half a visit less than the fewest that count, so that rounding of the share never moves the border.
    fewest = max(1, -(-total // one_in)) - 0.5
    found = FPGrowth(minSupport=fewest / max(total, 1)).fit(visits).freqItemsets
    sets = run.keep(found.select(F.array_sort("items").alias("codes"), F.col("freq").alias("visits")), "sets")
    single = sets.where(F.size("codes") == 1).select(F.col("codes")[0].alias("code"), (F.col("visits") / total if total else F.lit(None)).alias("alone"))
    several = sets.where(F.size("codes") > 1)
    unrelated = several.select("codes", "visits", F.explode("codes").alias("code")).join(single, "code").groupBy("codes", "visits").agg(F.product("alone").alias("chance"))
    share = F.col("visits") / F.lit(max(total, 1))
    return unrelated.select("codes", "visits", share.alias("share"), (share / F.col("chance")).alias("lift"))
