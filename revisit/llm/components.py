"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.sources.storage import RunFolder


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the lowest node around it (``a > b`` throughout)."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
    return links.join(lowest, "b").select("a", F.least("b", "low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the lowest of them (``a > b`` throughout)."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
    return moved.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame, run: RunFolder, name: str) -> DataFrame:
    """``node, root`` for every linked node, where root is the lowest node it can reach.

    ``links`` has two long columns ``a, b`` in any direction; loops and repeated
    links do no harm, and an empty table gives an empty result.  Rounds of two
    star contractions run until nothing changes.  The lowest neighbour comes
    from an aggregation and a join, so a node with very many links is never
    gathered in one task.
    """
    state = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before, done = None, 0
    while True:
        state = run.keep(_small_star(_large_star(state)), f"{name}-{done}")
        if done:
            run.remove(f"{name}-{done - 1}")
        now = state.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, done = now, done + 1
