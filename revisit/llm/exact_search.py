"""Exact search for the largest inner products, with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it.  Sorted by that
key, the vectors are cut into blocks, each a ring (annulus) around one pivot.  A
query first searches the ring that holds its own vector, which gives a score to
beat.  By the triangle inequality, a ring around pivot p with distances low to
high lies at least ``max(|q - p| - high, low - |q - p|)`` away from query q, which
bounds its scores; only rings that can still beat the query's score are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.llm.vectors import best_of, each_of, matrix, ranked, usable_vectors
from revisit.sources.storage import RunFolder
from revisit.sources.tables import read_table

# Pivots of the index, vectors of a ring, and queries that meet a ring in one task.
PIVOTS, RING, TOGETHER = 64, 2048, 4096


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1)[None, :] - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def ring_index(vectors: DataFrame, pivots: np.ndarray, run: RunFolder) -> DataFrame:
    """``vec_id, vector, away, pivot, distance, ring``: every vector with its key and its ring's number.

    ``away`` holds the distances to all pivots.
    """

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            away = _distances(matrix(batch["vector"]), pivots)
            nearest = away.argmin(axis=1)
            yield batch.assign(away=list(away), pivot=nearest, distance=away[np.arange(len(away)), nearest])

    keyed = vectors.mapInPandas(key, "vec_id long, vector array<double>, away array<double>, pivot int, distance double")
    order = ["pivot", "distance", "vec_id"]
    placed = keyed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    return run.keep(placed.withColumn("ring", F.xxhash64("pivot", F.floor(F.col("place") / RING))).drop("place"), "rings")


def _searcher(k: int):
    """Function scoring the queries of a task against one ring."""

    def search(queries: pd.DataFrame, ring: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(queries) and len(ring):
            ids, vectors = ring["vec_id"].to_numpy(), matrix(ring["vector"])
            for start in range(0, len(queries), 256):
                part = queries.iloc[start : start + 256]
                scores = matrix(part["vector"]) @ vectors.T
                for query, beat, row in zip(part["query_id"], part["beat"], scores):
                    row[(ids == query) | (row < beat)] = -np.inf
                    rows += [(query, ids[at], row[at]) for at in best_of(row, ids, k)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return search


def _search(pairs: DataFrame, rings: DataFrame, slots: int, k: int) -> DataFrame:
    """Score ``ring, query_id, vector, beat`` pairs; a ring with very many queries is searched in several tasks."""
    # Aliases keep the columns apart from those of the rings, which the queries come from.
    left = pairs.select(*[F.col(c).alias(c) for c in ("ring", "query_id", "vector", "beat")])
    left = left.withColumn("slot", F.pmod(F.xxhash64("query_id"), F.lit(slots)))
    right = rings.select("ring", "vec_id", "vector", each_of(slots).alias("slot"))
    return (
        left.groupBy("ring", "slot")
        .cogroup(right.groupBy("ring", "slot"))
        .applyInPandas(_searcher(k), "query_id long, vec_id long, score double")
    )


def exact_top_k(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k largest inner products of each query vector.

    ``vectors`` has ``vec_id, vector`` (see ``usable_vectors``) and ``is_query`` is a SQL
    condition on it.  A query's own id is no candidate of it; ties go to the smaller id.
    """
    run = RunFolder(vectors.sparkSession, "exact-search")
    # A bounded choice: the lowest hashes of ids.
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([r.vector for r in chosen]) if chosen else np.zeros((1, 1))
    rings = ring_index(vectors, pivots, run)
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    queries = rings.where(is_query).select(F.col("vec_id").alias("query_id"), "vector", "away", norm.alias("norm"), "ring")
    slots = max(1, -(-queries.count() // TOGETHER))
    home = run.keep(_search(queries.withColumn("beat", F.lit(float("-inf"))), rings, slots, k), "home")
    reached = home.groupBy("query_id").agg(F.count("score").alias("n"), F.min("score").alias("lowest"))
    beat = reached.select("query_id", F.when(F.col("n") == k, F.col("lowest")).alias("lowest"))
    summary = rings.groupBy(F.col("ring").alias("other"), "pivot").agg(
        F.min("distance").alias("low"), F.max("distance").alias("high"), F.max(norm).alias("largest")
    )
    away = F.col("away")[F.col("pivot")]
    gap = F.greatest(F.lit(0.0), away - F.col("high"), F.col("low") - away)
    # The small allowance covers rounding of the distances.
    bound = (F.col("norm") + F.col("largest") - gap * gap) / 2 + (F.col("norm") + F.col("largest")) * 1e-9
    # The query set meets every ring's summary, one row per RING vectors.
    pairs = (
        queries.join(beat, "query_id", "left")
        .withColumn("beat", F.coalesce("lowest", F.lit(float("-inf"))))
        .crossJoin(summary)
        .where((F.col("other") != F.col("ring")) & (bound >= F.col("beat")))
        .select(F.col("other").alias("ring"), "query_id", "vector", "beat")
    )
    return ranked(home.union(_search(pairs, rings, slots, k)), k)


def nearest_by_integer_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, the 5 others with the largest inner product of components in 256ths."""
    whole = F.transform("vector", lambda x: F.floor(x * 256).cast("double"))
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings")).withColumn("vector", whole)
    return exact_top_k(vectors, "vec_id % 50 = 0", 5).withColumn("score", F.col("score").cast("long"))
