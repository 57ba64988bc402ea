"""Approximate nearest neighbours with robust-pruned directed graphs, one per shard.

Vectors are dealt at random into shards, whose graphs are built once and stored.
The number of shards stops growing at ``SHARDS``, from where on the shards grow, so
that a query walks the same number of graphs however many vectors there are; only
shards of ``LARGEST`` vectors, which one task can hold, make it grow again.

In each shard, greedy searches over the graph so far propose neighbours for every vector, and pruning
keeps the nearest ones that no kept neighbour covers: a candidate goes when a
kept one is ``RELAX`` times nearer to it than the vector itself.  Links are also
added backwards and pruned again.  A query walks every shard's graph with a beam
and the best of all shards are merged.

The largest inner product becomes the smallest distance by one more component
that lifts all vectors to the same length.  Equal vectors share one graph node.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.llm.vectors import best_of, each_of, matrix, ranked, usable_vectors
from revisit.sources.storage import RunFolder
from revisit.sources.tables import read_table

# Vectors of a shard while there are few shards, then the number of shards, then vectors of a shard again.
SHARD, SHARDS, LARGEST = 8192, 24, 1 << 17
# Queries that walk a graph in one task at least, links of a node.
TOGETHER, LINKS = 4096, 32
# Width of the beam while building and while searching, nodes opened in one step.
BUILD_BEAM, BEAM, OPENED = 64, 192, 8
RELAX, ROUNDS = 1.2, 2


def walk(graph: np.ndarray, nodes: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Beam search for many queries at once: the nodes found and their scores, ``beam`` per query.

    Every step opens each query's best unopened nodes and keeps the best ``beam`` of
    all nodes seen, until all kept ones are open.  Missing places have node -1.
    """
    rows = np.arange(len(queries))[:, None]
    found = np.full((len(queries), beam), -1)
    scores = np.full((len(queries), beam), -np.inf, dtype=np.float32)
    seen = np.zeros((len(queries), len(nodes) + 1), dtype=bool)
    first = start[:beam]
    found[:, : len(first)], scores[:, : len(first)] = first, queries @ nodes[first].T
    seen[:, first], seen[:, -1] = True, True
    opened = found < 0
    while not opened.all():
        at = np.argpartition(np.where(opened, np.inf, -scores), min(OPENED, beam) - 1, axis=1)[:, :OPENED]
        fresh = np.where(opened[rows, at], -1, found[rows, at])
        opened[rows, at] = True
        near = np.where(fresh[:, :, None] < 0, -1, graph[fresh]).reshape(len(queries), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[rows, near]] = -1
        seen[rows, near] = True
        value = np.where(near < 0, -np.inf, np.einsum("qrd,qd->qr", nodes[near], queries))
        found, scores = np.hstack([found, near]), np.hstack([scores, value])
        opened = np.hstack([opened, near < 0])
        best = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
        found, scores, opened = found[rows, best], scores[rows, best], opened[rows, best]
    return found, scores


def prune(nodes: np.ndarray, own: np.ndarray, near: np.ndarray) -> np.ndarray:
    """For each node of ``own``, up to ``LINKS`` of its candidates ``near`` (-1: none) that cover the others."""
    rows = np.arange(len(own))
    near = np.sort(near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near[near == own[:, None]] = -1
    points = nodes[near]
    away = np.where(near < 0, np.inf, ((points - nodes[own][:, None]) ** 2).sum(axis=2))
    squares = (points**2).sum(axis=2)
    apart = squares[:, :, None] + squares[:, None, :] - 2 * (points @ points.transpose(0, 2, 1))
    kept = np.full((len(own), LINKS), -1)
    for place in range(LINKS):
        nearest = away.argmin(axis=1)
        alive = np.isfinite(away[rows, nearest])
        if not alive.any():
            break
        kept[:, place] = np.where(alive, near[rows, nearest], -1)
        away[apart[rows, nearest] * RELAX**2 <= away] = np.inf
        away[rows, nearest] = np.inf
    return kept


def build(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of every node (-1: none), and the nodes that searches start from."""
    rng = np.random.default_rng(0)
    count = len(nodes)
    graph = rng.integers(0, count, (count, LINKS))
    # The node nearest to the centre, and a few others so that far groups are reached.
    start = np.unique(np.append(rng.integers(0, count, 15), (nodes @ nodes.mean(axis=0)).argmax()))
    for _ in range(ROUNDS):
        for part in np.array_split(rng.permutation(count), -(-count // 512)):
            found, _ = walk(graph, nodes, nodes[part], start, BUILD_BEAM)
            graph[part] = prune(nodes, part, np.hstack([found, graph[part]]))
        # Backward links: the nodes that point at each node, nearest place first.
        source, place = np.nonzero(graph >= 0)
        target = graph[source, place]
        order = np.lexsort((place, target))
        source, target = source[order], target[order]
        turn = np.arange(len(target)) - np.searchsorted(target, target)
        back = np.full((count, 2 * LINKS), -1)
        fits = turn < back.shape[1]
        back[target[fits], turn[fits]] = source[fits]
        for part in np.array_split(np.arange(count), -(-count // 512)):
            graph[part] = prune(nodes, part, np.hstack([graph[part], back[part]]))
    return graph, start


def _lifted(vectors: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]]).astype(np.float32)


def _builder(k: int):
    """Function building the graph of one shard: a row for each distinct vector, with its ids and links."""

    def graph_rows(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("vec_id")
        ids = shard["vec_id"].to_numpy()
        distinct, node = np.unique(matrix(shard["vector"]), axis=0, return_inverse=True)
        # Ids of each distinct vector, in order; more than k + 1 copies can't all be among the best.
        order = np.argsort(node.ravel(), kind="stable")
        copies = [ids[c[: k + 1]] for c in np.split(order, np.cumsum(np.bincount(node.ravel()))[:-1])]
        graph, start = build(_lifted(distinct))
        nodes = np.arange(len(distinct))
        columns = {"node": nodes, "is_start": np.isin(nodes, start), "vec_ids": copies, "vector": list(distinct), "links": list(graph)}
        return pd.DataFrame({"shard": shard["shard"].iloc[0], **columns})

    return graph_rows


def _searcher(k: int):
    """Function walking the graph of one shard for the queries of a task."""

    def search(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(queries) and len(shard):
            shard, queries = shard.sort_values("node"), queries.sort_values("query_id")
            copies, vectors, graph = shard["vec_ids"].to_list(), matrix(shard["vector"]), matrix(shard["links"])
            nodes, start = _lifted(vectors), np.flatnonzero(shard["is_start"])
            for begin in range(0, len(queries), 256):
                part = queries.iloc[begin : begin + 256]
                wanted = matrix(part["vector"])
                lifted = np.hstack([wanted, np.zeros((len(part), 1))]).astype(np.float32)
                found, _ = walk(graph, nodes, lifted, start, BEAM)
                for query, vector, near in zip(part["query_id"], wanted, found):
                    near = near[near >= 0]
                    ids = np.concatenate([copies[n] for n in near])
                    scores = np.repeat([vectors[n] @ vector for n in near], [len(copies[n]) for n in near])
                    scores[ids == query] = -np.inf
                    rows += [(query, ids[i], scores[i]) for i in best_of(scores, ids, k)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return search


def shard_count(vectors: int) -> int:
    """Number of shards that so many vectors are dealt into."""
    return max(1, min(-(-vectors // SHARD), max(SHARDS, -(-vectors // LARGEST))))


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the k largest inner products of each query vector.

    ``vectors`` has ``vec_id, vector`` (see ``usable_vectors``) and ``is_query`` is a SQL
    condition on it.  Scores are exact; some of the true neighbours may be missed.
    A query's own id is no candidate of it; ties go to the smaller id.
    """
    run = RunFolder(vectors.sparkSession, "graph-search")
    kept = run.keep(vectors, "vectors")
    queries = kept.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("vector"))
    count = kept.count()
    shards = shard_count(count)
    # A task takes about as many queries as its graph has vectors, so graphs are copied only for many queries.
    slots = max(1, -(-queries.count() // max(TOGETHER, count // shards)))
    # More partitions than groups, so that few groups share a task.
    dealt = kept.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards))).repartition(4 * shards, "shard")
    graph_type = "shard long, node int, is_start boolean, vec_ids array<long>, vector array<double>, links array<int>"
    graphs = run.keep(dealt.groupBy("shard").applyInPandas(_builder(k), graph_type), "graphs")

    left = queries.select(
        "*", F.pmod(F.xxhash64("query_id"), F.lit(slots)).alias("slot"), each_of(shards).alias("shard")
    )
    right = graphs.select("*", each_of(slots).alias("slot"))
    groups = 4 * shards * slots
    found = (
        left.repartition(groups, "shard", "slot").groupBy("shard", "slot")
        .cogroup(right.repartition(groups, "shard", "slot").groupBy("shard", "slot"))
        .applyInPandas(_searcher(k), "query_id long, vec_id long, score double")
    )
    return ranked(found, k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, about the 20 others with the largest inner product."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings")).where(F.exists("vector", lambda x: x != 0))
    return nearest_neighbours(vectors, "vec_id % 20 = 0", 20)
