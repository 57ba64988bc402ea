"""Graph search: recall against all inner products, exact scores, copies and small tables."""

from __future__ import annotations

import numpy as np
import pytest

from revisit.llm import graph_search
from revisit.llm.graph_search import nearest_neighbours
from revisit.llm.vectors import usable_vectors

SCHEMA = "vec_id long, embedding array<double>, score string"


@pytest.mark.parametrize("shard,lengths", [(8192, 1.0), (700, 3.0)])
def test_recall_and_scores(spark, monkeypatch, shard, lengths):
    monkeypatch.setattr(graph_search, "SHARD", shard)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 24)) * rng.uniform(1, lengths, (2000, 1))
    vectors[500:900] = vectors[3]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)] + [(5000, None, "x"), (None, [0.0] * 24, "x")]
    found = nearest_neighbours(usable_vectors(spark.createDataFrame(rows, SCHEMA)), "vec_id % 20 = 0", 20).collect()
    by_query = {}
    for row in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        assert row.score == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12)
        by_query.setdefault(row.query_id, []).append(row.vec_id)
    hits = 0
    for query, ids in by_query.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(2000), -scores))[:20]) & set(ids))
        assert len(set(ids)) == 20 and query not in ids
    assert len(by_query) == 100 and hits >= 0.95 * 2000


def test_each_graph_is_built_once(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "SHARD", 100)
    monkeypatch.setattr(graph_search, "SHARDS", 3)
    monkeypatch.setattr(graph_search, "TOGETHER", 10)
    built = spark.sparkContext.accumulator(0)
    build = graph_search.build

    def counted(nodes):
        built.add(len(nodes))
        return build(nodes)

    monkeypatch.setattr(graph_search, "build", counted)
    vectors = np.random.default_rng(2).normal(size=(900, 8))
    table = usable_vectors(spark.createDataFrame([(i, [float(x) for x in v], "") for i, v in enumerate(vectors)], SCHEMA))
    # All vectors are queries, so every graph is walked by several tasks.
    assert nearest_neighbours(table, "true", 5).count() == 900 * 5
    assert built.value == 900


def test_shards_grow_before_their_number():
    assert [graph_search.shard_count(n) for n in (0, 8192, 8193, 600_000, 3_000_000, 13_000_000)] == [1, 1, 2, 24, 24, 100]


def test_few_and_no_vectors(spark):
    table = usable_vectors(spark.createDataFrame([(0, [1.0, 2.0], ""), (1, [3.0, 1.0], ""), (2, [1.0, 2.0], "")], SCHEMA))
    found = nearest_neighbours(table, "vec_id = 0", 20).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [(1, 1, 5.0), (2, 2, 5.0)]
    assert nearest_neighbours(table.limit(0), "vec_id = 0", 20).count() == 0
