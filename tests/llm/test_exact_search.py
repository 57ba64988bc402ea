"""Exact search against all inner products of small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest

from revisit.llm import exact_search
from revisit.llm.exact_search import exact_top_k
from revisit.llm.vectors import usable_vectors


def invented(seed=0):
    rng = np.random.default_rng(seed)
    rows = [[float(x) for x in np.floor(rng.normal(size=6) * rng.choice([2, 20]))] for _ in range(700)]
    rows[100:260] = [rows[5]] * 160
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0] * 3]
    return [(3 * i, v, "x") for i, v in enumerate(rows)] + [(5000 + i, v, "x") for i, v in enumerate(odd)] + [(None, rows[0], "x")]


@pytest.mark.parametrize("ring,together", [(2048, 4096), (50, 10)])
def test_matches_all_products(spark, monkeypatch, ring, together):
    monkeypatch.setattr(exact_search, "RING", ring)
    monkeypatch.setattr(exact_search, "TOGETHER", together)
    table = spark.createDataFrame(invented(), "vec_id long, embedding array<double>, score string").repartition(3)
    found = [tuple(r) for r in exact_top_k(usable_vectors(table), "vec_id % 10 = 0", 5).collect()]
    good = {i: np.array(v) for i, v, _ in invented()[:700]}
    expected = []
    for query in (i for i in good if i % 10 == 0):
        best = sorted((-float(good[query] @ v), i) for i, v in good.items() if i != query)[:5]
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(found) == sorted(expected)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    found = exact_top_k(usable_vectors(table), "vec_id = 0", 5).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 1, 5.0), (2, 2, 0.0)]
    assert exact_top_k(usable_vectors(table.limit(0)), "vec_id = 0", 5).count() == 0
