"""Source mixing against the targets worked out in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

from revisit.llm.mixing import mixed_documents, mixed_sizes


def corpus():
    rng = random.Random(3)
    rows = []
    for doc in range(1200):
        source = rng.choice(["a", "a", "a", "a", "b", "Z", "é", None])
        rows.append((doc, " ".join(["word"] * rng.randint(0, 40)) if doc % 50 else None, source, "x"))
    return rows + [(2000, "one long text " * 900, "b", "x"), (2001, "", "empty source", "x")]


def targets(sizes, share=1.5):
    """Share by weight; what exceeds twice a source's size goes to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        rest = total - sum(2 * sizes[s] for s in full)
        free = sum(w for s, w in weight.items() if s not in full)
        target = {s: 2 * sizes[s] if s in full else rest * weight[s] / free for s in names}
        above = {s for s in names if s not in full and target[s] > 2 * sizes[s]}
        if not above:
            return target
        full |= above


def test_targets_are_met_and_reruns_agree(spark):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, source string, size string")
    found = mixed_sizes(docs).collect()
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for doc, text, source, _ in corpus():
        sizes[source] += len((text or "").split())
        largest[source] = max(largest[source], len((text or "").split()))
    expected = targets(sizes)
    for row in found:
        taken[row.source] += row.taken
        assert row.source_size == sizes[row.source]
        assert abs(row.target - expected[row.source]) < 1e-6
        assert row.taken in (0, row.size, 2 * row.size)
    assert len(found) == len(corpus())
    assert all(abs(taken[s] - expected[s]) <= largest[s] / 2 + 1e-6 for s in sizes)
    assert sorted(found, key=str) == sorted(mixed_sizes(docs.repartition(5)).collect(), key=str)


def test_documents_come_whole_and_as_often_as_taken(spark):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, source string, named string")
    words = {r.doc_id: (r.size, r.taken) for r in mixed_sizes(docs).collect()}
    rows = mixed_documents(docs).collect()
    copies = defaultdict(int)
    for row in rows:
        copies[row.doc_id] += 1
    assert rows[0].asDict().keys() == {"doc_id", "text", "source", "named"}
    assert all(copies[doc] * size == taken for doc, (size, taken) in words.items())
    originals = {r[0]: tuple(r) for r in corpus()}
    assert all(tuple(r) == originals[r.doc_id] for r in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixed_sizes(docs).count() == 0 and mixed_documents(docs).count() == 0
