"""Near-duplicate groups against a comparison of all pairs of small invented texts."""

from __future__ import annotations

import random

import pytest

from revisit.llm import near_duplicates as nd


def shingles(text):
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def groups(rows):
    """Smallest reachable id of each id, by comparing all pairs."""
    sets = {doc: shingles(text) for doc, text in rows}
    root = {doc: doc for doc in sets}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc: find(doc) for doc in sets}


def invented_copies():
    """Two texts with many edited copies each, exact copies, short texts and blanks."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(4000)]
    rows = []
    for size in (60, 300):
        base = rng.choices(vocabulary, k=size)
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.choice((0, 1, 1, 2, 3, 6, 12))):
                copy[rng.randrange(size)] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    rows += [" ".join(rng.choices(vocabulary, k=40)) for _ in range(20)]
    rows += ["One two", "one\ttwo ", "one two three", "", "  \n", None, "ÄPFEL und", "äpfel und"]
    rng.shuffle(rows)
    return [(3 * i + 1, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize("block", [256, 8])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    rows = invented_copies()
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, content string, node int")
    found = {r.doc_id: r for r in nd.near_duplicates(docs).collect()}
    expected = groups(rows)
    assert {d: r.component_id for d, r in found.items()} == expected
    assert all(r.kept == (d == expected[d]) for d, r in found.items())
    assert {d: r.n_shingles for d, r in found.items()} == {d: len(shingles(t)) for d, t in rows}


def test_repeated_and_missing_ids(spark):
    same, other = "a b c d e f g", "h i j k l m n"
    rows = [(5, same), (5, other), (7, other), (9, same), (9, same), (None, same), (11, None)]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (5, 5, True), (5, 5, True), (7, 5, False), (9, 5, False), (9, 5, False), (11, 11, True)
    ]


def test_corpora_lose_copies_from_80_percent_on(spark):
    words = [f"w{i}" for i in range(104)]
    # Each text has 100 shingles.  Ten other words at an end leave 90 shared of 110 (82 percent), twelve 88 of 112 (79 percent).
    rows = []
    for i in range(40):
        base = [f"{w}x{i}" for w in words]
        rows += [(3 * i, " ".join(base)), (3 * i + 1, " ".join(base[:94] + [f"y{i}n{k}" for k in range(10)]))]
        rows += [(3 * i + 2, " ".join([f"z{i}n{k}" for k in range(12)] + base[12:]))]
    kept = nd.without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in kept) == sorted([*range(0, 120, 3), *range(2, 120, 3)])


def test_different_texts_of_one_id_stay(spark):
    same, other, third = "a b c d e f g", "h i j k l m n", "o p q r s t u"
    rows = [(5, same), (5, other), (7, other), (3, same), (9, third), (9, third), (None, third), (None, "v w"), (None, None)]
    kept = nd.without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, "v w"), (3, same), (5, other), (9, third)]


def test_bands_find_nearly_every_similar_pair():
    for percent in (80, 85, 99):
        assert (1 - (percent / 100) ** nd.ROWS) ** nd.band_count(percent) < 1e-6
    assert nd.band_count(85) == 25 and nd.band_count(100) >= 1


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
