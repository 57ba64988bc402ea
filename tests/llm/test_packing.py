"""Packed sequences: whole texts, room and conflicts, on invented documents."""

from __future__ import annotations

import random
from collections import defaultdict

from revisit.llm import packing
from revisit.llm.packing import best_fit, pack_documents, packed_texts, split_words

SCHEMA = "doc_id long, text string, source string, row string"


def corpus():
    rng = random.Random(4)
    rows = []
    for doc in range(500):
        size = rng.choice([0, 1, 5, 20, 60, 99, 100, 101, 350])
        text = "  ".join(f"w{rng.randrange(9)}" for _ in range(size)) + rng.choice(["", "\n"])
        rows.append((doc, text, rng.choice(["hot", "hot", "a", "b", "c", None]), "x"))
    rows += [(600 + i, "Same text here", "abcdefgh"[i % 8], "x") for i in range(90)]
    return rows + [(700, None, "a", "x"), (700, "again", "a", "x"), (700, "again", "a", "x"), (None, "no id", "b", "x")]


def test_sequences_hold_whole_texts_without_conflicts(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 300)
    docs = spark.createDataFrame(corpus(), SCHEMA).repartition(3)
    found = packed_texts(docs, capacity=100).collect()
    source, bins, texts = {r[0]: r[2] for r in corpus()}, defaultdict(list), defaultdict(list)
    whole = {r[0]: " ".join((r[1] or "").lower().split()) for r in corpus()}
    for row in found:
        bins[row.sequence].append(row)
        texts[row.doc_id].append((row.piece, row.text))
    for rows in bins.values():
        assert sum(r.size for r in rows) <= 100
        assert len({source[r.doc_id] for r in rows}) == len(rows)
        copies = [whole[r.doc_id] for r in rows if whole[r.doc_id]]
        assert len(set(copies)) == len(copies)
    for doc, text, _, _ in corpus():
        if doc != 700:
            assert "".join(t for _, t in sorted(texts[doc])) == (text or "")
    assert sorted(texts[700]) == [(0, ""), (0, "again"), (0, "again")]


def test_the_tightest_compatible_bin_is_taken():
    # 6 and 5 open two bins; 4 would fit the first exactly but shares its source, 3 shares the second's cluster.
    assert best_fit([6, 5, 4, 3], ["a", "b", "a", "c"], [1, 2, 3, 2], 10) == [0, 1, 1, 0]


def test_cut_texts_join_again():
    for text in ("", None, " a b  c\nd ", "a", "   ", "a b c d e f"):
        for capacity in (1, 2, 3, 10):
            parts = split_words(text, capacity)
            assert "".join(parts) == (text or "")
            assert len(parts) == max(1, -(-len((text or "").split()) // capacity))


def test_near_copies_are_kept_apart(spark, tmp_path):
    rows = []
    for i in range(30):
        words = [f"w{i}n{k}" for k in range(60)]
        rows += [(2 * i, " ".join(words), "a"), (2 * i + 1, " ".join([*words[:-1], "changed"]), "b")]
    rows += [(100, None, "a"), (None, "no id", "b")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    found = packing.packed_document_pieces(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    place = {r.doc_id: r.sequence for r in found}
    assert all(place[2 * i] != place[2 * i + 1] for i in range(30))


def test_empty_table(spark):
    assert packed_texts(spark.createDataFrame([], SCHEMA)).count() == 0
