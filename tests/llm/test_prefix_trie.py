"""The prefix trie against a plain walk over every prefix; all conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from revisit.llm import prefix_trie as module
from revisit.llm.prefix_trie import ordered_turns, prefix_trie
from revisit.sources.storage import RunFolder

SCHEMA = "conv_id long, turn long, role string, text string, depth string, name string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    """Expected rows from ``conv_id -> list of (role, text)``."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[child] for child in below) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * size + sum(saved[child] for child in below)
    rows = []
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(convs), len(node), parent, len(convs), len(children.get(node, [])), leaves[node], saved[node], digest))
    return sorted(rows, key=lambda row: (row[1], row[0]))


def found(trie):
    assert trie.columns == COLUMNS
    return sorted((tuple(row) for row in trie.collect()), key=lambda row: (row[1], row[0]))


def table(spark, conversations):
    rows = [(c, i, *turn, None, "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(7)


@pytest.mark.parametrize("span_bits", [10, 1])
def test_trie_matches_a_plain_walk(spark, monkeypatch, span_bits):
    monkeypatch.setattr(module, "SPAN_BITS", span_bits)
    monkeypatch.setattr(module, "LIST_BITS", 2)
    rng = random.Random(span_bits)
    conversations = {}
    for conv in range(-5, 70):
        turns = [("user", rng.choice("aé"))] * rng.randrange(1, 4) + [(rng.choice(["user", "assistant"]), rng.choice(["", "b", "c"])) for _ in range(rng.randrange(6))]
        copied = conversations[rng.choice(list(conversations))] if conversations and rng.random() < 0.4 else turns
        conversations[conv] = copied[: rng.randrange(1, len(copied) + 1)] + turns
    conversations[500] = [("user", "long " * 40_000)] + [("user", "again")] * 37
    run = RunFolder(spark, "test")
    assert found(prefix_trie(ordered_turns(table(spark, conversations), run))) == plain_trie(conversations)


def test_turns_without_numbers_ties_and_missing_values(spark):
    rows = [(1, None, None, None), (1, 4, "b", "y"), (1, 4, "b", "x"), (1, 4, "a", "z"), (1, 4, "a", "z"), (None, 1, "a", "lost"), (2, None, "", "")]
    turns = ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), RunFolder(spark, "test"))
    expected = [(1, 1, "", ""), (1, 2, "a", "z"), (1, 3, "a", "z"), (1, 4, "b", "x"), (1, 5, "b", "y"), (2, 1, "", "")]
    assert sorted(map(tuple, turns.collect())) == expected
    more = spark.createDataFrame([(9,), (2,)], "conv_id long")
    conversations = {1: [row[2:] for row in expected[:5]], 2: [("", "")], 9: []}
    assert found(prefix_trie(turns, more)) == plain_trie(conversations)


def test_a_role_never_passes_for_text_and_no_rows_give_no_nodes(spark):
    conversations = {1: [("user", "1:x")], 2: [("user1", ":x")], 3: [("", "user1:x")]}
    turns = table(spark, conversations)
    assert found(prefix_trie(ordered_turns(turns, RunFolder(spark, "test")))) == plain_trie(conversations)
    assert found(prefix_trie(ordered_turns(turns.limit(0), RunFolder(spark, "test")))) == []
