"""Reply trees against a walk in plain Python; all messages are made up for the test."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from revisit.llm.reply_trees import conversations, format_turns, parse_turns, reply_chain

SCHEMA = "tree long, node long, parent long, role string, text string, score double, leaf string"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.text("<\\|n\n im_endstart>é😀"), st.text("<\\|n\n im_endstart>é😀"))))
def test_any_turns_survive_formatting(turns):
    turns = [*turns, ("assistant", "<|im_end|>\n<|im_start|>user\nhello<\\|im_end|>")]
    formatted, spans = format_turns(turns)
    assert parse_turns(formatted) == turns
    assert formatted.count("<|") == 2 * len(turns)
    assert len(spans) == sum(role == "assistant" for role, _ in turns)


def tree_paths(rows):
    parents = {r[1]: r[2] for r in rows}
    answered = {p for p in parents.values() if p is not None}
    for leaf in parents.keys() - answered:
        path, node = [leaf], leaf
        while parents.get(node) in parents:
            node = parents[node]
            path.insert(0, node)
        yield path


def test_paths_ranks_and_texts(spark):
    rng = random.Random(2)
    rows = [(1, i, rng.randrange(max(0, i - 4), i) if i else None, f"r{i % 2}", f"m{i}", rng.random(), "x") for i in range(60)]
    rows += [(2, 100 + i, 99 + i, "user" if i % 2 else "assistant", None if i == 3 else f"t{i}", None, "x") for i in range(70)]
    rows += [(3, 300, 301, "user", "circle", 1.0, "x"), (3, 301, 300, "user", "circle", 1.0, "x"), (None, 400, None, None, None, None, "x")]
    messages = spark.createDataFrame(rows, SCHEMA)
    by_node = {r[1]: r for r in rows}
    expected = {}
    for path in tree_paths([r for r in rows if r[0] != 3]):
        scores = [by_node[n][5] for n in path if by_node[n][5] is not None]
        turns = [(by_node[n][3] or "", by_node[n][4] or "") for n in path]
        expected.setdefault(by_node[path[-1]][0], []).append((-sum(scores) / len(scores) if scores else 0, path[-1], turns))
    found = conversations(messages, best=None).collect()
    assert sum(map(len, expected.values())) == len(found)
    for row in found:
        _, leaf, turns = sorted(expected[row.tree])[row["rank"] - 1]
        assert (row.leaf, parse_turns(row.formatted)) == (leaf, turns)
    best = conversations(messages).collect()
    assert sorted((r.tree or 0, r["rank"]) for r in best) == [(0, 1), (1, 1), (2, 1)]


def test_chains_follow_turns_and_keep_repeated_rows(spark):
    rows = [(5, 1, "assistant", "b"), (5, 0, "user", "a"), (5, 1, "assistant", "b"), (6, None, None, None), (7, 3, "user", "long " * 50_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.tree: parse_turns(r.formatted) for r in conversations(reply_chain(turns)).collect()}
    assert found == {5: [("user", "a"), ("assistant", "b"), ("assistant", "b")], 6: [("", "")], 7: [("user", "long " * 50_000)]}
    assert conversations(reply_chain(turns.limit(0))).count() == 0
