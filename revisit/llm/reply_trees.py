"""Chat conversations from reply trees.

Messages name the message they answer.  Repeated self-joins, each twice as far up
the tree as the one before, list the messages on the way from every leaf to its
root; the paths of a tree are ranked by their mean message score, and each chosen
path becomes one formatted conversation:

    <|im_start|>role
    text<|im_end|>

``<|`` never occurs inside a role or text: ``<``, any number of backslashes and
``|`` get one more backslash, which reading takes away again.  In a role, a
backslash is doubled and a line end written ``\\n``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revisit.sources.storage import RunFolder

START, END = "<|im_start|>", "<|im_end|>"
_MARK, _MARKED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _MARKED.sub(r"<\1|", text)


def format_turns(turns: list[tuple[str | None, str | None]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """A conversation's text, and the spans (start, end) of the ``learn`` role's texts, in code points."""
    out, spans, size = [], [], 0
    for role, text in turns:
        head = f"{START}{escape((role or '').replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n"
        body = escape(text or "")
        if role == learn:
            spans.append((size + len(head), size + len(head) + len(body)))
        out.append(f"{head}{body}{END}\n")
        size += len(out[-1])
    return "".join(out), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation; null ones come back empty."""
    unslash = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return [(unslash(unescape(role)), unescape(text)) for role, text in _TURN.findall(formatted)]


def root_paths(messages: DataFrame, run: RunFolder) -> DataFrame:
    """``leaf, node, up``: every message on the way from a leaf to its root, ``up`` steps above the leaf.

    ``messages`` has long columns ``node`` (unique) and ``parent``.  A parent that is null or unknown
    makes a root.  Messages that answer each other in a circle have no root and are left out.
    """
    nodes = messages.select("node", "parent")
    known = nodes.select(F.col("node").alias("parent"))
    jumps = run.keep(nodes.where("parent IS NOT NULL").join(known, "parent").select("node", F.col("parent").alias("to")), "jump-0")
    roots = run.keep(nodes.join(jumps, "node", "left_anti").select("node"), "roots")
    answered = jumps.select(F.col("to").alias("node")).distinct()
    paths = run.keep(
        nodes.join(answered, "node", "left_anti").select(F.col("node").alias("leaf"), "node", F.lit(0).alias("up")), "paths-0"
    )
    # No way up is longer than there are nodes; only circles go on.
    step, most = 0, nodes.count()
    while 1 << step <= most and not jumps.isEmpty():
        higher = paths.join(jumps, "node").select("leaf", F.col("to").alias("node"), (F.col("up") + F.lit(1 << step)).alias("up"))
        longer = jumps.join(jumps.select(F.col("node").alias("to"), F.col("to").alias("next")), "to").select("node", F.col("next").alias("to"))
        step += 1
        paths, jumps = run.keep(paths.union(higher), f"paths-{step}"), run.keep(longer, f"jump-{step}")
        run.remove(f"paths-{step - 1}", f"jump-{step - 1}")
    whole = paths.join(roots, "node").select("leaf")
    return paths.join(whole, "leaf")


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        made = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"].to_pylist()]
        spans = [[{"start": a, "end": b} for a, b in found] for _, found in made]
        yield pa.RecordBatch.from_arrays(
            [batch["tree"], batch["leaf"], batch["rank"], pa.array([text for text, _ in made], pa.string()), pa.array(spans, kind)],
            names=["tree", "leaf", "rank", "formatted", "loss"],
        )


def conversations(messages: DataFrame, best: int | None = 1, run: RunFolder | None = None) -> DataFrame:
    """``tree, leaf, rank, formatted, loss``: the ``best`` paths of every tree (all, if null) as text.

    ``messages`` has columns ``tree, node, parent, role, text, score``, with ``tree,
    node, parent`` long and nodes unique.  Paths rank by mean score, highest first
    and null last, then by leaf.  ``loss`` holds the spans of the assistant's texts
    in ``formatted``.  Null roles and texts count as empty; a null tree is a tree.
    """
    run = run or RunFolder(messages.sparkSession, "conversations")
    placed = root_paths(messages, run).join(messages.select("tree", "node", "role", "text", "score"), "node")
    paths = placed.groupBy("leaf").agg(
        F.first("tree").alias("tree"),
        F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("place"), "role", "text"))).alias("turns"),
    )
    # Paths are ranked without their texts.
    order = Window.partitionBy("tree").orderBy(F.desc_nulls_last("score"), "leaf")
    scores = placed.groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    ranks = scores.select("leaf", F.row_number().over(order).alias("rank"))
    ranked = paths.join(ranks if best is None else ranks.where(F.col("rank") <= best), "leaf")
    return ranked.select("tree", "leaf", "rank", "turns").mapInArrow(
        _format, "tree long, leaf long, rank int, formatted string, loss array<struct<start: long, end: long>>"
    )


def reply_chain(turns: DataFrame) -> DataFrame:
    """Trees without branches from ``conv_id, turn, role, text``: each turn answers the one before.

    Turns that share a number, or have none (first), follow each other in order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select(F.col("conv_id").alias("tree"), "role", "text", F.row_number().over(order).alias("place"))
    node = lambda place: F.xxhash64("tree", place)
    return rows.select(
        "tree",
        node(F.col("place")).alias("node"),
        F.when(F.col("place") > 1, node(F.col("place") - 1)).alias("parent"),
        "role",
        "text",
        F.lit(None).cast("double").alias("score"),
    )
