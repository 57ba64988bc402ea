"""The trie of conversation prefixes: what many conversations begin with, and what caching it would save.

Sequences are cut at half their depth, again and again (the layout of van Emde
Boas).  A trie of height 2h is an upper trie of height h and, under each of its
cut prefixes, a lower trie of height h; tries of one height are built together,
from height 1 up:

* names: a turn's name within its trie of height h becomes its name within the
  trie of height 2h by adding the name of the cut prefix above it;
* totals: the totals of a lower trie are grafted onto every node of the upper
  trie that lies above its cut prefix.

So the number of passes grows with the logarithm of the longest conversation.
Names are SHA-256 digests of whole turns, so texts are hashed once and not moved
again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revisit.sources.storage import RunFolder

# Turns of a conversation that share a join key and conversation ids in one list, as powers of two.
SPAN_BITS = 10
LIST_BITS = 12
# Children of one node are spread over so many join keys.
CHILD_KEYS = 256
# Places of a row within the partition that sorted it.
_ROW_BITS = 33


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def ordered_turns(turns: DataFrame, run: RunFolder) -> DataFrame:
    """``conv_id, turn, role, text`` with turns renumbered 1, 2, ... in each conversation.

    Turns sort by their number (null first), then role and text; null roles and
    texts become empty.  Rows without ``conv_id`` are left out, and other columns
    dropped.  Rows are sorted by range, so a very long conversation takes several tasks.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    ranges = ["conv_id", "turn", "role", F.substring("text", 1, 64)]
    ranged = rows.repartitionByRange(*ranges).sortWithinPartitions("conv_id", "turn", "role", "text")
    ranged = run.keep(ranged.withColumn("at", F.monotonically_increasing_id()), "sorted-turns")
    ranged = ranged.withColumn("part", F.shiftright("at", _ROW_BITS))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("conv_id", "part").agg(F.count("at").alias("n"), F.min("at").alias("first"))
    parts = parts.select("conv_id", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return ranged.join(parts, ["conv_id", "part"]).select("conv_id", (F.col("at") + F.col("shift")).alias("turn"), "role", "text")


def _spans(first: Column, height: int) -> Column:
    """Join keys of the ``2**height`` depths from ``first`` on: few rows of a conversation share one."""
    bits = min(height, SPAN_BITS)
    return F.explode(F.sequence(F.shiftright(first, bits), F.shiftright(first + ((1 << height) - 1), bits)))


def _span(depth: Column, height: int) -> Column:
    return F.shiftright(depth, min(height, SPAN_BITS))


def _named_prefixes(turns: DataFrame, run: RunFolder, heights: int) -> DataFrame:
    """Add ``name`` to ``conv_id, depth, digest``: the same for equal prefixes of one depth only."""
    named = turns.withColumn("name", F.col("digest")).drop("digest")
    for height in range(heights):
        # Depths count from 1, so place 0 is the first turn of the first trie.
        place = F.col("depth") - 1
        lower = F.shiftright(place, height).bitwiseAND(F.lit(1)) == 1
        above = named.where(~lower & (place.bitwiseAND(F.lit((1 << height) - 1)) == (1 << height) - 1)).select(
            "conv_id", F.col("name").alias("cut"), _spans(F.col("depth"), height).alias("span")
        )
        below = named.where(lower).withColumn("span", _span(place, height)).join(above, ["conv_id", "span"])
        below = below.withColumn("name", _digest(F.col("cut"), F.col("name"))).select(named.columns)
        named = run.keep(named.where(~lower).union(below), f"names-{height}")
        if height:
            run.remove(f"names-{height - 1}")
    return named


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id`` and ``n_children`` to nodes that know their parent's name."""
    key = F.pmod(F.xxhash64("name"), F.lit(CHILD_KEYS))
    children = nodes.where("depth > 0").withColumn("key", key)
    keys = children.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("name"), "key").agg(F.count("depth").alias("n"))
    counts = keys.groupBy("depth", "name").agg(F.sum("n").alias("n_children"))
    # A parent meets at most CHILD_KEYS rows, and each of these its share of the children.
    parents = keys.join(nodes.select("depth", "name", F.col("conv_id").alias("parent_conv_id")), ["depth", "name"]).select(
        (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"), "key", "parent_conv_id"
    )
    linked = nodes.withColumn("key", key).join(parents, ["depth", "parent", "key"], "left").drop("key", "parent")
    return linked.join(counts, ["depth", "name"], "left").fillna(0, ["n_children"])


def _subtree_totals(nodes: DataFrame, named: DataFrame, run: RunFolder, heights: int) -> DataFrame:
    """Sum ``n_leaves`` and ``saved_tokens`` of all nodes over their subtrees."""
    totals = nodes
    for height in range(heights):
        size = 1 << height
        # Cut nodes are the top nodes of lower tries; their smallest conversation leads up to the root.
        cut = totals.where(F.col("depth").bitwiseAND(F.lit(2 * size - 1)) == size).select(
            "conv_id",
            F.col("n_leaves").alias("more_leaves"),
            F.col("saved_tokens").alias("more_saved"),
            _spans(F.col("depth") - size, height).alias("span"),
        )
        upper = named.where(F.shiftright("depth", height).bitwiseAND(F.lit(1)) == 0)
        grafts = (
            upper.withColumn("span", _span(F.col("depth"), height))
            .join(cut, ["conv_id", "span"])
            .groupBy("depth", "name")
            .agg(F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved"))
        )
        grown = totals.join(grafts, ["depth", "name"], "left").fillna(0, ["more_leaves", "more_saved"])
        grown = grown.withColumns(
            {"n_leaves": F.col("n_leaves") + F.col("more_leaves"), "saved_tokens": F.col("saved_tokens") + F.col("more_saved")}
        )
        totals = run.keep(grown.select(nodes.columns), f"totals-{height}")
        if height:
            run.remove(f"totals-{height - 1}")
    return totals


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each run of rows with the same name, over their lists joined by commas."""
    current, digest, done = None, None, []
    for batch in batches:
        for depth, name, ids in zip(*(batch[c].to_pylist() for c in ("depth", "name", "ids"))):
            if current == (depth, name):
                digest.update(b",")
            else:
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = (depth, name), hashlib.sha256()
            digest.update(ids.encode())
        if len(done) >= 10_000:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done))], names=["depth", "name", "ends_sha256"])
            done = []
    if current:
        done.append((*current, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done))], names=["depth", "name", "ends_sha256"])


def _ends(named: DataFrame) -> DataFrame:
    """``depth, name, ends_sha256``: a hash of the conversations that end at each node, in ascending order."""
    last = named.groupBy("conv_id").agg(F.max_by(F.struct("depth", "name"), "depth").alias("end"))
    lists = last.groupBy("end.depth", "end.name", F.shiftright("conv_id", LIST_BITS).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )
    ordered = lists.repartition("depth", "name").sortWithinPartitions("depth", "name", "range")
    return ordered.select("depth", "name", "ids").mapInArrow(_hash_lists, "depth long, name binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, run: RunFolder | None = None) -> DataFrame:
    """One row per node: a distinct sequence of first turns, the empty one at the root included.

    ``turns`` has ``conv_id, turn, role, text`` with turns 1, 2, ... in each
    conversation and nothing null, as ``ordered_turns`` gives them.
    ``conversations`` may name more ``conv_id``, without turns, which end at the root.

    Returns ``conv_id`` (the smallest conversation that starts with the sequence),
    ``depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
    ends_sha256``.  ``n_leaves`` and ``saved_tokens`` sum up the node's subtree; a
    node saves its last text's UTF-8 bytes for every conversation but one.
    ``ends_sha256`` hashes the comma-joined ids of the conversations that end here.
    Without conversations there are no nodes.
    """
    run = run or RunFolder(turns.sparkSession, "prefix-trie")
    said = F.concat(F.octet_length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text"))
    hashed = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long").alias("depth"),
        _digest(said).alias("digest"),
        F.octet_length("text").cast("long").alias("bytes"),
    )
    hashed = run.keep(hashed, "turns")
    deepest = hashed.agg(F.max("depth")).first()[0] or 0
    named = _named_prefixes(hashed, run, max(0, deepest - 1).bit_length())
    members = hashed.select("conv_id") if conversations is None else hashed.select("conv_id").union(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    roots = members.distinct().select("conv_id", zero.alias("depth"), zero.alias("bytes"), F.lit("").cast("binary").alias("name"))
    named = run.keep(named.unionByName(roots), "prefixes")

    above = named.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"))
    nodes = (
        named.join(above, ["conv_id", "depth"], "left")
        .groupBy("depth", "name")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("conv_id").alias("n_convs"),
            F.max("bytes").alias("bytes"),
            F.max("parent").alias("parent"),
        )
    )
    nodes = _with_parents(run.keep(nodes, "nodes"))
    nodes = nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn(
        "saved_tokens", (F.col("n_convs") - 1) * F.col("bytes")
    )
    totals = _subtree_totals(run.keep(nodes.drop("bytes"), "linked-nodes"), named, run, deepest.bit_length())
    none = F.lit(hashlib.sha256().hexdigest())
    return totals.join(_ends(named), ["depth", "name"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )
