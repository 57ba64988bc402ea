"""Near-duplicate documents: circulant MinHash, banding and exact Jaccard verification.

1. Every text becomes its set of five-word shingles and a circulant MinHash
   signature, cut into bands.  Texts with equal sets share one class.
2. Classes that agree on a whole band are linked to the lowest of them, and the
   connected parts of that graph are the candidate clusters: two texts similar
   enough to count share a band, and so a cluster, but for a chance of at most
   ``MISSED``.  The less similar texts may be, the more bands that takes.
3. Inside a cluster, the exact similarity of every pair decides.  Clusters are
   dealt into blocks of about ``BLOCK`` texts, and one task compares two blocks
   by a product of their shingle matrices.  It reports only links that join
   texts not yet joined, so a large group of copies gives few rows.
4. The connected components of those links are the groups.

A cluster of m different texts costs m * m / (2 * BLOCK) texts sent to tasks;
exact copies cost nothing, since a class counts once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from revisit.llm.components import connected_components
from revisit.llm.shingles import shingle_set, shingles_of, signature, words
from revisit.sources.storage import RunFolder
from revisit.sources.tables import read_table

# Signature coordinates of a band, and the chance that two similar texts share no band.
ROWS, MISSED = 5, 5e-7
# Texts of one side of a comparison task.
BLOCK = 256
# Shingle columns of the matrices multiplied at a time.
_COLUMNS = 8192


def band_count(percent: int) -> int:
    """Bands with which texts that are ``percent`` percent similar share one, but for a chance of ``MISSED``."""
    # Equal sets share every band, so 100 percent needs no formula of its own.
    return math.ceil(math.log(MISSED) / math.log1p(-((min(percent, 99) / 100) ** ROWS)))


def _features(n_bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function replacing ``text`` by its word count, its shingle count, the hash of its shingle set and its band hashes."""

    def run(batches):
        for batch in batches:
            lengths, sizes, contents, bands = [], [], [], []
            for text in batch["text"].to_pylist():
                found = words(text)
                shingles = shingles_of(found)
                lengths.append(len(found))
                sizes.append(len(shingles))
                contents.append(xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                # The band's number seeds its hash, so equal rows of different bands stay apart.
                lowest = signature(shingles, n_bands * ROWS).reshape(n_bands, ROWS) if len(shingles) else []
                hashes = [xxh3_64_intdigest(row.tobytes(), seed=i) for i, row in enumerate(lowest)]
                bands.append(np.array(hashes, dtype=np.uint64).view(np.int64))
            made = [pa.array(lengths, pa.int64()), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *made], names=[*kept.schema.names, "n_words", "n_shingles", "content", "bands"])

    return run


def _shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["shingles"] = [shingle_set(text).tobytes() for text in batch.pop("text")]
        yield batch


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set of ``left`` with every set of ``right``."""
    total = np.zeros((len(left), len(right)), dtype=np.float64)
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    places = [[np.searchsorted(shared, s[np.isin(s, shared, assume_unique=True)]) for s in side] for side in (left, right)]
    for start in range(0, len(shared), _COLUMNS):
        width = min(_COLUMNS, len(shared) - start)
        ones = []
        for side in places:
            matrix = np.zeros((len(side), width), dtype=np.float32)
            for i, at in enumerate(side):
                lo, hi = np.searchsorted(at, (start, start + width))
                matrix[i, at[lo:hi] - start] = 1
            ones.append(matrix)
        total += ones[0] @ ones[1].T
    return total


def _linker(percent: int):
    """Function comparing the texts of two blocks (``side`` 0 and 1, or one block with itself)."""

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("node", ignore_index=True)
        sets = [np.frombuffer(s, dtype=np.uint64) for s in pdf["shingles"]]
        sizes = np.array([len(s) for s in sets], dtype=np.float64)
        left, right = np.flatnonzero(pdf["side"] == 0), np.flatnonzero(pdf["side"] == 1)
        if not len(right):
            right = left
        if not len(left) or len(sets) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        both = _overlaps([sets[i] for i in left], [sets[i] for i in right])
        linked = 100 * both >= percent * (sizes[left][:, None] + sizes[right][None, :] - both)
        # Spread the lowest label over the links until it settles: one link per text is enough.
        label = np.arange(len(sets))
        while True:
            old = label.copy()
            far = len(sets)
            np.minimum.at(label, left, np.where(linked, label[right][None, :], far).min(axis=1))
            np.minimum.at(label, right, np.where(linked, label[left][:, None], far).min(axis=0))
            if (label == old).all():
                break
        moved = np.flatnonzero(label != np.arange(len(sets)))
        nodes = pdf["node"].to_numpy()
        return pd.DataFrame({"a": nodes[moved], "b": nodes[label[moved]]})

    return link


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 85,
    run: RunFolder | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, n_words, content`` for every row of ``docs``, and its ``keep`` columns.

    Two documents are linked when their shingle sets share at least ``percent``
    percent of their union; a component holds all documents reachable over
    links, is named by its smallest id, and keeps that document.  Texts that are
    null, empty or only white space have no shingles and are linked with
    nothing.  Rows that share an id are one document with several texts; a row
    with a null id cannot be named, so it joins no group and is kept.  ``content``
    is a hash of the shingle set, null without words.  Columns not named are ignored.
    """
    run = run or RunFolder(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    # In one struct, so that no kept column clashes with those made here.
    carried = [F.struct(*[F.col(f"`{c}`") for c in keep]).alias("carried")] if keep else []
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"), *carried)
    made = [("n_words", LongType()), ("n_shingles", LongType()), ("content", BinaryType()), ("bands", ArrayType(LongType()))]
    schema = StructType([f for f in rows.schema if f.name != "text"] + [StructField(*m) for m in made])
    features = run.keep(rows.mapInArrow(_features(band_count(percent)), schema), "features")
    named = features.where("content IS NOT NULL AND doc IS NOT NULL")
    classes = run.keep(
        named.groupBy("content").agg(F.min("doc").alias("node"), F.any_value("bands").alias("bands")), "classes"
    )
    bands = classes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("high")).where("a != high")
    candidates = bands.join(shared, "band").where("node != a").select("a", F.col("node").alias("b")).distinct()
    # An id with several texts links its classes whatever their similarity.
    several = (
        named.join(classes.select("content", "node"), "content").where("doc != node").select(F.col("doc").alias("a"), F.col("node").alias("b"))
    )
    clusters = run.keep(
        connected_components(candidates, run, "near").select("node", F.col("root").alias("cluster")), "clusters"
    )
    clusters = clusters.union(clusters.select(F.col("cluster").alias("node"), "cluster").distinct())
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("node") / BLOCK).cast("int").alias("blocks"))
    # The list of clustered documents grows with the corpus, so it is never broadcast to the texts.
    members = (
        texts.join(clusters.withColumnRenamed("node", "doc").hint("merge"), "doc")
        .select(F.col("doc").alias("node"), "cluster", "text")
        .mapInPandas(_shingles, "node long, cluster long, shingles binary")
        .join(blocks, "cluster")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "cluster",
            F.least("own", "other").alias("first"),
            F.greatest("own", "other").alias("second"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
            "node",
            "shingles",
        )
    )
    links = members.groupBy("cluster", "first", "second").applyInPandas(_linker(percent), "a long, b long")
    groups = connected_components(run.keep(links.union(several), "links"), run, "groups")
    roots = classes.select("content", "node").join(groups, "node", "left")
    roots = roots.select("content", F.coalesce("root", "node").alias("root"))
    found = features.join(roots, "content", "left")
    component = F.when(F.col("doc").isNotNull(), F.coalesce("root", "doc"))
    return found.select(
        F.col("doc").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"),
        "n_words",
        "content",
        *[F.col("carried")[c].alias(c) for c in keep],
    )


def without_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the lowest ``doc_id``.

    Texts count as near-duplicates from ``percent`` percent of shared shingles on.
    Rows are told apart by a number, so different texts stay even if they share an
    id or have none.
    """
    run = RunFolder(docs.sparkSession, "without-copies")
    # Stored, so that a row keeps its number.
    rows = run.keep(docs.withColumn("_row", F.monotonically_increasing_id()), "documents")
    groups = near_duplicates(rows, "_row", percent=percent).select(F.col("doc_id").alias("_row"), "component_id")
    lowest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("lowest")
    kept = rows.select("_row", "doc_id").join(groups.hint("merge"), "_row").groupBy("component_id").agg(lowest).select("lowest._row")
    return rows.join(kept.hint("merge"), "_row", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and which document of each group to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("content")
