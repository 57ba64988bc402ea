"""Best-fit packing of documents into training sequences of a fixed length.

A sequence holds no two documents of the same source and no two copies of the
same text, near ones included where they are still among the documents, so that what a model reads together differs.  Documents longer than a
sequence are cut into pieces.  Pieces are dealt at random into shards of bounded
size, and each shard is packed on its own: pieces go largest first into the open
sequence with the least room that still fits, and when that one conflicts, into
the next roomier one without a conflict.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from revisit.llm.mixing import word_count
from revisit.llm.near_duplicates import near_duplicates
from revisit.sources.storage import RunFolder
from revisit.sources.tables import read_table

# Words of a sequence, and pieces that one task packs at a time.
CAPACITY = 2048
SHARD_PIECES = 4000
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The bin of each item: the tightest one without an item of the same source or cluster.

    Open bins are kept in order of the room they have left.  Each carries one bitmap
    of the sources and one of the clusters inside it.  A search starts at the first
    bin with enough room and moves on until neither bitmap conflicts.
    """
    source_bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(sources))}
    repeated = [c for c, n in Counter(clusters).items() if n > 1]
    cluster_bit = {c: 1 << i for i, c in enumerate(repeated)}
    held: list[list[int]] = []
    room: list[tuple[int, int]] = []
    bins = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, source, cluster = sizes[item], source_bit[sources[item]], cluster_bit.get(clusters[item], 0)
        at = bisect_left(room, (size, -1))
        while at < len(room) and (held[room[at][1]][0] & source or held[room[at][1]][1] & cluster):
            at += 1
        if at < len(room):
            left, into = room.pop(at)
        else:
            left, into = capacity, len(held)
            held.append([0, 0])
        held[into][0] |= source
        held[into][1] |= cluster
        bins[item] = into
        if left > size:
            insort(room, (left - size, into))
    return bins


def _packer(capacity: int):
    def pack(shard: pa.Table) -> pa.Table:
        # Order within a shard must not depend on how its rows arrived.
        shard = shard.sort_by([("row", "ascending"), ("piece", "ascending")])
        sizes, sources, clusters = (shard[c].to_pylist() for c in ("size", "source", "cluster"))
        bins = best_fit(sizes, sources, clusters, capacity)
        first = shard["shard"][0].as_py() << 32 if shard.num_rows else 0
        packed = pa.array([first + b for b in bins], pa.int64())
        return shard.select(["doc_id", "row", "piece", "size"]).append_column("sequence", packed)

    return pack


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, row, piece, size, sequence``: where each piece of each row of ``docs`` goes.

    ``docs`` has columns ``row`` (a unique long), ``doc_id, size, source, cluster``.
    Piece p of a document holds its words from ``p * capacity`` on, at most
    ``capacity`` of them; a document without words is one empty piece.  Null
    sources count as one source; rows with a null cluster are copies of nothing.
    """
    pieces = docs.select(
        "row",
        "doc_id",
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.col("cluster"), F.col("row")).alias("cluster"),
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("size") / capacity) - 1)),
                lambda p: F.least(F.lit(capacity), F.col("size") - p * capacity),
            )
        ).alias("piece", "size"),
    )
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("row", "piece"), F.lit(shards)))
    schema = StructType(
        [StructField(n, LongType()) for n in ("doc_id", "row")]
        + [dealt.schema["piece"], StructField("size", LongType()), StructField("sequence", LongType())]
    )
    return dealt.groupBy("shard").applyInArrow(_packer(capacity), schema)


def sized(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """The columns that packing needs, from ``doc_id, text, source``.

    Copies of a text, case and white space aside, share a cluster.  ``row`` numbers
    the rows; by default they are numbered here, so store the result before use.
    """
    words = F.trim(F.regexp_replace(F.lower("text"), r"[\x20\x09-\x0D]+", " "))
    cluster = F.when(F.length(words) > 0, F.xxhash64(words))
    return docs.select(
        (F.monotonically_increasing_id() if row is None else row).alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        word_count("text").alias("size"),
        "source",
        cluster.alias("cluster"),
    )


def split_words(text: str | None, capacity: int) -> list[str]:
    """A text cut before every ``capacity``-th word; the pieces join to the whole text."""
    starts = [m.start() for m in _WORD.finditer(text or "")][capacity::capacity]
    return [(text or "")[a:b] for a, b in zip([0, *starts], [*starts, None])]


def packed_texts(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``sequence, doc_id, piece, size, text``: the pieces of all rows of ``docs`` (``doc_id, text, source``), packed."""
    run = RunFolder(docs.sparkSession, "packed-texts")
    numbered = run.keep(docs.select("doc_id", "text", "source").withColumn("row", F.monotonically_increasing_id()), "documents")
    packed = pack_documents(sized(numbered, row=F.col("row")), capacity).drop("doc_id")
    placed = packed.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("piece", "size", "sequence"))).alias("pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [split_words(text, capacity) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["pieces"], pa.array(texts, pa.list_(pa.string()))], names=["doc_id", "pieces", "texts"])

    joined = numbered.join(placed, "row").select("doc_id", "text", "pieces")
    schema = StructType([joined.schema["doc_id"], joined.schema["pieces"], StructField("texts", ArrayType(StringType()))])
    cuts = joined.mapInArrow(cut, schema).select("doc_id", F.explode(F.arrays_zip("pieces", "texts")).alias("piece"))
    return cuts.select("piece.pieces.sequence", "doc_id", "piece.pieces.piece", "piece.pieces.size", F.col("piece.texts").alias("text"))


def packed_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, piece, size, sequence`` for all documents, packed into sequences of 2,048 words.

    Near-duplicates, from 80 percent of shared shingles on, never share a sequence.
    """
    run, docs = RunFolder(spark, "packing"), read_table(spark, data_dir, "documents")
    numbered = docs.select("doc_id", "text", "source", F.monotonically_increasing_id().alias("row"))
    found = near_duplicates(numbered, percent=80, keep=("row", "source"))
    # Rows without an id are in no group, so they are compared by their shingles alone; texts without words are copies of nothing.
    group = F.when(F.col("component_id").isNotNull(), F.xxhash64("component_id")).otherwise(F.xxhash64("content"))
    grouped = found.select("row", "doc_id", F.col("n_words").alias("size"), "source", F.when(F.col("n_words") > 0, group).alias("cluster"))
    return pack_documents(run.keep(grouped, "clusters")).drop("row")
