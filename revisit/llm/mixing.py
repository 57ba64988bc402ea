"""Mixing the sources of a corpus to target weights, in words.

Each document gets a hash-random key.  Within a source, documents are taken in
key order until the source's budget is met, and a budget above the source's own
size repeats it whole first.  The cut is found with distributed prefix sums:
sizes are summed per key range, the ranges are summed in order, and only the
range that holds the budget is sorted.  What comes out is one row per source, so
applying the mix is a join with that small table and never moves the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisit.sources.storage import RunFolder
from revisit.sources.tables import read_table

# Bits of a document's key, and the leading ones that name its range within the source.
KEY_BITS, RANGE_BITS = 62, 12
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _key(id_col: str) -> Column:
    """Hash-random place of a document within its source; the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_col)), 64 - KEY_BITS)


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size, weight``, one row per source.

    The targets share ``share`` times the total size by weight.  No target goes
    above ``most`` times its source's size; the excess is shared again among the
    others by weight, until none is above.
    """
    cap, rate = F.col("source_size") * most, 0.0
    total = (sizes.agg(F.sum("source_size")).first()[0] or 0) * share
    while True:
        full = cap <= F.col("weight") * rate
        capped, weight = sizes.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        again = (total - (capped or 0.0)) / weight if weight else rate
        if again <= rate:
            return sizes.withColumn("target", F.least(cap, F.col("weight") * rate).cast("double"))
        rate = again


def mixing_plan(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, target, epochs, cut``: one row per source of ``docs``.

    ``docs`` has columns ``source, size, key`` and ``weights`` has ``source,
    weight``.  A source's documents are all taken ``epochs`` times, and those with a
    key up to ``cut`` once more.  The document at the budget counts when that
    brings the source nearer to its target.
    """
    width = KEY_BITS - RANGE_BITS
    ranges = docs.groupBy("source", F.shiftright("key", width).alias("range")).agg(F.sum("size").alias("size"))
    sizes = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    targets = source_targets(sizes, share, most).withColumn(
        "epochs", F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast("long")
    )
    targets = targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("range")) - F.col("size")
    wanted = targets.select(F.col("source").alias("named"), "rest")
    crossing = (
        ranges.withColumn("before", before)
        .join(wanted, F.col("source").eqNullSafe(F.col("named")))
        .where("before <= rest AND rest < before + size")
        .select("named", "rest", "before", "range")
    )
    inside = docs.join(
        crossing, F.col("source").eqNullSafe(F.col("named")) & (F.shiftright("key", width) == F.col("range"))
    )
    by_key = inside.groupBy("named", "rest", "before", "range", "key").agg(F.sum("size").alias("size"))
    through = F.col("before") + F.sum("size").over(Window.partitionBy("named").orderBy("key")) - F.col("size") / 2
    start = F.shiftleft("range", width)
    cuts = (
        by_key.withColumn("taken", through <= F.col("rest"))
        .groupBy("named")
        .agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("key"))), F.min(start) - 1).alias("cut"))
    )
    return (
        targets.join(cuts, F.col("source").eqNullSafe(F.col("named")), "left")
        .select("source", "source_size", "target", "epochs", F.coalesce("cut", F.lit(-1)).alias("cut"))
    )


def alternating_weights(sources: DataFrame, cycle: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """``source, weight``: the weights of ``cycle`` in turn, over sources by code point with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")).alias("weight")
    )


def _planned(docs: DataFrame, id_col: str, text_col: str, source_col: str, share: float, most: float):
    """The documents' keys and sizes, and the plan over their sources, both stored."""
    run = RunFolder(docs.sparkSession, "mixing")
    slim = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(source_col).alias("source"),
        word_count(text_col).alias("size"),
        _key(id_col).alias("key"),
    )
    slim = run.keep(slim, "sizes")
    return slim, run.keep(mixing_plan(slim, alternating_weights(slim), share, most), "plan")


def _copies() -> Column:
    return F.col("epochs") + (F.col("key") <= F.col("cut")).cast("long")


def mixed_sizes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    share: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row of ``docs``.

    ``taken`` is the number of words that the mix takes from the document, copies
    included.  A null text has size 0, and rows with a null source form a source of
    their own.  Rows that share an id are taken or left together.
    """
    slim, plan = _planned(docs, id_col, text_col, source_col, share, most)
    plan = plan.withColumnRenamed("source", "named")
    return slim.join(plan, F.col("source").eqNullSafe(F.col("named"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken")
    )


def mixed_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    share: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """The rows of ``docs``, whole and with their own columns, each as often as the mix takes it."""
    _, plan = _planned(docs, id_col, text_col, source_col, share, most)
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(own.alias("row"), F.col(source_col).alias("named"), _key(id_col).alias("key"))
    taken = rows.join(plan, F.col("source").eqNullSafe(F.col("named"))).withColumn("copies", _copies()).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixed_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources, half as large again as the corpus, takes from each document."""
    return mixed_sizes(read_table(spark, data_dir, "documents"))
