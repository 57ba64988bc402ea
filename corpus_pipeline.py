"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and every result is
stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revisit.llm.mixing import mixed_documents
from revisit.llm.near_duplicates import without_copies
from revisit.llm.packing import packed_texts
from revisit.llm.toxicity import without_toxic
from revisit.sources.storage import RunFolder
from revisit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity classifier rejects."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents until every source has its target share."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' texts in training sequences."""
    return packed_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table of a data folder."""
    folder, docs = RunFolder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = folder.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
