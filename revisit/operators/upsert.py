"""Keep the newest published version of each violation, as a repeatable merge.

``latest_versions`` reduces rows to one per key with ``max_by`` over a version
order, a plain aggregation with partial results on every task, so a key that
is republished many times costs no more than others.  Because the order is a
total order over row contents, the result does not depend on how rows are
split into batches or in which order they arrive, and merging the same rows
again changes nothing.

``merge_into`` applies that to a published table: it reads the current rows, merges
the new ones and publishes the result.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.operators.quality import version_order
from revisit.sources.publish import Publication

VIOLATION_KEY = ("camis", "inspection_date", "violation_code")

def latest_versions(rows: DataFrame, key: Sequence[str] = VIOLATION_KEY) -> DataFrame:
    """One row per key: the newest version, fields unchanged.  A null key part is a value."""
    fields = [c for c in rows.columns]
    best = rows.groupBy(*key).agg(F.max_by(F.struct(*fields), version_order()).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in fields])


def merge_into(spark: SparkSession, table_dir: str, rows: DataFrame, key: Sequence[str] = VIOLATION_KEY) -> DataFrame:
    """Merge ``rows`` into the table published at ``table_dir`` and return the new current one.

    New keys are inserted and a key is replaced only by a newer version.  A failed
    merge leaves the table as it was.
    """
    place = Publication(spark, table_dir)
    merged = rows if place.current() is None else place.read("rows").select(*rows.columns).unionByName(rows)
    with place.replace() as run:
        latest_versions(merged, key).write.parquet(f"{run}/rows")
    return spark.read.parquet(f"{run}/rows")
