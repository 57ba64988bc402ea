"""Versioned state tables for ``foreachBatch`` streaming jobs.

A micro-batch with id ``n`` writes version ``n`` of its state table, computed
from the newest version written by an earlier batch plus the batch's rows.
When a query restarts, Spark replays the batch whose commit was not recorded
under the same id and with the same rows, so the replay rewrites the same
version: nothing is lost and nothing is counted twice.  Readers take the
newest complete version.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^batch=(\d{12})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


class BatchVersions:
    """State of one streaming job, one complete Parquet folder per batch id."""

    def __init__(self, root: str):
        self.root = root
        self._written: set[int] = set()

    def path(self, batch_id: int) -> str:
        return os.path.join(self.root, f"batch={batch_id:012d}")

    def versions(self, spark: SparkSession) -> list[int]:
        fs, root = _fs(spark, self.root)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            m = _VERSION.match(status.getPath().getName())
            if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The newest complete version written by a batch earlier than ``batch_id``."""
        earlier = [v for v in self.versions(spark) if v < batch_id]
        return spark.read.parquet(self.path(earlier[-1])) if earlier else None

    def latest(self, spark: SparkSession) -> DataFrame | None:
        found = self.versions(spark)
        return spark.read.parquet(self.path(found[-1])) if found else None

    def all_batches(self, spark: SparkSession) -> DataFrame | None:
        """Every complete batch folder, for append-only state."""
        found = self.versions(spark)
        if not found:
            return None
        return spark.read.parquet(*[self.path(v) for v in found])

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id))
        self._written.add(batch_id)

    def prune(self, spark: SparkSession, batch_id: int) -> None:
        """Remove versions this query wrote that no replay can read any more.

        Spark commits a batch before it starts the next one, so while batch
        ``batch_id`` runs, only its own version and the newest one before it can
        still be read by a replay.  Only versions written by this running query
        are removed; versions left by earlier runs stay untouched.
        """
        earlier = [v for v in self._written if v < batch_id]
        if not earlier:
            return
        keep = max(earlier)
        fs, _ = _fs(spark, self.root)
        for old in sorted(v for v in self._written if v < keep):
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(old))
            fs.delete(path, True)
            self._written.discard(old)
