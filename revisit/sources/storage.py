"""Shared storage for what a run writes: its results and its intermediate tables.

Every run writes below a folder of its own, so a result stays readable while
later runs write theirs, and a step read several times is computed once and
survives the loss of an executor.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Setting naming the shared folder that jobs write their outputs under.
OUTPUT_DIR_SETTING = "revisit.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The first of ``revisit.output.dir``, ``spark.checkpoint.dir`` and the warehouse folder that is set."""
    for setting in (OUTPUT_DIR_SETTING, "spark.checkpoint.dir"):
        if folder := spark.conf.get(setting, None):
            return folder.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


class RunFolder:
    """A new folder below the shared one, holding the tables of one run."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = f"{shared_dir(spark)}/{name}-{uuid4().hex}"

    def keep(self, df: DataFrame, table: str) -> DataFrame:
        """Write ``df`` as a Parquet table of this run and return a scan of it."""
        path = f"{self.path}/{table}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *tables: str) -> None:
        """Delete tables that this run wrote and no longer reads."""
        jvm = self.spark._jvm
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{table}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
