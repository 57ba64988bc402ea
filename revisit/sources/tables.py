"""Readers for the landed tables and the location of job outputs.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import hashlib
import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from revisit.sources.publish import Publication
from revisit.sources.storage import shared_dir


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def inspection_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed violation rows, one per cited violation."""
    return read_table(spark, data_dir, "inspection_rows")


def zip_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zip_boundaries")


def export_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_pages")


def dataset_slug(data_dir: str) -> str:
    """A short stable folder name for outputs derived from one data folder."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def publication(spark: SparkSession, data_dir: str, job: str) -> Publication:
    """Where the results of a job over one data folder are published."""
    return Publication(spark, "/".join([shared_dir(spark), "published", dataset_slug(data_dir), job]))


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder for the outputs of one run, below the shared output location.

    Earlier results stay where they are, so a DataFrame over them can still be read.
    """
    return "/".join([shared_dir(spark), *parts, uuid4().hex])
