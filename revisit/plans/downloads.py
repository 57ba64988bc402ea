"""From downloaded CSV text to results: check, clean and analyse every export download by itself."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.functions import parse_timestamp
from revisit.operators.cleaning import REQUIRED, clean_export
from revisit.operators.downloads import completeness, download_changes
from revisit.operators.history import establishment_history
from revisit.operators.scoring import hygiene_index
from revisit.operators.summary import area_period_summary
from revisit.plans.jobs import write_counted
from revisit.sources import export_pages, publication, zip_boundaries
from revisit.sources.boundaries import load_boundaries
from revisit.sources.csv import load_csv
from revisit.sources.pages import download_roots, land_pages, parse_pages, require_fields
from revisit.sources.sinks import write_parquet
from revisit.sources.storage import RunFolder

# Attributes of the matched boundary feature that cleaned downloads keep.
BOUNDARY_ATTRIBUTES = ("po_name", "district")
DOWNLOAD = ("download_id",)

log = logging.getLogger(__name__)


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rows of all downloads; a download without a needed column fails."""
    run = RunFolder(spark, "downloads")
    parsed = run.keep(parse_pages(export_pages(spark, data_dir)), "parsed")
    require_fields(parsed, (*REQUIRED, "latitude", "longitude"))
    return run.keep(land_pages(parsed), "rows")


def clean_export_job(raw: DataFrame, boundaries: DataFrame, target: str) -> DataFrame:
    """Clean rows of CSV text, keeping all their columns, and write them with the row counts."""
    attributes = boundaries.select("feature_id", *[c for c in BOUNDARY_ATTRIBUTES if c in boundaries.columns])
    return write_counted(raw, lambda rows: clean_export(rows, load_boundaries(boundaries), attributes), target)


def clean_csv_files(spark: SparkSession, paths: str | list, boundaries: DataFrame, target: str, multi_line: bool = True) -> DataFrame:
    """Clean downloaded CSV files with a header row, as ``clean_export_job`` does.

    Rows keep their ``source_file`` and ``source_line``.  Turn ``multi_line`` off for
    very large files without line ends inside fields, so that Spark can split them.
    """
    return clean_export_job(load_csv(spark, paths, multi_line=multi_line), boundaries, target)


def clean_download_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of every export download, with all export columns and the matched boundary's attributes."""
    landed = _landed(spark, data_dir)
    with publication(spark, data_dir, "clean-downloads").replace() as run:
        return clean_export_job(landed, zip_boundaries(spark, data_dir), f"{run}/cleaned")


def analyse_downloads(cleaned: DataFrame, folder: str) -> DataFrame:
    """Write the scored history and the monthly ZIP summary of each download in ``cleaned``; return the history.

    Medians, minima and maxima of the index are each download's own, so that
    downloads never change each other's scores.
    """
    history = write_parquet(establishment_history(cleaned, within=DOWNLOAD), f"{folder}/unscored")
    scored = write_parquet(hygiene_index(history, within=DOWNLOAD), f"{folder}/history")
    write_parquet(area_period_summary(scored, within=DOWNLOAD), f"{folder}/area_month_summary")
    return scored


def download_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored visit history of every download, each analysed as a table of its own."""
    cleaned = clean_download_job(spark, data_dir)
    with publication(spark, data_dir, "download-history").replace() as run:
        return analyse_downloads(cleaned, run)


def download_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing pages and repeated rows of every export download."""
    pages = export_pages(spark, data_dir)
    run = RunFolder(spark, "downloads")
    landed = run.keep(land_pages(run.keep(parse_pages(pages), "parsed")), "rows")
    return completeness(pages, download_roots(pages), landed)


def _usable_order(spark: SparkSession, data_dir: str, landed: DataFrame) -> list[tuple[int, bool]]:
    """Every download in order of its last response, and whether it is complete and has a dated visit."""
    pages = export_pages(spark, data_dir)
    roots = download_roots(pages)
    checked = completeness(pages, roots, landed)
    fetched = pages.join(roots, "run_id").groupBy(F.col("root").alias("download_id")).agg(F.max("fetched_at").alias("fetched"))
    dated = landed.where(F.col("camis").isNotNull() & parse_timestamp("inspection_date").isNotNull()).select("download_id").distinct().withColumn("dated", F.lit(True))
    listed = checked.join(fetched, "download_id").join(dated, "download_id", "left").orderBy("fetched", "download_id")
    return [(r.download_id, bool(r.complete and r.dated)) for r in listed.select("download_id", "complete", "dated").collect()]


def publish_downloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analysis of each usable download in turn, and report what became of every download.

    Readers always find the history and summary of one download together.  A
    download that is incomplete, has no visits or fails to analyse is rejected
    and leaves the current results in place.
    """
    landed = _landed(spark, data_dir)
    cleaned = clean_export_job(landed, zip_boundaries(spark, data_dir), f"{RunFolder(spark, 'publish').path}/cleaned")
    place, last, report = publication(spark, data_dir, "downloads"), None, []
    for download, usable in _usable_order(spark, data_dir, landed):
        row = [download, "rejected", None, 0, None]
        if usable:
            try:
                with place.replace() as run:
                    scored = analyse_downloads(cleaned.where(F.col("download_id") == download), run)
                    visits, mean = scored.agg(F.count("camis"), F.avg("hygiene_index")).first()
                row, last = [download, "replaced", last, visits, mean], download
            except Exception:
                log.exception("download %s could not be analysed", download)
        report.append(row)
    place.drop_replaced()
    for row in report:
        row[1] = "current" if row[0] == last else row[1]
    schema = "download_id long, status string, replaces_download_id long, visits long, mean_hygiene_index double"
    return spark.createDataFrame([tuple(row) for row in report], schema)


def download_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each usable download changed against the usable one before it, violation by violation."""
    landed = _landed(spark, data_dir)
    usable = [download for download, good in _usable_order(spark, data_dir, landed) if good]
    order = spark.createDataFrame([*zip(usable[1:], usable)], "download_id long, previous_download_id long")
    with publication(spark, data_dir, "download-changes").replace() as run:
        return write_parquet(download_changes(landed, order), f"{run}/changes")
