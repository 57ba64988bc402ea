"""Batch jobs: clean, history and index, area summary, model, map layer, and all of them.

Each job publishes its output at a fixed place, where it becomes the current one for
readers (see ``revisit.sources.publish``), and returns a scan of what it wrote, so a
later job starts from stored files rather than from a long lineage.  Row counts read and written are collected with
``Observation`` metrics during the write itself, with no extra pass.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from revisit.operators import layers
from revisit.operators.cleaning import clean_records
from revisit.operators.geometry import layer_centroid
from revisit.operators.history import establishment_history
from revisit.operators.scoring import hygiene_index
from revisit.operators.summary import area_period_summary, latest_per_area, sample_area_series
from revisit.plans import common
from revisit.plans.model import fit_hygiene_model
from revisit.sources import inspection_rows, publication, zip_boundaries
from revisit.sources.boundaries import load_boundaries
from revisit.sources.sinks import write_parquet, write_text

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobPaths:
    """Where the jobs of one run write their outputs."""

    root: str

    def __getattr__(self, name: str) -> str:
        return os.path.join(self.root, name)


def write_counted(raw: DataFrame, clean: Callable[[DataFrame], DataFrame], target: str) -> DataFrame:
    """Write ``clean(raw)``, and the numbers of rows read and written to ``<target>_counts``."""
    seen, kept = Observation("rows_read"), Observation("rows_written")
    observed = raw.observe(seen, F.count(F.lit(1)).alias("rows"))
    out = write_parquet(clean(observed).observe(kept, F.count(F.lit(1)).alias("rows")), target)
    counts = [(seen.get["rows"], kept.get["rows"])]
    write_parquet(raw.sparkSession.createDataFrame(counts, "rows_read bigint, rows_written bigint"), target + "_counts")
    return out


def clean_job(spark: SparkSession, raw: DataFrame, boundaries: DataFrame, target: str) -> DataFrame:
    """Clean every landed row, assign its ZIP and write the cleaned table with its row counts."""
    return write_counted(raw, lambda rows: clean_records(rows, load_boundaries(boundaries)), target)


def history_job(cleaned: DataFrame, target: str) -> DataFrame:
    """Build the visit history from the cleaned table, score it and write it."""
    hist = write_parquet(establishment_history(cleaned), target + "_unscored")
    return write_parquet(hygiene_index(hist), target)


def summary_job(scored: DataFrame, target: str) -> DataFrame:
    """Summarise the scored history by ZIP and month and write it."""
    return write_parquet(area_period_summary(scored), target)


def model_job(scored: DataFrame, terms_target: str, fit_target: str) -> DataFrame:
    """Fit the fixed-effects model and write its term and fit-statistics tables."""
    fit = fit_hygiene_model(scored)
    write_parquet(fit.fit, fit_target)
    return write_parquet(fit.terms, terms_target)


def map_job(boundaries: DataFrame, summary: DataFrame, paths: JobPaths) -> DataFrame:
    """Write the map layer table, its GeoJSON features and the layer centre."""
    feats = load_boundaries(boundaries)
    layer = write_parquet(layers.map_layer(feats, latest_per_area(summary)), paths.map_layer)
    write_text(layers.geojson_features(layer), "feature", paths.map_layer_geojson)
    write_parquet(layer_centroid(feats), paths.layer_centre)
    return layer


def _inputs(spark: SparkSession, data_dir: str):
    return inspection_rows(spark, data_dir), zip_boundaries(spark, data_dir)


def clean_inspections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned table of every landed row, written and read back."""
    raw, bounds = _inputs(spark, data_dir)
    with publication(spark, data_dir, "cleaning").replace() as run:
        return clean_job(spark, raw, bounds, f"{run}/cleaned")


def history_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored visit history built from the written cleaned table."""
    cleaned = clean_inspections_job(spark, data_dir)
    with publication(spark, data_dir, "history").replace() as run:
        return history_job(cleaned, f"{run}/establishment_history")


def area_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP by month summary built from the written scored history."""
    scored = history_index_job(spark, data_dir)
    with publication(spark, data_dir, "summary").replace() as run:
        return summary_job(scored, f"{run}/area_summary")


def panel_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-effects model terms (fit statistics written beside them)."""
    scored = history_index_job(spark, data_dir)
    with publication(spark, data_dir, "model").replace() as run:
        return model_job(scored, f"{run}/model_terms", f"{run}/model_fit")


def map_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map layer table (GeoJSON features and layer centre written beside it)."""
    summary = area_summary_job(spark, data_dir)
    with publication(spark, data_dir, "map").replace() as run:
        layer = map_job(zip_boundaries(spark, data_dir), summary, JobPaths(run))
    return layer.select("feature_id", "zipcode", "period", "mean_hygiene_index", "class")


def analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every step from landed rows and report what each output received.

    A failing model or map step is reported as ``failed`` with 0 rows and the
    remaining steps still run.  Outputs replace those of earlier runs together.
    """
    with publication(spark, data_dir, "analysis").replace() as run:
        return _analyse(spark, *_inputs(spark, data_dir), JobPaths(run))


def _analyse(spark: SparkSession, raw: DataFrame, bounds: DataFrame, paths: JobPaths) -> DataFrame:
    report = []
    cleaned = clean_job(spark, raw, bounds, paths.cleaned)
    report.append(("clean", "ok", cleaned.count()))
    scored = history_job(cleaned, paths.establishment_history)
    report.append(("establishment_history", "ok", scored.count()))
    summary = summary_job(scored, paths.area_summary)
    report.append(("area_summary", "ok", summary.count()))
    try:
        terms = model_job(scored, paths.model_terms, paths.model_fit).count()
        fits = spark.read.parquet(paths.model_fit).count()
        report += [("model_terms", "ok", terms), ("model_fit", "ok", fits)]
    except Exception:
        log.exception("model step failed")
        report += [("model_terms", "failed", 0), ("model_fit", "failed", 0)]
    try:
        layer = map_job(bounds, summary, paths)
        report.append(("map_layer", "ok", layer.count()))
    except Exception:
        log.exception("map step failed")
        report.append(("map_layer", "failed", 0))
    series = write_parquet(sample_area_series(summary), paths.area_series)
    report.append(("area_series", "ok", series.count()))
    return spark.createDataFrame(report, "output string, status string, rows_written bigint")


# DuckDB SQL stating the rows the jobs write, used as test oracles (see ``common``).
CLEAN_INSPECTIONS_JOB_SQL = f"""WITH {common.CLEANED_ROWS_SQL}
SELECT source_page, source_line, landed_at, camis, dba, inspection_date, RAW_inspection_date, score, RAW_score,
       grade, RAW_grade, violation_code, violation_description, RAW_violation_description, is_critical_description,
       critical_flag, action, record_date, cuisine, boro, nta, latitude, longitude, zipcode FROM cleaned"""

HISTORY_INDEX_JOB_SQL = f"""WITH {common.scored_sql()}
SELECT camis, inspection_date, zipcode, violation_count, critical_violations, score, grade, action,
       inspection_number, prev_inspection_date, days_since_prev, score_filled, hygiene_index_raw, hygiene_index
FROM scored"""

AREA_SUMMARY_JOB_SQL = common.summary_sql("zipcode", "month")


def main(argv: list[str] | None = None) -> None:
    """Run the whole analysis over a data folder (``python -m revisit.plans.jobs DATA_DIR`` or spark-submit)."""
    import argparse

    parser = argparse.ArgumentParser(description="Run the inspection analysis jobs over a folder of tables.")
    parser.add_argument("data_dir", help="folder holding inspection_rows.parquet and zip_boundaries.parquet")
    parser.add_argument("--output-dir", help="shared folder for the outputs (default: revisit.output.dir)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("revisit-analysis").getOrCreate()
    if args.output_dir:
        spark.conf.set("revisit.output.dir", args.output_dir)
    for row in analysis_job(spark, args.data_dir).collect():
        log.warning("%s: %s, %d rows", row["output"], row["status"], row["rows_written"])


if __name__ == "__main__":
    main()
