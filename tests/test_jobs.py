"""The batch jobs and what they write, on three made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from revisit.plans import jobs

LANDED = dt.datetime(2024, 2, 1)
ROWS = [
    # camis, inspection date, score, latitude, longitude, stated ZIP, line
    ("1", "2024-01-05", "12", "0.5", "0.5", "10009", 1),
    ("1", "2024-01-05", "40", "0.5", "0.5", "10009", 2),
    ("2", "2024-01-08", "30", None, None, "10002", 3),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder with one square area around the point of the first two rows."""
    path = str(tmp_path_factory.mktemp("tables"))
    text = lambda *names: ", ".join(f"{n} string" for n in names)
    fixed = ("A", "Violations cited", "04L", "Live roaches", "Y", "2024-01-09", "Name", "Cafe", "Boro", "NTA")
    spark.createDataFrame(
        [(*row[:6], *fixed, 0, row[6], LANDED) for row in ROWS],
        text("camis", "inspection_date", "score", "latitude", "longitude", "zipcode", "grade", "action", "violation_code")
        + ", "
        + text("violation_description", "critical_flag", "record_date", "dba", "cuisine", "boro", "nta")
        + ", source_page long, source_line long, landed_at timestamp_ntz",
    ).write.parquet(f"{path}/inspection_rows.parquet")
    square = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]]
    spark.createDataFrame(
        [(1, "10001", "Name", "District", "EPSG:4326", square)],
        "feature_id long, zipcode string, po_name string, district string, crs string, geometry array<array<array<array<double>>>>",
    ).write.parquet(f"{path}/zip_boundaries.parquet")
    return path


def test_analysis_reports_every_output_once_when_the_model_fails(spark, folder):
    # One visit per establishment leaves the model nothing to fit.
    report = [tuple(r) for r in jobs.analysis_job(spark, folder).collect()]
    assert sorted(report) == [
        ("area_series", "ok", 1),
        ("area_summary", "ok", 2),
        ("clean", "ok", 3),
        ("establishment_history", "ok", 2),
        ("map_layer", "ok", 1),
        ("model_fit", "failed", 0),
        ("model_terms", "failed", 0),
    ]


def test_cleaning_stores_its_row_counts(spark, folder, tmp_path):
    raw, bounds = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("inspection_rows", "zip_boundaries"))
    cleaned = jobs.clean_job(spark, raw, bounds, str(tmp_path / "cleaned"))
    assert {(r.source_line, r.zipcode) for r in cleaned.collect()} == {(1, "10001"), (2, "10001"), (3, "10002")}
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "cleaned_counts")).collect()] == [(3, 3)]
