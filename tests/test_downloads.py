"""From CSV text to checked, cleaned and scored downloads; all rows are made up for the test."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import statistics

import pytest
from pyspark.sql import functions as F

from revisit.operators.downloads import OFFSET_BLOCK, download_changes, missing_offsets
from revisit.plans import downloads
from revisit.sources import publication
from revisit.sources.pages import EXPORT_FIELDS

PAGE = "page_id long, run_id long, resumes_run_id long, page_index int, request_offset long, request_limit int, fetched_at timestamp_ntz, http_status int, body string"
SQUARE = lambda x: [[[[x, 0.0], [x + 2, 0.0], [x + 2, 2.0], [x, 2.0], [x, 0.0]]]]


def record(camis, day, score, code="04L", action="Violations cited", lon="9", zipcode="10003-12", text="Live roaches"):
    values = {"camis": camis, "inspection_date": day, "score": score, "violation_code": code, "action": action, "longitude": lon}
    values |= {"latitude": "1", "zipcode": zipcode, "violation_description": text, "dba": 'The "Café",\n2nd', "grade": " a"}
    return [values.get(name, "N/A") for name in EXPORT_FIELDS]


def body(*rows, fields=EXPORT_FIELDS):
    out = io.StringIO()
    csv.writer(out).writerows([fields, *rows])
    return out.getvalue()


A = record("1", "2024-01-05", "10", lon="1.5")
B = record("1", "2024-01-05", "30", code="04M", text="Dirty floor", lon="1.5")
C = record("1", "2024-03-01", "", action="Establishment re-closed", lon="0.5")
D = record("2", "01/09/2024", "20", text="Dirty floor")
# (page, run, resumed run, offset, limit, status, body): run 1 is stopped and resumed by run 2; run 3 has
# a gap and an overlap; run 4 fails; run 5 is empty.
PAGES = [
    (1, 1, None, 0, 2, 200, body(A, B)),
    (2, 1, None, 2, 2, 503, "try later"),
    (3, 2, 1, 2, 2, 200, body(B, C)),
    (4, 2, 1, 4, 2, 200, body(D)),
    (5, 3, None, 0, 3, 200, body(D, record("2", "2024-02-09", "90", text="x"))),
    (6, 3, None, 2, 2, 200, body(record("3", "junk", "5"))),
    (7, 3, None, 8, 2, 200, ""),
    (8, 4, None, 0, 2, 500, "no"),
    (9, 5, None, 0, 2, 200, body()),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    at = dt.datetime(2024, 5, 1)
    rows = [(page, run, resumed, 0, offset, limit, at, status, text) for page, run, resumed, offset, limit, status, text in PAGES]
    spark.createDataFrame(rows, PAGE).write.parquet(f"{path}/export_pages.parquet")
    # Features 2 to 4 overlap between x = 1 and x = 2.
    areas = [(2, "10002", "Second", 0.0), (4, "10001", "Fourth", 1.0), (3, "10001.0", "Third", 1.0)]
    spark.createDataFrame(
        [(i, z, name, None, "EPSG:4326", SQUARE(x)) for i, z, name, x in areas],
        "feature_id long, zipcode string, po_name string, district string, crs string, geometry array<array<array<array<double>>>>",
    ).write.parquet(f"{path}/zip_boundaries.parquet")
    return path


def test_cleaned_downloads_keep_columns_and_boundary(spark, folder):
    cleaned = downloads.clean_download_job(spark, folder)
    rows = {(r.page_id, r.line_in_page): r for r in cleaned.collect()}
    assert len(rows) == 8 and set(EXPORT_FIELDS) < set(cleaned.columns)
    first = rows[1, 1]
    assert (first.zipcode, first.boundary_feature_id, first.boundary_po_name, first.boundary_district) == ("10001", 3, "Third", None)
    assert (first.score, first.RAW_score, first.grade, first.RAW_grade, first.dba) == (10.0, "10", "A", " a", 'The "Café",\n2nd')
    assert (first.phone, first.longitude, first.is_critical_description) == (None, 1.5, True)
    assert (rows[3, 2].zipcode, rows[3, 2].boundary_feature_id) == ("10002", 2)
    assert (rows[4, 1].zipcode, rows[4, 1].boundary_feature_id) == ("10003", None)
    assert rows[6, 1].inspection_date is None and rows[6, 1].RAW_inspection_date == "junk"
    assert [tuple(r) for r in publication(spark, folder, "clean-downloads").read("cleaned_counts").collect()] == [(8, 8)]


def scaled(values):
    return [(v - min(values)) / (max(values) - min(values) + 1e-9) for v in values]


def test_each_download_is_scored_by_itself(spark, folder):
    history = {(r.download_id, r.camis, str(r.inspection_date.date())): r for r in downloads.download_history_job(spark, folder).collect()}
    keys = [(1, "1", "2024-01-05"), (1, "1", "2024-03-01"), (1, "2", "2024-01-09")]
    assert sorted(history) == [*keys, (3, "2", "2024-01-09"), (3, "2", "2024-02-09")]
    rows = [history[key] for key in keys]
    # The first score in landing order counts, not the smallest, and the repeated row counts again.
    assert [(r.score, r.violation_count, r.critical_violations, r.inspection_number) for r in rows] == [(10, 3, 1, 1), (None, 1, 1, 2), (20, 1, 0, 1)]
    filled = [10.0, statistics.median([10, 20]), 20.0]
    assert [r.score_filled for r in rows] == filled
    raw = [0.4 * s + 0.5 * c + 0.1 * v for s, c, v in zip(scaled(filled), scaled([1, 1, 0]), scaled([3, 1, 1]))]
    assert [r.hygiene_index for r in rows] == pytest.approx([100 * s for s in scaled(raw)])
    assert rows[1].days_since_prev == 56 and rows[1].zipcode == "10002"
    summary = publication(spark, folder, "download-history").read("area_month_summary")
    found = {(r.download_id, r.zipcode, r.period.month): (r.inspections, r.closure_share) for r in summary.collect()}
    assert found == {(1, "10001", 1): (1, 0), (1, "10002", 3): (1, 1), (1, "10003", 1): (1, 0), (3, "10003", 1): (1, 0), (3, "10003", 2): (1, 0)}


def test_completeness_of_each_download(spark, folder):
    found = sorted(tuple(r) for r in downloads.download_completeness(spark, folder).collect())
    assert found == [
        # download, pages, failed, rows, missing, repeated, complete
        (1, 3, 1, 5, 0, 1, True),
        (3, 3, 0, 3, 4, 0, False),
        (4, 0, 1, 0, 0, 0, False),
        (5, 1, 0, 0, 0, 0, True),
    ]


def test_missing_offsets_match_a_set_of_numbers(spark):
    rng = random.Random(4)
    near = OFFSET_BLOCK - 50
    ranges = [(d, s := near + rng.randrange(150), s + rng.randrange(12)) for d in range(8) for _ in range(12)]
    expected = {}
    for download in range(8):
        own = [r[1:] for r in ranges if r[0] == download]
        covered = {n for start, end in own for n in range(start, end)}
        expected[download] = len(set(range(max(start for start, _ in own))) - covered)
    found = missing_offsets(spark.createDataFrame(ranges, "download_id long, start long, end long"))
    assert {r.download_id: r.missing for r in found.collect()} == expected


def test_a_missing_column_is_named(spark, folder, tmp_path):
    fields = [name for name in EXPORT_FIELDS if name != "score"]
    page = (1, 1, None, 0, 0, 2, dt.datetime(2024, 5, 1), 200, body(["x"] * len(fields), fields=fields))
    spark.createDataFrame([page], PAGE).write.parquet(f"{tmp_path}/export_pages.parquet")
    with pytest.raises(ValueError, match="download 1 lacks column.*score"):
        downloads.clean_download_job(spark, str(tmp_path))


def test_csv_files_give_the_same_rows(spark, folder, tmp_path):
    (tmp_path / "download.csv").write_text(body(A, B, C, D), encoding="utf-8")
    bounds = spark.read.parquet(f"{folder}/zip_boundaries.parquet")
    cleaned = downloads.clean_csv_files(spark, str(tmp_path / "download.csv"), bounds, str(tmp_path / "cleaned"))
    shared = [*EXPORT_FIELDS, "RAW_score", "boundary_feature_id"]
    expected = downloads.clean_download_job(spark, folder).where("download_id = 1 AND NOT (page_id = 3 AND line_in_page = 1)")
    key = lambda rows: sorted(map(repr, rows.select(*shared).collect()))
    assert key(cleaned) == key(expected)
    assert cleaned.where(F.col("source_file") == "download.csv").count() == 4


def test_downloads_are_published_in_turn(spark, folder):
    found = {r.download_id: tuple(r)[1:4] for r in downloads.publish_downloads_job(spark, folder).collect()}
    # Download 3 has a gap, 4 no good page and 5 no rows.
    assert found == {1: ("current", None, 3), 3: ("rejected", None, 0), 4: ("rejected", None, 0), 5: ("rejected", None, 0)}
    place = publication(spark, folder, "downloads")
    held = place.read("history")
    assert [tuple(r) for r in place.read("area_month_summary").select("download_id").distinct().collect()] == [(1,)]
    downloads.publish_downloads_job(spark, folder)
    assert held.count() == place.read("history").count() == 3


def test_changes_between_downloads(spark):
    fields = ("camis", "inspection_date", "violation_code", "score", "grade")
    rows = [
        (1, "a", "d", None, "1", "A"), (1, "a", "d", None, "2", "B"), (1, "b", "d", "x", "1", None), (1, "c", "d", "x", "1", "A"),
        (2, "a", "d", None, "1", "B"), (2, "a", "d", None, "2", "A"), (2, "b", "d", "x", "1", "A"), (2, "b", "d", "x", "1", "A"), (2, "e", None, "x", "1", "A"),
        (3, "e", None, "x", "1", "A"), (3, "b", "d", "x", "1", "A"), (3, "a", "d", None, "2", "A"), (3, "a", "d", None, "1", "B"),
    ]
    landed = spark.createDataFrame(rows, "download_id long, " + ", ".join(f"{f} string" for f in fields))
    order = spark.createDataFrame([(1, None), (2, 1), (3, 2)], "download_id long, previous_download_id long")
    found = sorted((tuple(r) for r in download_changes(landed, order, fields).collect()), key=str)
    assert found == [
        (2, 1, "a", "d", None, "revised", []),
        (2, 1, "b", "d", "x", "revised", ["grade"]),
        (2, 1, "c", "d", "x", "removed", None),
        (2, 1, "e", None, "x", "added", None),
    ]
