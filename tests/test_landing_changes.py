"""Files that change within a session, and rows that earlier limits dropped or broke."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revisit.functions.parsing import parse_timestamp
from revisit.operators.spatial import polygon_zip
from revisit.sources.pages import download_roots, land_pages, parse_pages

PAGES = (
    "page_id long, run_id long, resumes_run_id long, request_offset long, http_status int, body string"
)


def square(x, size=1.0):
    return [[[[x, 0.0], [x + size, 0.0], [x + size, size], [x, size], [x, 0.0]]]]


def test_replaced_pages_are_landed_anew(spark, tmp_path):
    path = str(tmp_path / "pages.parquet")
    page = lambda run, text: (run, run, None, 0, 200, f"camis,score\n{text},5\n")
    for runs in (2, 5):
        spark.createDataFrame([page(i, f"c{i}") for i in range(runs)], PAGES).write.mode("overwrite").parquet(path)
        landed = land_pages(parse_pages(spark.read.parquet(path)))
        assert {r.camis for r in landed.collect()} == {f"c{i}" for i in range(runs)}


def test_replaced_boundaries_give_new_zips(spark, tmp_path):
    path = os.path.join(str(tmp_path), "zips.parquet")
    points = spark.createDataFrame([(0.5, 0.5), (None, 0.5), (9.0, 9.0)], "x double, y double")
    schema = "feature_id long, zipcode string, crs string, geometry array<array<array<array<double>>>>"
    for zipcode in ("10001", "10002"):
        spark.createDataFrame([(1, zipcode, "EPSG:4326", square(0.0))], schema).write.mode("overwrite").parquet(path)
        found = polygon_zip(points, "x", "y", spark.read.parquet(path), cell_size=0.25).collect()
        assert sorted(str(r.polygon_zipcode) for r in found) == [zipcode, "None", "None"]


def test_a_very_long_field_lands_unchanged(spark):
    note = "long, note " * 20_000
    pages = spark.createDataFrame([(1, 1, None, 0, 200, f'camis,action\n7,"{note}"\n')], PAGES)
    assert land_pages(parse_pages(pages)).first().action == note


def test_runs_that_resume_each_other_fail(spark):
    pages = spark.createDataFrame([(1, 1, 2, 0, 200, ""), (2, 2, 1, 0, 200, ""), (3, 3, None, 0, 200, "")], PAGES)
    with pytest.raises(ValueError, match="cycle"):
        download_roots(pages)


def test_a_date_with_a_line_end_is_no_date(spark):
    rows = spark.createDataFrame([("2024-01-05",), ("2024-01-05\n",)], "d string")
    assert [r[0] is None for r in rows.select(parse_timestamp(F.col("d"))).collect()] == [False, True]
