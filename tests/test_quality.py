"""Row validation, repetition reports, profiles and the repeatable upsert."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from revisit.operators.upsert import latest_versions, merge_into
from revisit.sources.publish import Publication

COLS = (
    "camis string, inspection_date string, violation_code string, score string, latitude string, longitude string, "
    "record_date string, landed_at timestamp_ntz, source_page long, source_line long, dba string"
)
T = dt.datetime(2025, 1, 1)

# Made-up landed rows covering each problem.
ROWS = [
    ("1", "2024-01-05T00:00:00.000", "A", "12", "40.7", "-73.9", "2024-01-06T00:00:00.000", T, 0, 1, "Old name"),
    ("1", "not a date", "A", "12", "40.7", "-73.9", "2024-01-06T00:00:00.000", T, 0, 2, "x"),
    ("1", "1900-01-01T00:00:00.000", "B", "-1", "0", "-73.9", "2024-01-06T00:00:00.000", T, 0, 3, "x"),
    ("2", "2024-01-05", "C", "abc", None, "-73.9", "garbage", T, 0, 4, "y"),
    ("2", "2024-01-05", "C", None, "40.7", "-73.9", "2024-02-01T00:00:00.000", T, 1, 1, "Newest"),
    ("2", "2024-01-05", "C", None, "40.7", "-73.9", "2024-02-01T00:00:00.000", T, 1, 1, "Newest"),
    ("1", "2024-01-05T00:00:00.000", "A", "15", "40.7", "-73.9", "2024-03-01T00:00:00.000", T, 2, 1, "New name"),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, COLS)


def test_upsert_keeps_newest_and_is_repeatable(spark, rows, tmp_path):
    table = str(tmp_path / "current")
    once = merge_into(spark, table, rows)
    twice = merge_into(spark, table, rows)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert len(Publication(spark, table).finished()) == 2
    newest = {(r["camis"], r["violation_code"], r["inspection_date"]): r for r in once.collect()}
    assert newest[("1", "A", "2024-01-05T00:00:00.000")]["score"] == "15"
    older = rows.where(F.col("source_page") == 0)
    after = merge_into(spark, table, older)
    assert after.where((F.col("camis") == "1") & (F.col("violation_code") == "A")).where(
        F.col("inspection_date") == "2024-01-05T00:00:00.000"
    ).first()["score"] == "15"


def test_upsert_independent_of_split(spark, rows, tmp_path):
    table = str(tmp_path / "split")
    for page in (2, 1, 0):
        merge_into(spark, table, rows.where(F.col("source_page") == page))
    split = Publication(spark, table).read("rows")
    whole = latest_versions(rows)
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
