"""Report operators and area series on a few made-up visits, against hand-computed values."""

from __future__ import annotations

import datetime as dt

import pytest
from revisit.operators.summary import area_time_series, distinct_areas, sample_area_series

D = dt.datetime
VISITS = [
    # camis, date, ZIP, critical violations, grade, visit number, days since the last one, index
    ("1", D(2024, 1, 10), "10001", 1, "A", 1, None, 10.0),
    ("1", D(2024, 3, 10), "10001", 0, "B", 2, 60, 30.0),
    ("1", D(2025, 1, 9), "10001", 2, "A", 3, 305, 95.0),
    ("2", D(2024, 1, 20), "10001", 0, "A", 1, None, 12.0),
    ("3", D(2024, 1, 5), "10002", 1, "C", 1, None, 100.0),
    ("4", D(2024, 1, 5), None, 1, "C", 1, None, 50.0),
]


@pytest.fixture(scope="module")
def visits(spark):
    return spark.createDataFrame(
        VISITS,
        "camis string, inspection_date timestamp_ntz, zipcode string, critical_violations long, grade string, "
        "inspection_number long, days_since_prev long, hygiene_index double",
    )


@pytest.fixture(scope="module")
def cited(spark):
    # The first visit names code A on two lines.
    rows = [(1, "A"), (1, "A"), (1, "B"), (2, "A"), (3, "B"), (3, None)]
    return spark.createDataFrame(
        [("1", VISITS[visit - 1][1], "10001", code) for visit, code in rows],
        "camis string, inspection_date timestamp_ntz, zipcode string, violation_code string",
    )


def test_area_series(spark):
    rows = [("10002", D(2024, 1, 1), 1.0), ("10001", D(2024, 3, 1), 3.0), ("10001", D(2024, 1, 1), 2.0), (None, D(2024, 1, 1), 9.0)]
    summary = spark.createDataFrame(rows, "zipcode string, period timestamp_ntz, mean_hygiene_index double")
    series = [(D(2024, 1, 1), 2.0), (D(2024, 3, 1), 3.0)]
    assert [tuple(r) for r in area_time_series(summary, "10001").collect()] == series
    assert [tuple(r) for r in sample_area_series(summary).collect()] == [("10001", *point) for point in series]
    assert {r.zipcode for r in distinct_areas(summary).collect()} == {"10001", "10002"}
