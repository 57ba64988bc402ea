"""Insight queries against DuckDB, counting by hand and brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from math import comb, sqrt

import duckdb
import pytest
from pyspark.sql import functions as F

from revisit.operators.alerts import chance_of_at_least, critical_rises
from revisit.operators.citations import cited_together


def rounded(row):
    return tuple(round(v, 6) + 0.0 if isinstance(v, float) else str(v) for v in row)


def test_chances_are_exact():
    for total, marked, drawn in [(30, 12, 9), (30, 0, 9), (30, 30, 9), (7, 5, 7), (900, 411, 77)]:
        for hits in range(drawn + 1):
            ways = sum(comb(marked, i) * comb(total - marked, drawn - i) for i in range(hits, drawn + 1))
            assert chance_of_at_least(hits, drawn, marked, total) == pytest.approx(ways / comb(total, drawn), rel=1e-9, abs=1e-300)


def test_alerts_look_back_twelve_calendar_months(spark):
    rows = [("1", "2020-01-01", 50, 1), ("1", "2021-01-01", 20, 12), ("1", "2021-03-01", 5, 0), ("1", "2023-01-01", 9, 9), ("2", "2021-01-01", 4, 4)]
    monthly = spark.createDataFrame(rows, "zipcode string, period string, visits long, critical_visits long").withColumn("period", F.to_timestamp_ntz("period"))
    found = {(r.zipcode, str(r.period)[:7]): r for r in critical_rises(monthly).collect()}
    assert {k: (r.base_visits, r.base_critical_visits, r.alert) for k, r in found.items()} == {
        ("1", "2021-01"): (50, 1, True),
        ("1", "2021-03"): (20, 12, False),
    }
    assert found["1", "2021-03"].p_value == 1.0


def square(x, y, side, hole=None):
    ring = lambda x, y, s: [[x, y], [x + s, y], [x + s, y + s], [x, y + s], [x, y]]
    return [[ring(x, y, side), *([ring(*hole)] if hole else [])]]


def test_sets_of_any_size_are_found(spark):
    # 200 visits; every border case has exactly two visits, one in a hundred.
    baskets = [("1", i, codes) for i, codes in enumerate(["ABCD", "ABCD", "AB", "EF", "EF", "GH"] + ["A"] * 194)]
    rows = [(camis, f"2020-01-01 00:{i // 60:02}:{i % 60:02}", code) for camis, i, codes in baskets for code in codes * 2]
    rows += [("1", None, "A"), ("1", "2020-01-01", None)]
    table = spark.createDataFrame(rows, "camis string, inspection_date string, violation_code string")
    counts = Counter(s for _, _, codes in baskets for size in range(1, 5) for s in combinations(sorted(codes), size))
    found = {tuple(r.codes): r for r in cited_together(table).collect()}
    assert {k: r.visits for k, r in found.items()} == {s: n for s, n in counts.items() if len(s) > 1 and n >= 2}
    assert found["A", "B"].lift == pytest.approx((3 / 200) / (197 / 200 * 3 / 200))
    assert cited_together(table.limit(0)).collect() == []
