"""Visit numbering, merging of partial visit aggregates, and report operators."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from revisit.operators.history import (
    establishment_history,
    merge_partials,
    history_from_partials,
    number_within,
    visit_partials,
)


def test_number_within_matches_sorting(spark):
    rng = random.Random(11)
    base = dt.datetime(2016, 1, 1)
    rows = set()
    # One hot key holding about a third of all rows, spread over many months.
    for _ in range(600):
        rows.add(("hot", base + dt.timedelta(days=rng.randint(0, 3000), hours=rng.randint(0, 23))))
    for k in range(40):
        for _ in range(rng.randint(1, 30)):
            rows.add((f"k{k}", base + dt.timedelta(days=rng.randint(0, 3000))))
    df = spark.createDataFrame(sorted(rows), "key string, ts timestamp_ntz")
    got = {(r["key"], r["ts"]): (r["seq"], r["prev"]) for r in number_within(df, ["key"], "ts").collect()}
    by_key = {}
    for key, ts in sorted(rows):
        by_key.setdefault(key, []).append(ts)
    for key, stamps in by_key.items():
        for i, ts in enumerate(stamps):
            assert got[(key, ts)] == (i + 1, stamps[i - 1] if i else None)


def cleaned_rows(spark):
    D = dt.datetime
    # Made-up cleaned rows: camis, date, code, flag, score, grade, action, zipcode, page, line.
    data = [
        ("1", D(2024, 1, 1), "A1", True, None, "A", "Violations cited", "10001", 0, 1),
        ("1", D(2024, 1, 1), "B2", False, 12.0, None, None, None, 0, 2),
        ("1", D(2024, 2, 1), None, False, 30.0, "B", "Establishment Closed", "10001", 0, 3),
        ("1", D(2024, 3, 1), "A1", True, 25.0, "C", "re-closed", "10001", 1, 1),
        ("1", D(2024, 4, 15), "A1", False, 10.0, "A", "ok", "10001", 1, 2),
        ("2", D(2024, 1, 3), "C3", False, 5.0, "A", "Establishment Closed", "10002", 1, 3),
        ("2", D(2024, 1, 3), "C3", False, 5.0, "A", "Establishment Closed", "10002", 1, 3),
        ("2", None, "C3", False, 5.0, "A", None, "10002", 1, 4),
    ]
    schema = (
        "camis string, inspection_date timestamp_ntz, violation_code string, is_critical_description boolean, "
        "score double, grade string, action string, zipcode string, source_page long, source_line long"
    )
    return spark.createDataFrame(data, schema)


def test_history_counts_and_first_values(spark):
    hist = {(r["camis"], r["inspection_date"].month): r for r in establishment_history(cleaned_rows(spark)).collect()}
    assert len(hist) == 5
    first = hist[("1", 1)]
    assert (first["violation_count"], first["critical_violations"], first["score"], first["grade"]) == (2, 1, 12.0, "A")
    assert hist[("1", 2)]["violation_count"] == 0
    assert hist[("1", 3)]["days_since_prev"] == 29
    # Repeated rows count each time.
    assert hist[("2", 1)]["violation_count"] == 2


def test_partials_merge_in_any_split(spark):
    rows = cleaned_rows(spark)
    whole = history_from_partials(merge_partials(visit_partials(rows)))
    parts = [rows.where(F.col("source_line") == i) for i in (1, 2, 3, 4)]
    merged = visit_partials(parts[0])
    for p in parts[1:]:
        merged = merge_partials(merged.unionByName(visit_partials(p)))
    split = history_from_partials(merged)
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0
