"""Queries on what follows from visits, against DuckDB, a dense regression and plain sums."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import duckdb
import pytest

from revisit.plans import outcomes
from revisit.sources import publication
from tests.test_event_study import dense

COMPARED = {
    "nearby_hygiene": (outcomes.nearby_hygiene, outcomes.NEARBY_HYGIENE_SQL),
    "closure_survival_by_district": (outcomes.closure_survival_by_district, outcomes.CLOSURE_SURVIVAL_BY_DISTRICT_SQL),
    "restated_history_job": (outcomes.restated_history_job, outcomes.RESTATED_HISTORY_JOB_SQL),
}


def rounded(row):
    return tuple(round(v, 6) + 0.0 if isinstance(v, float) else str(v) for v in row)


@pytest.mark.parametrize("name", COMPARED)
def test_queries_match_duckdb(spark, small_dir, name):
    query, sql = COMPARED[name]
    con = duckdb.connect()
    for table in ("inspection_rows", "zip_boundaries"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{small_dir}/{table}.parquet')")
    found = query(spark, small_dir)
    expected = con.execute(f"SELECT {', '.join(found.columns)} FROM ({sql})").fetchall()
    assert expected and Counter(map(rounded, found.collect())) == Counter(map(rounded, expected))


@pytest.fixture(scope="module")
def visits(spark, small_dir):
    """All scored visits by establishment, in order."""
    rows = defaultdict(list)
    for row in sorted(outcomes.history_index_job(spark, small_dir).collect(), key=lambda r: r.inspection_number):
        rows[row.camis].append(row)
    return rows


def closed(row):
    return "closed" in (row.action or "").lower()


def test_closure_effects_match_a_dense_regression(spark, small_dir, visits):
    rows = []
    for camis, own in visits.items():
        closure = next((r.inspection_number for r in own if closed(r)), None)
        for r in own:
            time = None if closure is None else max(-4, min(4, r.inspection_number - closure))
            rows.append((camis, r.inspection_date.year * 12 + r.inspection_date.month, time, r.hygiene_index))
    expected = dense(rows)
    found = {r.event_time: r for r in outcomes.closure_effect_job(spark, small_dir).collect()}
    assert {t: r.visits for t, r in found.items()} == {t: sum(row[2] == t for row in rows) for t in range(-4, 5)}
    for time, (slope, error) in expected.items():
        assert (found[time].estimate, found[time].std_error) == pytest.approx((slope, error), rel=1e-6, abs=1e-9)
    assert publication(spark, small_dir, "closure-effect").read("estimates").count() == 9


def test_priorities_follow_the_written_weights(spark, small_dir, visits):
    found = {r.camis: r for r in outcomes.inspection_priority_job(spark, small_dir).collect()}
    place = publication(spark, small_dir, "inspection-priority")
    weights = {r.term: r for r in place.read("weights").collect()}

    def risk(row):
        score = weights["intercept"].weight
        for name in outcomes.RISK_FEATURES:
            term = weights[name]
            value = closed(row) if name == "closed" else row[name]
            score += term.weight * (value - term.mean) / term.deviation if term.deviation and value is not None else 0
        return 1 / (1 + math.exp(-score))

    assert found.keys() == visits.keys()
    for camis, own in visits.items():
        assert (found[camis].latest_visit, found[camis].zipcode) == (own[-1].inspection_date, own[-1].zipcode)
        assert found[camis].risk == pytest.approx(risk(own[-1]))
    # At the minimum, predictions and labels agree on average, and with every feature up to the penalty.
    pairs = [(risk(a), int(b.critical_violations >= 1), a) for own in visits.values() for a, b in zip(own, own[1:])]
    assert sum(p - y for p, y, _ in pairs) == pytest.approx(0, abs=1e-6)
    count = weights["violation_count"]
    slope = sum((p - y) * (a.violation_count - count.mean) / count.deviation for p, y, a in pairs) / len(pairs)
    assert slope + 2 * 0.005 * count.weight == pytest.approx(0, abs=1e-8)
    assert place.read("forecast_quality").first().examples > 0
