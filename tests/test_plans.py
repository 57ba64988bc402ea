"""Queries over the smallest tables: SQL cross-checks, bounds of sketches and plan shape."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from revisit.plans import maps, records, reports, visits

SQL_CHECKED = {
    "standardize_records": (records.standardize_records, records.STANDARDIZE_RECORDS_SQL),
    "parse_inspection_dates": (records.parse_inspection_dates, records.PARSE_INSPECTION_DATES_SQL),
    "parse_scores": (records.parse_scores, records.PARSE_SCORES_SQL),
    "normalize_grades": (records.normalize_grades, records.NORMALIZE_GRADES_SQL),
    "normalize_stated_zip": (records.normalize_stated_zip, records.NORMALIZE_STATED_ZIP_SQL),
    "critical_keyword_flags": (records.critical_keyword_flags, records.CRITICAL_KEYWORD_FLAGS_SQL),
}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ")
    return v


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in ("inspection_rows", "export_pages", "zip_boundaries"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL_CHECKED))
def test_query_matches_sql(spark, duck, small_dir, name):
    fn, sql = SQL_CHECKED[name]
    df = fn(spark, small_dir)
    got = Counter(tuple(norm(r[c]) for c in df.columns) for r in df.collect())
    want = Counter(tuple(norm(v) for v in r) for r in duck.execute(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall())
    assert got == want


def test_summary_and_approximate_summary(spark, small_dir):
    exact = {(r["zipcode"], r["period"]): r for r in visits.area_month_summary(spark, small_dir).collect()}
    approx = {(r["zipcode"], r["period"]): r for r in visits.area_month_summary_approx(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for key, r in exact.items():
        a = approx[key]
        assert a["inspections"] == r["inspections"]
        assert a["unique_establishments"] == r["unique_establishments"]  # exact below 100
        assert a["mean_hygiene_index"] == pytest.approx(r["mean_hygiene_index"])
        assert 0.0 <= r["median_hygiene_index"] <= 100.0


def test_sketched_distinct_counts(spark, small_dir):
    from revisit.plans import common

    rows = common.cleaned(spark, small_dir).where(F.col("zipcode").isNotNull())
    exact = {
        r["zipcode"]: (r["e"], r["v"])
        for r in rows.groupBy("zipcode").agg(
            F.count_distinct("camis").alias("e"), F.count_distinct("camis", "inspection_date").alias("v")
        ).collect()
    }
    got = {r["zipcode"]: (r["establishments"], r["visits"]) for r in reports.approx_distinct_establishments_by_area(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for z, (e, v) in exact.items():
        for est, true in ((got[z][0], e), (got[z][1], v)):
            assert est == true if true < 100 else abs(est - true) <= 0.03 * true


def test_map_classes_cover_all_values(spark, small_dir):
    layer = maps.map_layer(spark, small_dir)
    classes = maps.choropleth_classes(spark, small_dir).orderBy("class").collect()
    assert [c["class"] for c in classes] == [1, 2, 3, 4, 5, 6]
    assert sum(c["features"] for c in classes) == layer.where(F.col("mean_hygiene_index").isNotNull()).count()
    assert layer.count() == spark.read.parquet(f"{small_dir}/zip_boundaries.parquet").count()


def test_top_codes_and_worst_establishments_are_capped(spark, small_dir):
    top = reports.top_violation_codes_by_area(spark, small_dir)
    assert top.groupBy("zipcode").count().where("count > 5").count() == 0
    worst = reports.worst_establishments_by_area(spark, small_dir)
    assert worst.groupBy("zipcode").count().where("count > 10").count() == 0


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [visits.area_month_summary, visits.establishment_history, reports.rolling_area_index_3m])
def test_plans_stay_in_the_jvm(spark, small_dir, query):
    plan = plan_text(query(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_assigned_zips_need_no_other_columns(spark, small_dir):
    from revisit.plans import common

    plan = plan_text(common.cleaned(spark, small_dir).select("camis", "zipcode"))
    assert "latitude" in plan and "building" not in plan


@pytest.mark.parametrize("query", [visits.area_month_summary, reports.closure_reopen_intervals, maps.map_layer])
def test_results_do_not_depend_on_partitioning(spark, small_dir, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = query(spark, small_dir)
            results.append(Counter(tuple(norm(r[c]) for c in df.columns if c != "geometry") for r in df.collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
