"""Shared plan fragments: the lazy chain from landed rows to summaries.

Each function reads the tables of a data folder and returns a lazy DataFrame,
so a query built on top of another is one Spark plan and Catalyst prunes the
columns it does not need all the way down to the Parquet scan.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession

from revisit.operators.cleaning import clean_records
from revisit.operators.history import establishment_history
from revisit.operators.scoring import hygiene_index
from revisit.operators.summary import area_period_summary
from revisit.plans.records import CRITICAL_FLAG_SQL, PARSED_DATE_SQL, PARSED_NUMBER_SQL
from revisit.sources import inspection_rows, zip_boundaries
from revisit.sources.storage import RunFolder
from revisit.sources.boundaries import load_boundaries


def boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated boundary features in lon/lat with normalised ZIPs."""
    return load_boundaries(zip_boundaries(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str, keep: Iterable[str] = ()) -> DataFrame:
    """Cleaned violation rows with the assigned ZIP, plus any ``keep`` columns."""
    return clean_records(inspection_rows(spark, data_dir), boundaries(spark, data_dir), keep=keep)


def history(spark: SparkSession, data_dir: str, carry: Iterable[str] = ("zipcode",), drop: Iterable[str] = ()) -> DataFrame:
    """Visit history over the cleaned rows, carrying ``carry`` columns."""
    rows = cleaned(spark, data_dir, keep=carry)
    drop = list(drop)
    if drop:
        rows = rows.drop(*drop)
    return establishment_history(rows, carry=carry)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to shared storage and read it from there.

    The hygiene index reads the history three times (two whole-table statistics
    and the rows), so the history is computed once and kept on reliable storage,
    where it survives the loss of an executor.
    """
    return RunFolder(df.sparkSession, "step").keep(df, "rows")


def scored(spark: SparkSession, data_dir: str, carry: Iterable[str] = ("zipcode",)) -> DataFrame:
    """History with the hygiene index."""
    return hygiene_index(materialize(history(spark, data_dir, carry)))


def summary(
    spark: SparkSession, data_dir: str, area_col: str = "zipcode", freq: str = "M", approx: bool = False
) -> DataFrame:
    """Summary of the scored history by ``area_col`` and period."""
    return area_period_summary(scored(spark, data_dir, (area_col,)), area_col=area_col, freq=freq, approx=approx)


# DuckDB SQL computing the same chain with a different method, used as a test oracle:
# vertices are unnested to rows, projected vertices are converted with one column per
# iteration, and every point is tested against every edge of each feature whose box
# contains it.  Views ``inspection_rows`` and ``zip_boundaries`` must exist.


def _lcc_constants() -> dict:
    from revisit.sources.boundaries import NY_LONG_ISLAND_FT as P

    k = P.constants()
    return {
        "e": repr(k["e"]), "n": repr(k["n"]), "aF": repr(k["aF"]), "rho0": repr(k["rho0"]),
        "unit": repr(P.unit_m), "fe": repr(P.false_easting_m), "fn": repr(P.false_northing_m), "lon0": repr(P.lon0),
    }


def _phi_steps(c: dict, rounds: int = 8) -> str:
    steps = []
    for i in range(1, rounds + 1):
        prev = f"phi{i - 1}"
        steps.append(
            f"i{i} AS (SELECT *, pi() / 2 - 2 * atan(tt * pow((1 - {c['e']} * sin({prev})) / "
            f"(1 + {c['e']} * sin({prev})), {c['e']} / 2)) AS phi{i} FROM i{i - 1})"
        )
    return ",\n".join(steps)


_C = _lcc_constants()

# Boundary vertices in lon/lat, one row per vertex, with the normalised ZIP.
BOUNDARY_VERTICES_SQL = f"""
b AS (SELECT feature_id, lpad(substring(zipcode, 1, 5), 5, '0') AS zipcode, crs, geometry FROM zip_boundaries),
bp AS (SELECT feature_id, zipcode, crs, unnest(geometry) AS poly, generate_subscripts(geometry, 1) - 1 AS pi FROM b),
br AS (SELECT feature_id, zipcode, crs, pi, unnest(poly) AS ring, generate_subscripts(poly, 1) - 1 AS ri FROM bp),
bv AS (SELECT feature_id, zipcode, crs, pi, ri, unnest(ring) AS xy, generate_subscripts(ring, 1) - 1 AS vi FROM br),
g AS (SELECT *, xy[1] * {_C['unit']} - {_C['fe']} AS dx, {_C['rho0']} - (xy[2] * {_C['unit']} - {_C['fn']}) AS dy FROM bv),
t AS (SELECT *, pow(sqrt(dx * dx + dy * dy) / {_C['aF']}, 1 / {_C['n']}) AS tt, atan2(dx, dy) AS theta FROM g),
i0 AS (SELECT *, pi() / 2 - 2 * atan(tt) AS phi0 FROM t),
{_phi_steps(_C)},
vertices AS (
  SELECT feature_id, zipcode, pi, ri, vi,
         CASE WHEN crs = 'EPSG:4326' THEN xy[1] ELSE degrees(theta / {_C['n']}) + {_C['lon0']} END AS x,
         CASE WHEN crs = 'EPSG:4326' THEN xy[2] ELSE degrees(phi8) END AS y
  FROM i8)"""

# Ring edges (closing edge included) and feature boxes.
BOUNDARY_EDGES_SQL = f"""{BOUNDARY_VERTICES_SQL},
edges AS (
  SELECT feature_id, pi, x AS ax, y AS ay,
         coalesce(lead(x) OVER w, first_value(x) OVER w) AS bx,
         coalesce(lead(y) OVER w, first_value(y) OVER w) AS by
  FROM vertices WINDOW w AS (PARTITION BY feature_id, pi, ri ORDER BY vi)),
boxes AS (SELECT feature_id, any_value(zipcode) AS zipcode, min(x) AS xmin, max(x) AS xmax, min(y) AS ymin, max(y) AS ymax
          FROM vertices GROUP BY feature_id)"""


# Every landed row with its parsed point and the features strictly containing it.
POINT_MATCHES_SQL = f"""{BOUNDARY_EDGES_SQL},
pts AS (SELECT row_number() OVER () AS rid, *, {PARSED_NUMBER_SQL.format(c='longitude')} AS px, {PARSED_NUMBER_SQL.format(c='latitude')} AS py
        FROM inspection_rows),
cand AS (SELECT p.rid, p.px, p.py, bx.feature_id, bx.zipcode FROM pts p JOIN boxes bx
         ON p.px > bx.xmin AND p.px < bx.xmax AND p.py > bx.ymin AND p.py < bx.ymax),
tested AS (
  SELECT c.rid, c.feature_id, c.zipcode, e.pi,
         sum(CASE WHEN (e.ay > c.py) <> (e.by > c.py)
                   AND sign(o.turn) = sign(e.by - e.ay) THEN 1 ELSE 0 END) AS crossings,
         bool_or(c.px BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
                 AND c.py BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by) AND o.turn = 0) AS on_edge
  FROM cand c JOIN edges e ON e.feature_id = c.feature_id,
  LATERAL (SELECT (CAST(e.bx * 140737488355328 AS HUGEINT) - CAST(e.ax * 140737488355328 AS HUGEINT))
                  * (CAST(c.py * 140737488355328 AS HUGEINT) - CAST(e.ay * 140737488355328 AS HUGEINT))
                - (CAST(e.by * 140737488355328 AS HUGEINT) - CAST(e.ay * 140737488355328 AS HUGEINT))
                  * (CAST(c.px * 140737488355328 AS HUGEINT) - CAST(e.ax * 140737488355328 AS HUGEINT)) AS turn) o
  GROUP BY c.rid, c.feature_id, c.zipcode, e.pi),
contained AS (
  SELECT rid, feature_id, zipcode FROM tested GROUP BY rid, feature_id, zipcode
  HAVING bool_or(crossings % 2 = 1) AND NOT bool_or(on_edge))"""



# The cleaned table: typed fields, raw copies, flag, parsed coordinates and assigned ZIP.
CLEANED_ROWS_SQL = f"""{POINT_MATCHES_SQL},
polygon AS (SELECT rid, min(zipcode) AS polygon_zipcode FROM contained GROUP BY rid),
cleaned AS (
  SELECT p.rid, p.source_page, p.source_line, p.landed_at, p.camis, p.dba,
         CAST({PARSED_DATE_SQL.format(c='p.inspection_date')} AS TIMESTAMP) AS inspection_date,
         p.inspection_date AS RAW_inspection_date,
         {PARSED_NUMBER_SQL.format(c='p.score')} AS score, p.score AS RAW_score,
         CASE WHEN regexp_replace(upper(p.grade), '^\\s+|\\s+$', '', 'g') = 'N/A' THEN 'NOT APPLICABLE'
              ELSE regexp_replace(upper(p.grade), '^\\s+|\\s+$', '', 'g') END AS grade,
         p.grade AS RAW_grade, p.violation_code, p.violation_description,
         p.violation_description AS RAW_violation_description,
         {CRITICAL_FLAG_SQL.format(c='p.violation_description')} AS is_critical_description,
         p.critical_flag, p.action, p.record_date, p.cuisine, p.boro, p.nta, p.inspection_type,
         p.px AS longitude, p.py AS latitude,
         lpad(substring(p.zipcode, 1, 5), 5, '0') AS stated_zipcode, g.polygon_zipcode,
         coalesce(g.polygon_zipcode, lpad(substring(p.zipcode, 1, 5), 5, '0')) AS zipcode
  FROM pts p LEFT JOIN polygon g ON g.rid = p.rid)"""


def history_sql(area: str = "zipcode", count_col: str = "violation_code") -> str:
    """Visit history over ``cleaned``, carrying ``area`` like the ZIP."""
    first = "arg_min({c}, source_page * 1000000000 + source_line) FILTER (WHERE {c} IS NOT NULL) AS {c}"
    return f"""{CLEANED_ROWS_SQL},
visits AS (
  SELECT camis, inspection_date, count({count_col}) AS violation_count,
         count(*) FILTER (WHERE is_critical_description) AS critical_violations,
         {first.format(c='score')}, {first.format(c='grade')}, {first.format(c='action')}, {first.format(c=area)}
  FROM cleaned WHERE camis IS NOT NULL AND inspection_date IS NOT NULL GROUP BY camis, inspection_date),
history AS (
  SELECT camis, inspection_date, {area}, violation_count, critical_violations, score, grade, action,
         row_number() OVER w AS inspection_number, lag(inspection_date) OVER w AS prev_inspection_date,
         CAST(floor((epoch_us(inspection_date) - epoch_us(lag(inspection_date) OVER w)) / 86400000000.0) AS BIGINT)
           AS days_since_prev
  FROM visits WINDOW w AS (PARTITION BY camis ORDER BY inspection_date))"""


def scored_sql(area: str = "zipcode") -> str:
    """History with the hygiene index, as ``scored``."""
    return f"""{history_sql(area)},
stats AS (SELECT median(score) AS med, min(score) AS slo, max(score) AS shi,
                 min(coalesce(critical_violations, 0)) AS clo, max(coalesce(critical_violations, 0)) AS chi,
                 min(coalesce(violation_count, 0)) AS vlo, max(coalesce(violation_count, 0)) AS vhi FROM history),
raw AS (
  SELECT h.*, coalesce(h.score, (SELECT med FROM stats)) AS score_filled,
         4e-1 * (coalesce(h.score, (SELECT med FROM stats)) - (SELECT slo FROM stats))
              / ((SELECT shi FROM stats) - (SELECT slo FROM stats) + 1e-9)
         + 5e-1 * (coalesce(h.critical_violations, 0) - (SELECT clo FROM stats))
              / ((SELECT chi FROM stats) - (SELECT clo FROM stats) + 1e-9)
         + 1e-1 * (coalesce(h.violation_count, 0) - (SELECT vlo FROM stats))
              / ((SELECT vhi FROM stats) - (SELECT vlo FROM stats) + 1e-9) AS hygiene_index_raw
  FROM history h),
raw_bounds AS (SELECT min(hygiene_index_raw) AS lo, max(hygiene_index_raw) AS hi FROM raw),
scored AS (
  SELECT r.*, 100 * (r.hygiene_index_raw - (SELECT lo FROM raw_bounds))
                  / ((SELECT hi FROM raw_bounds) - (SELECT lo FROM raw_bounds) + 1e-9) AS hygiene_index
  FROM raw r)"""


def summary_sql(area: str = "zipcode", unit: str = "month") -> str:
    """Summary of ``scored`` by ``area`` and ``date_trunc(unit)``."""
    return f"""WITH {scored_sql(area)}
SELECT {area}, date_trunc('{unit}', inspection_date) AS period,
       avg(hygiene_index) AS mean_hygiene_index, median(hygiene_index) AS median_hygiene_index,
       count(inspection_number) AS inspections, count(DISTINCT camis) AS unique_establishments,
       avg(score) AS mean_score, avg(critical_violations) AS mean_critical_violations,
       avg(CASE WHEN lower(action) LIKE '%closed%' THEN 1.0 ELSE 0.0 END) AS closure_share
FROM scored WHERE {area} IS NOT NULL AND inspection_date IS NOT NULL
GROUP BY ALL"""
