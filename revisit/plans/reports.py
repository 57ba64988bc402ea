"""Report queries over the visit history, the index and the cleaned rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.functions import parse_timestamp
from revisit.operators import reports
from revisit.operators.history import establishment_history
from revisit.operators.summary import APPROX_ACCURACY, HLL_LG_K
from revisit.sources import inspection_rows
from revisit.streaming.jobs import late_rows
from revisit.plans import common


def critical_share_by_area_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP and month, the share of visits with at least one critical violation."""
    return reports.critical_share_by_area_month(common.history(spark, data_dir))


def critical_share_by_area_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP and calendar quarter, the share of visits with a critical violation.

    Quarters smooth the month-to-month noise of small areas and show seasonal
    patterns in critical findings.
    """
    return reports.critical_share_by_area_month(common.history(spark, data_dir), freq="Q")


def late_rows_by_page(spark: SparkSession, data_dir: str, slack_days: int = 30) -> DataFrame:
    """Per landed page: rows with a usable date, and those that arrived late.

    A row is late when its visit lies more than ``slack_days`` days before the
    newest visit already landed at an earlier instant (the rule of the
    streaming late-row router, applied to the whole table at once).  Pages with
    many late rows point at export runs that deliver old visits.
    """
    rows = inspection_rows(spark, data_dir)
    late, _ = late_rows(rows, None, slack_days)
    dated = rows.where(parse_timestamp("inspection_date").isNotNull()).groupBy("source_page").agg(
        F.count(F.lit(1)).alias("dated_rows")
    )
    counts = late.groupBy("source_page").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("lateness_days").alias("max_lateness_days")
    )
    return dated.join(counts, "source_page", "left").select(
        "source_page",
        "dated_rows",
        F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
        "max_lateness_days",
    )


def closure_reopen_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run of closure visits with the visit that ended it and the days closed."""
    return reports.closure_reopen_intervals(common.history(spark, data_dir))


def repeat_violation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code, how often it is cited again at the establishment's next visit."""
    needed = ("source_page", "source_line", "camis", "inspection_date", "violation_code", "score", "grade", "action", "is_critical_description", "zipcode")
    rows = common.materialize(common.cleaned(spark, data_dir).select(*needed))
    return reports.repeat_violation_codes(rows, establishment_history(rows))


def top_violation_codes_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most cited codes in each ZIP."""
    return reports.top_codes_by_area(common.cleaned(spark, data_dir))


def worst_establishments_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten establishments per ZIP with the highest index at their latest visit."""
    return reports.worst_establishments_by_area(common.scored(spark, data_dir))


def inspection_gap_stats_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP and year, count, mean, median and maximum days between visits."""
    return reports.inspection_gap_stats(common.history(spark, data_dir))


def rolling_area_index_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP and month, the visit-weighted mean index over three calendar months."""
    return reports.rolling_area_index(common.scored(spark, data_dir))


def grade_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How grades move from one graded visit to the next."""
    return reports.grade_transitions(common.history(spark, data_dir))


def grade_vs_index_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per official grade and hygiene index band."""
    return reports.grade_index_bands(common.scored(spark, data_dir))


def index_trend_per_establishment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per establishment, the least-squares trend of its index in points per year."""
    return reports.index_trend(common.scored(spark, data_dir))


def approx_distinct_establishments_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched counts of distinct establishments and visits ever recorded per assigned ZIP."""
    rows = common.cleaned(spark, data_dir).where(F.col("zipcode").isNotNull())
    visit = F.when(
        F.col("inspection_date").isNotNull(),
        F.concat_ws("\u0001", F.col("camis"), F.col("inspection_date").cast("string")),
    )
    return rows.groupBy("zipcode").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("camis", HLL_LG_K)).alias("establishments"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(visit, HLL_LG_K)), F.lit(0)).alias("visits"),
    )


def approx_score_quantiles_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched quartiles and 90th percentile of visit scores per district."""
    hist = common.history(spark, data_dir, carry=("boro",))
    rows = hist.where(F.col("score").isNotNull() & F.col("boro").isNotNull())
    q = F.percentile_approx("score", [0.25, 0.5, 0.75, 0.9], APPROX_ACCURACY)
    return rows.groupBy("boro").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "boro", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p90"))]
    )


def approx_top_violation_codes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most cited codes over all rows with their counts.

    Counts come from one aggregation with map-side combining, so they are
    exact, which meets any error bound a sketch would promise.
    """

    counts = (
        inspection_rows(spark, data_dir)
        .where(F.col("violation_code").isNotNull())
        .groupBy("violation_code")
        .agg(F.count(F.lit(1)).alias("citations"))
    )
    return counts.orderBy(F.desc("citations"), F.asc("violation_code")).limit(k)


# DuckDB SQL stating the same results, used as test oracles (see ``common``).
CRITICAL_SHARE_BY_AREA_MONTH_SQL = f"""WITH {common.history_sql()}
SELECT zipcode, date_trunc('month', inspection_date) AS period, count(*) AS visits,
       count(*) FILTER (WHERE critical_violations >= 1) AS critical_visits,
       count(*) FILTER (WHERE critical_violations >= 1) / count(*) AS critical_share
FROM history WHERE zipcode IS NOT NULL GROUP BY ALL"""

INSPECTION_GAP_STATS_BY_AREA_SQL = f"""WITH {common.history_sql()}
SELECT zipcode, CAST(year(inspection_date) AS INTEGER) AS year, count(*) AS gaps, avg(days_since_prev) AS mean_days,
       median(days_since_prev::DOUBLE) AS median_days, max(days_since_prev) AS max_days
FROM history WHERE zipcode IS NOT NULL AND days_since_prev IS NOT NULL GROUP BY ALL"""

TOP_VIOLATION_CODES_BY_AREA_SQL = f"""WITH {common.CLEANED_ROWS_SQL}
SELECT zipcode, CAST(rank AS INTEGER) AS rank, violation_code, citations FROM (
  SELECT zipcode, violation_code, count(*) AS citations,
         row_number() OVER (PARTITION BY zipcode ORDER BY count(*) DESC, violation_code) AS rank
  FROM cleaned WHERE zipcode IS NOT NULL AND violation_code IS NOT NULL GROUP BY zipcode, violation_code)
WHERE rank <= 5"""

WORST_ESTABLISHMENTS_BY_AREA_SQL = f"""WITH {common.scored_sql()},
latest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY camis ORDER BY inspection_number DESC) = 1)
SELECT zipcode, CAST(rank AS INTEGER) AS rank, camis, latest_visit, hygiene_index FROM (
  SELECT zipcode, camis, inspection_date AS latest_visit, hygiene_index,
         row_number() OVER (PARTITION BY zipcode ORDER BY hygiene_index DESC, camis) AS rank
  FROM latest WHERE zipcode IS NOT NULL AND hygiene_index IS NOT NULL)
WHERE rank <= 10"""

GRADE_VS_INDEX_BANDS_SQL = f"""WITH {common.scored_sql()},
bands AS (SELECT grade, CAST(least(floor(hygiene_index / 10), 9) AS INTEGER) AS band, count(*) AS visits
          FROM scored GROUP BY 1, 2)
SELECT grade, band, visits, visits / sum(visits) OVER (PARTITION BY grade) AS share_of_grade FROM bands"""

GRADE_TRANSITION_COUNTS_SQL = f"""WITH {common.history_sql()},
graded AS (SELECT camis, inspection_date, grade,
                  lead(grade) OVER w AS to_grade, lead(inspection_date) OVER w AS to_date
           FROM history WHERE grade IN ('A', 'B', 'C') WINDOW w AS (PARTITION BY camis ORDER BY inspection_date))
SELECT grade AS from_grade, to_grade, count(*) AS transitions,
       avg(floor((epoch_us(to_date) - epoch_us(inspection_date)) / 86400000000.0)) AS mean_days
FROM graded WHERE to_grade IS NOT NULL GROUP BY ALL"""

INDEX_TREND_PER_ESTABLISHMENT_SQL = f"""WITH {common.scored_sql()}
SELECT camis, count(*) AS visits, min(inspection_date) AS first_visit, max(inspection_date) AS last_visit,
       regr_slope(hygiene_index, epoch_us(inspection_date) / 86400000000.0 / 365.25) AS slope_per_year
FROM scored WHERE hygiene_index IS NOT NULL GROUP BY camis
HAVING min(inspection_date) < max(inspection_date)"""

ROLLING_AREA_INDEX_3M_SQL = f"""WITH {common.scored_sql()},
m AS (SELECT zipcode, date_trunc('month', inspection_date) AS period, count(*) AS n, sum(hygiene_index) AS s
      FROM scored WHERE zipcode IS NOT NULL AND hygiene_index IS NOT NULL GROUP BY ALL)
SELECT a.zipcode, a.period, sum(b.n) AS visits_3m, sum(b.s) / sum(b.n) AS mean_index_3m
FROM m a JOIN m b ON a.zipcode = b.zipcode AND b.period BETWEEN a.period - INTERVAL 2 MONTH AND a.period
GROUP BY a.zipcode, a.period"""

CLOSURE_REOPEN_INTERVALS_SQL = f"""WITH {common.history_sql()},
v AS (SELECT camis, inspection_date, coalesce(lower(action) LIKE '%closed%', false) AS closed,
             lag(coalesce(lower(action) LIKE '%closed%', false)) OVER (PARTITION BY camis ORDER BY inspection_date) AS prev_closed
      FROM history),
starts AS (SELECT camis, inspection_date AS closed_at FROM v WHERE closed AND coalesce(NOT prev_closed, true)),
reopen AS (SELECT s.camis, s.closed_at, min(v.inspection_date) AS reopened_at FROM starts s
           LEFT JOIN v ON v.camis = s.camis AND v.inspection_date > s.closed_at AND NOT v.closed GROUP BY ALL)
SELECT r.camis, r.closed_at,
       (SELECT count(*) FROM v WHERE v.camis = r.camis AND v.closed AND v.inspection_date >= r.closed_at
          AND (r.reopened_at IS NULL OR v.inspection_date < r.reopened_at)) AS closures_in_run,
       r.reopened_at,
       CAST(floor((epoch_us(r.reopened_at) - epoch_us(r.closed_at)) / 86400000000.0) AS BIGINT) AS days_closed
FROM reopen r"""

REPEAT_VIOLATION_CODES_SQL = f"""WITH {common.history_sql()},
cited AS (SELECT DISTINCT c.camis, h.inspection_number, c.violation_code FROM cleaned c
          JOIN history h ON h.camis = c.camis AND h.inspection_date = c.inspection_date
          WHERE c.violation_code IS NOT NULL)
SELECT a.violation_code, count(*) AS citations, count(b.camis) AS repeated, count(b.camis) / count(*) AS repeat_share
FROM cited a LEFT JOIN cited b ON b.camis = a.camis AND b.violation_code = a.violation_code
  AND b.inspection_number = a.inspection_number + 1
GROUP BY a.violation_code"""

CRITICAL_SHARE_BY_AREA_QUARTER_SQL = CRITICAL_SHARE_BY_AREA_MONTH_SQL.replace("'month'", "'quarter'")

LATE_ROWS_BY_PAGE_SQL = f"""WITH {common.CLEANED_ROWS_SQL},
dated AS (SELECT source_page, landed_at, inspection_date AS d FROM cleaned WHERE inspection_date IS NOT NULL),
inst AS (SELECT landed_at, max(d) AS m FROM dated GROUP BY landed_at),
hi AS (SELECT landed_at, max(m) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM inst),
late AS (SELECT source_page, CAST(floor((epoch_us(high) - epoch_us(d)) / 86400000000.0) AS BIGINT) AS days
         FROM dated JOIN hi USING (landed_at) WHERE epoch_us(high) - epoch_us(d) > 30 * 86400000000)
SELECT source_page, count(*) AS dated_rows,
       (SELECT count(*) FROM late l WHERE l.source_page = dated.source_page) AS late_rows,
       (SELECT max(days) FROM late l WHERE l.source_page = dated.source_page) AS max_lateness_days
FROM dated GROUP BY source_page"""

APPROX_TOP_VIOLATION_CODES_SQL = """
SELECT violation_code, count(*) AS citations FROM inspection_rows WHERE violation_code IS NOT NULL
GROUP BY violation_code ORDER BY citations DESC, violation_code LIMIT 20"""
