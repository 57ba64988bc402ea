"""What follows from visits: closures, the risk at the next visit, neighbours, and restated results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.functions import closure_flag, days_between, epoch_days
from revisit.operators.cleaning import standardize
from revisit.operators.event_study import event_study
from revisit.operators.history import visit_partials
from revisit.operators.nearby import neighbour_means
from revisit.operators.risk import fit_logistic, forecast_quality
from revisit.operators.survival import survival_curves
from revisit.operators.upsert import latest_versions
from revisit.plans import common
from revisit.plans.jobs import clean_job, history_index_job, history_job
from revisit.plans.quality import NEWEST_VERSIONS_SQL
from revisit.plans.records import PARSED_DATE_SQL
from revisit.sources import inspection_rows, publication, zip_boundaries
from revisit.sources.sinks import write_parquet
from revisit.sources.storage import RunFolder

# Establishments this close are neighbours.
NEARBY_METRES = 500.0
# Visits before and after the first closure that have an effect of their own; the outer ones include all beyond.
EVENT_TIMES = range(-4, 5)
# Earlier dates are placeholders.
FIRST_REAL_DAY = "TIMESTAMP_NTZ'2000-01-01 00:00:00'"
RISK_FEATURES = ("score_filled", "critical_violations", "violation_count", "inspection_number", "closed")
# Share of the examples, by date of the foretold visit, that the tested model learns from.
EARLIER_SHARE = 0.8


def nearby_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hygiene index of every establishment's latest visit, and the mean of those within 500 metres.

    Establishments without usable coordinates or index are left out.
    """
    visits = common.scored(spark, data_dir, ("latitude", "longitude"))
    latest = visits.groupBy("camis").agg(F.max_by(F.struct("hygiene_index", "latitude", "longitude"), "inspection_number").alias("v"))
    placed = latest.select("camis", "v.*").where(
        "hygiene_index IS NOT NULL AND latitude != 0 AND longitude != 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    placed = RunFolder(spark, "nearby").keep(placed, "latest-visits")
    return neighbour_means(placed, "hygiene_index", NEARBY_METRES).select(
        "camis", "hygiene_index", "neighbours", F.col("neighbour_mean").alias("neighbour_mean_index")
    )


def closure_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the hygiene index moves around an establishment's first closure, as a written table of estimates."""
    visits = history_index_job(spark, data_dir).where("hygiene_index IS NOT NULL")
    closures = visits.where(closure_flag("action")).groupBy("camis").agg(F.min("inspection_number").alias("closure"))
    since = (F.col("inspection_number") - F.col("closure")).cast("int")
    rows = visits.join(closures, "camis", "left").select(
        F.col("camis").alias("unit"),
        (F.year("inspection_date") * 12 + F.month("inspection_date")).alias("month"),
        # least() and greatest() skip nulls, so establishments without a closure are set apart.
        F.when(since.isNotNull(), F.greatest(F.least(since, F.lit(EVENT_TIMES[-1])), F.lit(EVENT_TIMES[0]))).alias("event_time"),
        F.col("hygiene_index").alias("y"),
    )
    with publication(spark, data_dir, "closure-effect").replace() as run:
        return write_parquet(event_study(rows, RunFolder(spark, "closure-effect"), EVENT_TIMES), f"{run}/estimates")


def inspection_priority_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each establishment's next visit is to find a critical violation.

    Publishes the scored establishments, the model's weights, and how well a model
    fitted on earlier visits predicts later ones.
    """
    visits = history_index_job(spark, data_dir).withColumn("closed", closure_flag("action").cast("int"))
    # Each visit is known by its number, so the next one is an equi-join on a unique key.
    following = visits.select(
        "camis",
        (F.col("inspection_number") - 1).alias("inspection_number"),
        (F.col("critical_violations") >= 1).cast("int").alias("label"),
        epoch_days("inspection_date").alias("next_day"),
    )
    run = RunFolder(spark, "inspection-priority")
    examples = run.keep(visits.join(following, ["camis", "inspection_number"]).select("label", "next_day", *RISK_FEATURES), "examples")
    fit = fit_logistic(examples, RISK_FEATURES, run, "all")

    split = examples.agg(F.percentile_approx("next_day", EARLIER_SHARE)).first()[0]
    earlier, later = examples.where(F.col("next_day") <= split), examples.where(F.col("next_day") > split)
    try:
        quality = forecast_quality(fit_logistic(earlier, RISK_FEATURES, run, "earlier"), later)
    except ValueError:  # one label only among the earlier visits
        quality = {"examples": later.count(), "log_loss": None, "share_log_loss": None, "rank_quality": None}

    fields = ["inspection_date", "zipcode", *RISK_FEATURES]
    latest = visits.groupBy("camis").agg(F.max_by(F.struct(*fields), "inspection_number").alias("v")).select("camis", "v.*")
    scored = latest.select("camis", F.col("inspection_date").alias("latest_visit"), "zipcode", fit.probability().alias("risk"))
    terms = [("intercept", fit.intercept, None, None)]
    terms += [(name, float(w), mean, deviation) for name, w, (mean, deviation) in zip(fit.features, fit.weights, fit.scales)]
    with publication(spark, data_dir, "inspection-priority").replace() as folder:
        write_parquet(spark.createDataFrame(terms, "term string, weight double, mean double, deviation double"), f"{folder}/weights")
        schema = "examples long, log_loss double, share_log_loss double, rank_quality double"
        write_parquet(spark.createDataFrame([tuple(quality.values())], schema), f"{folder}/forecast_quality")
        return write_parquet(scored, f"{folder}/establishments")


def closure_survival_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district, the share of establishments not yet closed so many days after their first visit."""
    rows = standardize(inspection_rows(spark, data_dir)).where(f"inspection_date >= {FIRST_REAL_DAY}")
    visits = visit_partials(rows, ("boro",)).select("camis", "inspection_date", F.col("action.value").alias("action"), F.col("boro.value").alias("boro"))
    date = F.col("inspection_date")
    units = visits.groupBy("camis").agg(
        F.min("inspection_date").alias("first"),
        F.max("inspection_date").alias("last"),
        F.min(F.when(closure_flag("action"), date)).alias("closure"),
        F.min_by("boro", F.when(F.col("boro").isNotNull(), date)).alias("boro"),
    )
    observed = units.where("boro IS NOT NULL").select(
        "boro", days_between("first", F.coalesce("closure", "last")).alias("days"), F.col("closure").isNotNull().alias("closed")
    )
    return survival_curves(observed, "boro")


def restated_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit, its measures over all landed rows and over only the newest version of each violation.

    Publishes the restated scored history.
    """
    landed = history_index_job(spark, data_dir)
    newest = latest_versions(inspection_rows(spark, data_dir))
    with publication(spark, data_dir, "restated-history").replace() as run:
        cleaned = clean_job(spark, newest, zip_boundaries(spark, data_dir), f"{run}/cleaned")
        restated = history_job(cleaned, f"{run}/history")
    compared = ("violation_count", "critical_violations", "score", "hygiene_index")
    old = landed.select("camis", "inspection_date", "zipcode", *[F.col(c).alias(f"landed_{c}") for c in compared])
    new = restated.select("camis", "inspection_date", *[F.col(c).alias(f"restated_{c}") for c in compared])
    same = [F.col(f"landed_{c}").eqNullSafe(F.col(f"restated_{c}")) for c in compared[:3]]
    return old.join(new, ["camis", "inspection_date"]).select(
        "camis",
        "inspection_date",
        "zipcode",
        *[f"{side}_{c}" for c in compared for side in ("landed", "restated")],
        (~(same[0] & same[1] & same[2])).alias("changed"),
    )


# DuckDB SQL stating the same results, used as test oracles (see ``common``).
_FIRST_POINT = "arg_min({c}, source_page * 1000000000 + source_line) FILTER (WHERE {c} IS NOT NULL) AS {c}"

NEARBY_HYGIENE_SQL = f"""WITH {common.scored_sql()},
points AS (SELECT camis, inspection_date, {_FIRST_POINT.format(c='latitude')}, {_FIRST_POINT.format(c='longitude')}
           FROM cleaned GROUP BY camis, inspection_date),
latest AS (SELECT camis, hygiene_index, radians(latitude) AS lat, radians(longitude) AS lon
           FROM (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY camis ORDER BY inspection_number DESC) = 1)
           JOIN points USING (camis, inspection_date)
           WHERE hygiene_index IS NOT NULL AND latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180)
SELECT a.camis, any_value(a.hygiene_index) AS hygiene_index, count(b.camis) AS neighbours, avg(b.hygiene_index) AS neighbour_mean_index
FROM latest a LEFT JOIN latest b ON a.camis <> b.camis AND 2 * 6371008.8 * asin(sqrt(
  pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) <= 500
GROUP BY a.camis"""

CLOSURE_SURVIVAL_BY_DISTRICT_SQL = f"""WITH parsed AS (
  SELECT *, CAST({PARSED_DATE_SQL.format(c='inspection_date')} AS TIMESTAMP) AS d FROM inspection_rows),
visits AS (SELECT camis, d, arg_min(action, source_page * 1000000000 + source_line) FILTER (WHERE action IS NOT NULL) AS action
           FROM parsed WHERE d >= TIMESTAMP '2000-01-01' GROUP BY camis, d),
named AS (SELECT camis, boro FROM parsed WHERE d >= TIMESTAMP '2000-01-01' AND boro IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY camis ORDER BY d, source_page, source_line) = 1),
spans AS (SELECT camis, min(d) AS first, max(d) AS last, min(d) FILTER (WHERE action ILIKE '%closed%') AS closure FROM visits GROUP BY camis),
units AS (SELECT boro, closure IS NOT NULL AS closed,
                 CAST(floor((epoch_us(coalesce(closure, last)) - epoch_us(first)) / 86400000000.0) AS BIGINT) AS days
          FROM spans JOIN named USING (camis)),
risks AS (SELECT e.boro, e.days, e.closures, (SELECT count(*) FROM units u WHERE u.boro = e.boro AND u.days >= e.days) AS at_risk
          FROM (SELECT boro, days, count(*) AS closures FROM units WHERE closed GROUP BY boro, days) e)
SELECT r.boro, r.days, r.at_risk, r.closures,
       (SELECT product(1 - s.closures / s.at_risk) FROM risks s WHERE s.boro = r.boro AND s.days <= r.days) AS survival
FROM risks r"""

RESTATED_HISTORY_JOB_SQL = f"""WITH newest AS ({NEWEST_VERSIONS_SQL}),
landed AS (WITH {common.scored_sql()} SELECT * FROM scored),
restated AS (WITH inspection_rows AS (SELECT * FROM newest), {common.scored_sql()} SELECT * FROM scored)
SELECT camis, inspection_date, l.zipcode,
       l.violation_count AS landed_violation_count, r.violation_count AS restated_violation_count,
       l.critical_violations AS landed_critical_violations, r.critical_violations AS restated_critical_violations,
       l.score AS landed_score, r.score AS restated_score,
       l.hygiene_index AS landed_hygiene_index, r.hygiene_index AS restated_hygiene_index,
       (l.violation_count, l.critical_violations, l.score) IS DISTINCT FROM (r.violation_count, r.critical_violations, r.score) AS changed
FROM landed l JOIN restated r USING (camis, inspection_date)"""
