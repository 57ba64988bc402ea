"""Queries on the visit history, the hygiene index and the area summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revisit.operators import summary as summ
from revisit.plans import common

SUMMARY_COLUMNS = ("period", *summ.SUMMARY_MEASURES)


def establishment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per establishment visit, numbered, with the gap to the previous visit."""
    return common.history(spark, data_dir)


def history_without_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history for exports without a code column: descriptions are counted instead."""
    return common.history(spark, data_dir, drop=("violation_code",))


def hygiene_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit scored with the weighted hygiene index (0 to 100, higher is worse)."""
    return common.scored(spark, data_dir).select(
        "camis",
        "inspection_date",
        "zipcode",
        "violation_count",
        "critical_violations",
        "score",
        "inspection_number",
        "score_filled",
        "hygiene_index_raw",
        "hygiene_index",
    )


def area_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hygiene summary by ZIP and calendar month."""
    return common.summary(spark, data_dir, "zipcode", "M")


def area_week_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hygiene summary by ZIP and ISO week starting Monday."""
    return common.summary(spark, data_dir, "zipcode", "W")


def area_quarter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hygiene summary by ZIP and calendar quarter."""
    return common.summary(spark, data_dir, "zipcode", "Q")


def neighborhood_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hygiene summary by neighbourhood code and calendar month."""
    return common.summary(spark, data_dir, "nta", "M")


def cuisine_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hygiene summary by cuisine label and calendar month."""
    return common.summary(spark, data_dir, "cuisine", "M")


def district_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hygiene summary by district and calendar year."""
    return common.summary(spark, data_dir, "boro", "Y")


def inspection_type_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hygiene summary by inspection type (the visit's programme and kind) and month.

    Initial inspections, re-inspections and complaint visits score differently;
    this separates them.  The type of a visit is its first non-null value in
    landing order, like the ZIP.
    """
    return common.summary(spark, data_dir, "inspection_type", "M")


def area_month_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP by month summary with a sketched median and distinct count, for very large inputs."""
    return common.summary(spark, data_dir, "zipcode", "M", approx=True)


def distinct_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIPs with at least one monthly summary row."""
    return summ.distinct_areas(area_month_summary(spark, data_dir))


def latest_period_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ZIP's own newest monthly summary row."""
    return summ.latest_per_area(area_month_summary(spark, data_dir))


def area_time_series(spark: SparkSession, data_dir: str, zipcode: str | None = None, value_col: str = "mean_hygiene_index") -> DataFrame:
    """Ordered monthly points of one ZIP's summary value.

    Without a ZIP the sample area (the smallest ZIP) is used.
    """
    monthly = area_month_summary(spark, data_dir)
    if zipcode is None:
        return summ.sample_area_series(monthly, value_col).select("period", "value")
    return summ.area_time_series(monthly, zipcode, value_col)


def sample_area_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly series of the smallest ZIP, with the ZIP on every row."""
    return summ.sample_area_series(area_month_summary(spark, data_dir))


# DuckDB SQL stating the same results, used as test oracles (see ``common``).
ESTABLISHMENT_HISTORY_SQL = f"WITH {common.history_sql()} SELECT * FROM history"

HISTORY_WITHOUT_CODES_SQL = f"WITH {common.history_sql(count_col='violation_description')} SELECT * FROM history"

HYGIENE_INDEX_SQL = f"""WITH {common.scored_sql()}
SELECT camis, inspection_date, zipcode, violation_count, critical_violations, score, inspection_number,
       score_filled, hygiene_index_raw, hygiene_index FROM scored"""

AREA_MONTH_SUMMARY_SQL = common.summary_sql("zipcode", "month")
AREA_WEEK_SUMMARY_SQL = common.summary_sql("zipcode", "week")
AREA_QUARTER_SUMMARY_SQL = common.summary_sql("zipcode", "quarter")
NEIGHBORHOOD_MONTH_SUMMARY_SQL = common.summary_sql("nta", "month")
CUISINE_MONTH_SUMMARY_SQL = common.summary_sql("cuisine", "month")
DISTRICT_YEAR_SUMMARY_SQL = common.summary_sql("boro", "year")

DISTINCT_AREAS_SQL = f"SELECT DISTINCT zipcode FROM ({AREA_MONTH_SUMMARY_SQL})"

LATEST_PERIOD_PER_AREA_SQL = f"""SELECT * FROM ({AREA_MONTH_SUMMARY_SQL}) s
QUALIFY row_number() OVER (PARTITION BY zipcode ORDER BY period DESC) = 1"""

SAMPLE_AREA_SERIES_SQL = f"""SELECT zipcode, period, mean_hygiene_index AS value FROM ({AREA_MONTH_SUMMARY_SQL}) s
WHERE zipcode = (SELECT min(zipcode) FROM ({AREA_MONTH_SUMMARY_SQL}))"""

AREA_TIME_SERIES_SQL = f"SELECT period, value FROM ({SAMPLE_AREA_SERIES_SQL})"

INSPECTION_TYPE_MONTH_SUMMARY_SQL = common.summary_sql("inspection_type", "month")
