"""Checks of paged downloads: missing offsets, rows that unsorted paging repeats, and changes from one to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revisit.sources.pages import EXPORT_FIELDS

# Offsets are counted in blocks of this size, so that no download has to be sorted in one task.
OFFSET_BLOCK = 1 << 20


def missing_offsets(ranges: DataFrame) -> DataFrame:
    """``download_id, missing``: whole numbers from 0 to below the download's greatest start that no range covers.

    ``ranges`` has ``download_id, start, end`` (long, end exclusive); ranges may
    overlap, repeat or be empty.  Each is cut at the borders of offset blocks, and
    within a block only what reaches past all earlier ranges counts as covered.
    """
    last = ranges.groupBy("download_id").agg(F.max("start").alias("last"))
    cut = ranges.join(last, "download_id").select("download_id", "start", F.least("end", "last").alias("end")).where("start < end")
    block = F.explode(F.sequence(F.expr(f"start div {OFFSET_BLOCK}"), F.expr(f"(end - 1) div {OFFSET_BLOCK}")))
    parts = cut.withColumn("block", block).select(
        "download_id",
        "block",
        F.greatest("start", F.col("block") * OFFSET_BLOCK).alias("start"),
        F.least("end", (F.col("block") + 1) * OFFSET_BLOCK).alias("end"),
    )
    earlier = Window.partitionBy("download_id", "block").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.col("start")))
    fresh = parts.select("download_id", F.greatest(F.col("end") - reached, F.lit(0)).alias("fresh"))
    covered = fresh.groupBy("download_id").agg(F.sum("fresh").alias("covered"))
    return last.join(covered, "download_id", "left").select(
        "download_id", (F.col("last") - F.coalesce("covered", F.lit(0))).alias("missing")
    )


def repeated_first_rows(landed: DataFrame, fields=EXPORT_FIELDS) -> DataFrame:
    """``download_id, repeated``: rows that start a page and equal the row before them in every field.

    Only the first and last rows of pages meet, by their place in the download.
    """
    ends = landed.groupBy("page_id").agg(F.max("line_in_page").alias("line_in_page"))
    row = F.struct(*fields)
    last = landed.join(ends, ["page_id", "line_in_page"]).select("download_id", (F.col("row_order") + 1).alias("row_order"), row.alias("before"))
    first = landed.where("line_in_page = 1").select("download_id", "row_order", row.alias("row"))
    same = first.join(last, ["download_id", "row_order"]).where(F.col("row").eqNullSafe(F.col("before")))
    return same.groupBy("download_id").agg(F.count("row_order").alias("repeated"))


def completeness(pages: DataFrame, roots: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per download: its responses and rows, and whether anything is missing.

    ``pages`` are export responses, ``roots`` names the download of each run and
    ``landed`` holds the downloads' rows.  A download is ``complete`` when its pages
    leave no gap and its last page was not full.
    """
    rows = landed.groupBy("page_id").agg(F.count("page_id").alias("rows"))
    ok = F.col("http_status") == 200
    responses = (
        pages.join(roots.select("run_id", F.col("root").alias("download_id")), "run_id")
        .join(rows, "page_id", "left")
        .select("download_id", ok.alias("ok"), F.coalesce("rows", F.lit(0)).alias("rows"), "request_offset", "request_limit")
    )
    good = responses.where("ok")
    start = F.col("request_offset").cast("long")
    gaps = missing_offsets(good.select("download_id", start.alias("start"), (start + F.col("request_limit")).alias("end")))
    short = F.bool_or(F.when(F.col("ok"), F.col("rows") < F.col("request_limit")))
    ends = good.groupBy("download_id", "request_offset").agg(short.alias("short")).groupBy("download_id").agg(
        F.max_by("short", "request_offset").alias("ended")
    )
    counts = responses.groupBy("download_id").agg(
        F.count_if("ok").alias("pages"), F.count_if(~F.col("ok")).alias("failed_responses"), F.sum("rows").cast("long").alias("rows")
    )
    joined = counts.join(gaps, "download_id", "left").join(ends, "download_id", "left").join(repeated_first_rows(landed), "download_id", "left")
    missing = F.coalesce("missing", F.lit(0)).cast("long")
    return joined.select(
        "download_id",
        "pages",
        "failed_responses",
        "rows",
        missing.alias("missing_offsets"),
        F.coalesce("repeated", F.lit(0)).alias("repeated_rows"),
        ((missing == 0) & F.coalesce("ended", F.lit(False))).alias("complete"),
    )


VIOLATION = ("camis", "inspection_date", "violation_code")


def download_changes(landed: DataFrame, order: DataFrame, fields=EXPORT_FIELDS) -> DataFrame:
    """Violations whose rows differ between a download and the one before it.

    ``order`` has ``download_id, previous_download_id``; downloads without a previous
    one are compared with nothing.  Rows are compared as sets over ``fields``, null
    being a value.  Returns these two ids, the violation's key, ``change`` (added,
    removed or revised) and, if revised, the sorted names of the fields whose sets of
    values differ.
    """
    pairs = order.where("previous_download_id IS NOT NULL")
    late = landed.join(pairs, "download_id").select("download_id", "previous_download_id", F.lit(2).alias("side"), *fields)
    early = landed.withColumnRenamed("download_id", "previous_download_id").join(pairs, "previous_download_id")
    both = late.unionByName(early.select("download_id", "previous_download_id", F.lit(1).alias("side"), *fields))
    # Sides add up as bits: 1 only before, 2 only after, 3 both.
    pair, sides = ["download_id", "previous_download_id"], lambda c: F.bit_or(c).alias("side")
    rows = both.groupBy(*pair, *fields).agg(sides("side"))
    found = rows.groupBy(*pair, *VIOLATION).agg(sides("side"), F.bool_or(F.col("side") != 3).alias("differs")).where("differs")

    revised = found.where("side = 3").select(*[F.col(c).alias(f"_{c}") for c in (*pair, *VIOLATION)])
    touched = rows.join(revised, _all(F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*pair, *VIOLATION)), "left_semi")
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in sorted(fields)]))
    each = touched.select(*pair, *VIOLATION, "side", values.alias("v")).groupBy(*pair, *VIOLATION, "v.field", "v.value").agg(sides("side"))
    names = each.groupBy(*pair, *VIOLATION).agg(F.sort_array(F.collect_set(F.when(F.col("side") != 3, F.col("field")))).alias("changed_fields"))
    change = F.element_at(F.array(F.lit("removed"), F.lit("added"), F.lit("revised")), F.col("side"))
    plain = found.where("side != 3").select(*pair, *VIOLATION, change.alias("change"), F.lit(None).cast("array<string>").alias("changed_fields"))
    return plain.unionByName(names.select(*pair, *VIOLATION, F.lit("revised").alias("change"), "changed_fields"))


def _all(conditions) -> Column:
    result = F.lit(True)
    for condition in conditions:
        result = result & condition
    return result
