"""Landing of paged CSV export responses.

Each response row holds one page of an export download as CSV text.  Landing:

1. keeps successful responses (HTTP 200);
2. resolves each run to its logical download: a run that resumes an
   interrupted run belongs to the download of that run, transitively;
3. splits every page body into records (one small Python helper that holds one
   page and a few records at a time: CSV quoting lets records span lines, which
   Spark's line-based ``from_csv`` cannot follow);
4. maps fields to columns by their trimmed header name, so reordered or padded
   headers land in the right columns, and turns missing-value tokens into null;
5. numbers the rows of each download by (request offset, line in page) with a
   running sum of per-page counts, so only one row per page is ever ordered.

A page whose header names a column that the first page of its download lacks
fails the landing with the page named.
"""

from __future__ import annotations

import csv
import io

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revisit.functions import NULL_TOKENS, null_if_token
from revisit.sources.storage import RunFolder

# Fields of an export record, in landed column order.
EXPORT_FIELDS = (
    "camis",
    "dba",
    "boro",
    "building",
    "street",
    "zipcode",
    "phone",
    "cuisine_description",
    "inspection_date",
    "action",
    "violation_code",
    "violation_description",
    "critical_flag",
    "score",
    "grade",
    "record_date",
    "inspection_type",
    "latitude",
    "longitude",
)

_PARSED_SCHEMA = (
    "page_id bigint, download_id bigint, request_offset bigint, "
    "line_in_page int, header array<string>, fields array<string>"
)

# Characters of page text whose records are handed back to Spark together, at least.
HANDED_CHARS = 1 << 20

# Pointer-jumping rounds allowed when resolving resumed runs to their download.
MAX_CHAIN_ROUNDS = 64


def page_splitter():
    """Build the function that splits page bodies into records.

    For every page it emits one row with ``line_in_page`` 0 carrying the trimmed
    header names, then each data record with its 1-based position and raw
    fields.  Empty bodies yield nothing.  Records are handed back once they hold
    ``HANDED_CHARS`` characters, so memory depends neither on the number of pages
    nor on the records of one page.
    """
    texts = pa.list_(pa.string())
    schema = pa.schema(
        [("page_id", pa.int64()), ("download_id", pa.int64()), ("request_offset", pa.int64())]
        + [("line_in_page", pa.int32()), ("header", texts), ("fields", texts)]
    )

    def handed(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def records(page_id, download_id, offset, body):
        header, line = None, 0
        # Decoded piece by piece where Arrow holds it, so a long page takes no memory for copies of its text.
        for rec in csv.reader(io.TextIOWrapper(pa.BufferReader(body), "utf-8", newline="")):
            if header is None:
                header = [name.strip() for name in rec]
                yield page_id, download_id, offset, 0, header, None
            elif rec:
                line += 1
                yield page_id, download_id, offset, line, None, rec

    def split(batches):
        # A quoted note may be longer than the csv module's default limit.
        csv.field_size_limit(2**31 - 1)
        out, held = [], 0
        for batch in batches:
            places = zip(*[batch.column(name).to_pylist() for name in ("page_id", "download_id", "request_offset")])
            for place, text in zip(places, batch.column("body")):
                body = text.as_buffer()
                for row in records(*place, body) if body else ():
                    out.append(row)
                    # Each value also takes memory of its own.
                    held += sum(len(value) + 50 for value in row[4] or row[5] or ())
                    if held >= HANDED_CHARS:
                        yield handed(out)
                        out, held = [], 0
        if out:
            yield handed(out)

    return split


def download_roots(pages: DataFrame) -> DataFrame:
    """``run_id -> download_id``: the first run of the chain of resumed runs.

    The run table has one row per run, so the pointer-jumping rounds run on a
    tiny table; each round halves the remaining chain length.
    """
    run = RunFolder(pages.sparkSession, "export-runs")
    links = run.keep(pages.select("run_id", "resumes_run_id").distinct(), "links")
    state = links.select("run_id", F.coalesce("resumes_run_id", "run_id").alias("root"))
    for turn in range(MAX_CHAIN_ROUNDS):
        step = state.alias("s").join(state.alias("p"), F.col("s.root") == F.col("p.run_id"), "left")
        nxt = step.select(F.col("s.run_id").alias("run_id"), F.coalesce(F.col("p.root"), F.col("s.root")).alias("root"))
        # Stored, so that each round starts from the previous round's rows.
        nxt = run.keep(nxt, f"roots-{turn}")
        if nxt.join(state, ["run_id", "root"], "left_anti").isEmpty():
            break
        state = nxt
    # A root resumes no known run; otherwise the chain leads round in a circle.
    known = links.select(F.col("run_id").alias("resumes_run_id"))
    resumed = links.join(known, "resumes_run_id").select(F.col("run_id").alias("root"))
    if not nxt.join(resumed, "root", "left_semi").isEmpty():
        raise ValueError("export runs resume each other in a cycle")
    return nxt


def parse_pages(pages: DataFrame, resolve_downloads: bool = True) -> DataFrame:
    """Successful pages split into header and record rows (see ``page_splitter``).

    With ``resolve_downloads`` off, ``download_id`` holds the page's own run id,
    to be mapped to its download once all runs are known.
    """
    ok = pages.where(F.col("http_status") == 200)
    if resolve_downloads:
        ok = ok.join(download_roots(pages), "run_id").withColumn("download_id", F.col("root"))
    else:
        ok = ok.withColumn("download_id", F.col("run_id"))
    ok = ok.select("page_id", "download_id", "request_offset", "body")
    return ok.mapInArrow(page_splitter(), _PARSED_SCHEMA)


def check_headers(parsed: DataFrame) -> DataFrame:
    """Per page: its header, the first page's header and whether it adds a column."""
    headers = parsed.where(F.col("line_in_page") == 0).select("download_id", "page_id", "request_offset", "header")
    first = headers.groupBy("download_id").agg(
        F.min_by("header", F.struct("request_offset", "page_id")).alias("first_header")
    )
    return headers.join(first, "download_id").withColumn(
        "adds_column", F.size(F.array_except("header", "first_header")) > 0
    )


def require_fields(parsed: DataFrame, names) -> None:
    """Raise naming the columns that the first page of some download lacks."""
    wanted = F.array(*[F.lit(n) for n in names])
    lacking = check_headers(parsed).select("download_id", F.array_except(wanted, "first_header").alias("names"))
    bad = lacking.where(F.size("names") > 0).first()
    if bad is not None:
        raise ValueError(f"export download {bad['download_id']} lacks column(s): {', '.join(bad['names'])}")


def land_pages(parsed: DataFrame, fields=EXPORT_FIELDS, tokens=NULL_TOKENS) -> DataFrame:
    """Landed string rows with ``download_id, page_id, line_in_page, row_order`` first.

    ``parsed`` is the output of ``parse_pages``; read it from stored files or a
    checkpoint, since it is scanned twice (header rows and records).
    """
    bad = check_headers(parsed).where("adds_column").select("page_id", "header", "first_header").first()
    if bad is not None:
        extra = sorted(set(bad["header"]) - set(bad["first_header"]))
        raise ValueError(f"export page {bad['page_id']} has column(s) {extra} that the first page of its download lacks")
    # Where each field stands is the same for all records of a page; null means nowhere.
    places = F.array(*[F.nullif(F.array_position("header", F.lit(n)), F.lit(0)).cast("int") for n in fields])
    headers = parsed.where(F.col("line_in_page") == 0).select("page_id", places.alias("_places"))
    records = parsed.where(F.col("line_in_page") > 0).drop("header")
    counts = records.groupBy("download_id", "page_id", "request_offset").agg(F.max("line_in_page").alias("_lines"))
    before = Window.partitionBy("download_id").orderBy("request_offset", "page_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_start", F.coalesce(F.sum("_lines").over(before), F.lit(0))).select(
        "page_id", "_start"
    )
    # Records meet one small row per page: where its fields stand and where its rows start.
    numbered = records.join(headers.join(offsets, "page_id"), "page_id").withColumn(
        "row_order", (F.col("_start") + F.col("line_in_page")).cast("long")
    )

    # All values of a record are taken in one step: one expression per column would become
    # a generated method that is too long for the JVM to compile.
    values = F.transform(F.transform("_places", lambda p: F.try_element_at("fields", p)), lambda v: null_if_token(v, tokens))
    return numbered.withColumn("_values", values).select(
        "download_id",
        "page_id",
        F.col("line_in_page").cast("int"),
        "row_order",
        *[F.get("_values", F.lit(i)).alias(name) for i, name in enumerate(fields)],
    )


def page_headers(pages: DataFrame) -> DataFrame:
    """Distinct header lines of successful non-empty pages, with their pages and names.

    ``same_set`` is true when every page using the header has the same set of
    names as the first page of its download.  Only the first line of a page is parsed.
    """
    first_line = F.substring_index("body", "\n", 1)
    # The line end stays, so that a page starting with an empty line is not taken for an empty page.
    cut = pages.withColumn("body", F.when(F.col("body") != "", F.concat(first_line, F.lit("\n"))))
    checked = check_headers(parse_pages(cut)).withColumn(
        "_same", F.array_sort(F.array_distinct("header")) == F.array_sort(F.array_distinct("first_header"))
    )
    first_lines = pages.where((F.col("http_status") == 200) & (F.col("body") != "")).select(
        "page_id", first_line.alias("line")
    )
    joined = first_lines.join(checked.select("page_id", "header", "_same"), "page_id")
    return joined.groupBy(F.col("line").alias("header")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.first("header").alias("columns"),
        F.bool_and("_same").alias("same_set"),
    )
