"""Landing of export pages and the CSV round trip, against plain-Python parsing."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import tracemalloc

import pyarrow as pa
import pytest

from revisit.functions import NULL_TOKENS
from revisit.sources.pages import EXPORT_FIELDS, land_pages, page_headers, page_splitter, parse_pages
from revisit.sources.sinks import read_csv, write_csv

PAGE_SCHEMA = (
    "page_id bigint, run_id bigint, resumes_run_id bigint, page_index int, request_offset bigint, "
    "request_limit int, fetched_at timestamp_ntz, http_status int, body string"
)
T = dt.datetime(2026, 1, 1)

# Made-up export responses: a run of three pages with one failed retry, reordered and padded
# headers, quoted newlines and commas, missing-value tokens, and a run that resumes it.
H1 = "camis,inspection_date,score,grade,violation_description"
H2 = "grade, score ,camis,violation_description,inspection_date"
PAGES = [
    (0, 10, None, 0, 0, 2, T, 200, H1 + '\n1,2024-01-01T00:00:00.000,12,A,"Line one\nline two"\n2,2024-01-02T00:00:00.000,N/A,B,"a, b"\n'),
    (1, 10, None, 1, 2, 2, T, 503, "upstream timeout"),
    (2, 10, None, 1, 2, 2, T, 200, H2 + '\nC,NaN,3,"quote ""x""",2024-01-03\n,7,4,plain,2024-01-04\n'),
    (3, 11, 10, 2, 4, 2, T, 200, H1 + "\n5,2024-01-05,1,A,\n"),
    (4, 12, 11, 3, 6, 2, T, 200, H1 + "\n"),
    (5, 12, 11, 4, 8, 2, T, 200, ""),
    (6, 20, None, 0, 0, 2, T, 200, H1),
]


def brute_force(pages):
    """Rows as (download, page, line, row order, field values) with plain csv parsing."""
    root = {}
    for _, run, resumes, *_ in pages:
        root[run] = resumes
    def top(run):
        while root.get(run) is not None:
            run = root[run]
        return run
    out = []
    by_download = {}
    for page_id, run, _, _, offset, _, _, status, body in sorted(pages, key=lambda p: (p[4], p[0])):
        if status != 200 or not body:
            continue
        recs = [r for r in csv.reader(io.StringIO(body, newline=""))]
        header = [h.strip() for h in recs[0]]
        for line, rec in enumerate([r for r in recs[1:] if r], start=1):
            d = top(run)
            by_download[d] = by_download.get(d, 0) + 1
            values = dict(zip(header, rec))
            vals = tuple(None if values.get(f) is None or values.get(f) in NULL_TOKENS else values.get(f) for f in EXPORT_FIELDS)
            out.append((d, page_id, line, by_download[d], vals))
    return out


def test_landing_matches_brute_force(spark):
    pages = spark.createDataFrame(PAGES, PAGE_SCHEMA)
    landed = land_pages(parse_pages(pages)).collect()
    got = sorted((r["download_id"], r["page_id"], r["line_in_page"], r["row_order"], tuple(r[f] for f in EXPORT_FIELDS)) for r in landed)
    assert got == sorted(brute_force(PAGES))
    by_page = {(r["page_id"], r["line_in_page"]): r for r in landed}
    assert by_page[(0, 1)]["violation_description"] == "Line one\nline two"
    assert by_page[(2, 1)]["score"] is None and by_page[(2, 1)]["grade"] == "C"
    assert by_page[(3, 1)]["row_order"] == 5 and by_page[(3, 1)]["download_id"] == 10


def test_new_column_in_later_page_fails(spark):
    extra = PAGES[:1] + [(9, 10, None, 1, 2, 2, T, 200, H1 + ",phone\n9,2024-01-09,1,A,x,555\n")]
    with pytest.raises(ValueError, match="page 9"):
        land_pages(parse_pages(spark.createDataFrame(extra, PAGE_SCHEMA)))


def test_page_headers(spark):
    pages = spark.createDataFrame(PAGES, PAGE_SCHEMA)
    got = {r["header"]: r for r in page_headers(pages).collect()}
    assert got[H1]["pages"] == 4 and got[H1]["same_set"] is True
    assert got[H2]["columns"] == ["grade", "score", "camis", "violation_description", "inspection_date"]
    assert got[H2]["same_set"] is True


def test_csv_round_trip(spark, tmp_path):
    # Made-up text with quotes, commas, tabs, blanks, newlines and non-ASCII letters.
    values = [
        ("1", 'He said "hi", then left', "  padded  ", dt.datetime(2024, 1, 5, 13, 4, 5)),
        ("2", "tab\there\nnext line", "", None),
        ("3", None, "Café Größe", dt.datetime(2024, 2, 1)),
    ]
    df = spark.createDataFrame(values, "id string, text string, other string, ts timestamp_ntz")
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = {r["id"]: r for r in read_csv(spark, path, ["id", "text", "other", "ts"]).collect()}
    assert back["1"]["text"] == 'He said "hi", then left' and back["1"]["other"] == "  padded  "
    assert back["2"]["text"] == "tab\there\nnext line" and back["2"]["other"] == ""
    assert back["3"]["text"] is None and back["3"]["other"] == "Café Größe"
    assert back["1"]["ts"] == "2024-01-05 13:04:05" and back["2"]["ts"] is None


def test_csv_page_files(spark, tmp_path):
    from revisit.sources.csv import load_csv_pages

    folder = tmp_path / "pages"
    folder.mkdir()
    bodies = [b for b in (PAGES[0][8], PAGES[2][8], PAGES[3][8]) if b]
    for i, body in enumerate(bodies):
        (folder / f"page-{i:05d}.csv").write_text(body, encoding="utf-8")
    rows = load_csv_pages(spark, str(folder)).orderBy("row_order").collect()
    assert [r["row_order"] for r in rows] == [1, 2, 3, 4, 5]
    assert rows[0]["violation_description"] == "Line one\nline two"
    assert rows[2]["grade"] == "C" and rows[2]["score"] is None and rows[2]["camis"] == "3"
    assert rows[4]["camis"] == "5"


def test_records_are_handed_back_in_small_parts():
    # Made-up pages, one of them much longer than the others.
    bodies = ["a,b\n" + "1,x\n" * n for n in (50_000, 3, 20_000)]
    pages = pa.RecordBatch.from_pydict({"page_id": [0, 1, 2], "download_id": [7] * 3, "request_offset": [0, 1, 2], "body": bodies})
    parts = list(page_splitter()(iter([pages])))
    assert max(part.num_rows for part in parts) < 15_000
    rows = pa.Table.from_batches(parts).to_pylist()
    assert [(r["page_id"], r["line_in_page"]) for r in rows] == [(p, i) for p, n in enumerate((50_000, 3, 20_000)) for i in range(n + 1)]


def test_long_page_is_read_without_copies_of_its_text():
    # A made-up page of 20 million characters.
    body = "a,b\n" + ("1," + "x" * 998 + "\n") * 20_000
    page = pa.RecordBatch.from_pydict({"page_id": [0], "download_id": [7], "request_offset": [0], "body": [body]})
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in page_splitter()(iter([page]))) == 20_001
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < len(body) / 2


def test_column_code_stays_compilable(spark):
    # The JVM interprets methods of more than 8,000 bytes, which takes many times as long.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = land_pages(parse_pages(spark.createDataFrame(PAGES, PAGE_SCHEMA)))._jdf.queryExecution()
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan.explainString(mode))]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sizes and max(sizes) < 8000
