"""Parsing and normalising rules, row by row, on made-up raw text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revisit.functions import (
    closure_flag,
    critical_keyword_flag,
    days_between,
    normalize_grade,
    normalize_zip,
    null_if_token,
    parse_number,
    parse_timestamp,
    period_start,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_timestamp(spark):
    values = [
        "2024-01-05T13:45:07.250",
        "2024-01-05",
        "01/05/2024",
        "1900-01-01T00:00:00.000",
        "2019-02-30T00:00:00.000",
        "13/45/2020",
        "2020-13-01",
        " 2024-01-05",
        "2024-01-05 ",
        "1/5/2024",
        "not a date",
        "",
        "2024-01-05T00:00:60.000",
        None,
    ]
    got = one_column(spark, values, parse_timestamp)
    assert got[:4] == [
        dt.datetime(2024, 1, 5, 13, 45, 7, 250000),
        dt.datetime(2024, 1, 5),
        dt.datetime(2024, 1, 5),
        dt.datetime(1900, 1, 1),
    ]
    assert got[4:] == [None] * 10


def test_parse_timestamp_ignores_session_zone(spark):
    # 02:30 on this day does not exist in zones that move clocks forward.
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert one_column(spark, ["2019-03-10T02:30:00.000"], parse_timestamp) == [dt.datetime(2019, 3, 10, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_parse_number(spark):
    values = [" 12 ", "12.0", "-1", "+3", "1e3", ".5", "12.", "abc", "", "NaN", "Infinity", "12d", "1 2", "1e999", None]
    got = one_column(spark, values, parse_number)
    assert got == [12.0, 12.0, -1.0, 3.0, 1000.0, 0.5, 12.0, None, None, None, None, None, None, None, None]


def test_normalize_grade(spark):
    values = ["A", " b", "a ", " z ", "n/a", "N/A", "\tc\t", "Grade Pending", "P", None]
    got = one_column(spark, values, normalize_grade)
    assert got == ["A", "B", "A", "Z", "NOT APPLICABLE", "NOT APPLICABLE", "C", "GRADE PENDING", "P", None]


def test_normalize_zip(spark):
    values = ["10123", "10123-4567", "123", "10123.0", "N/A", " 10470", "ÄÖÜ", None]
    got = one_column(spark, values, normalize_zip)
    assert got == ["10123", "10123", "00123", "10123", "00N/A", " 1047", "00ÄÖÜ", None]


def test_critical_keywords_match_substrings(spark):
    values = [
        "Evidence of RODENT activity",
        "Brisket uncovered",
        "Non-critical item",
        "Live roaches present",
        "cockroach seen",
        "No  hot water",
        "Enclosure damaged",
        "Plumbing",
        None,
    ]
    got = one_column(spark, values, critical_keyword_flag)
    assert got == [True, True, True, True, False, False, True, False, False]


def test_closure_flag(spark):
    got = one_column(spark, ["Establishment Closed", "re-closed", "CLOSED", "open", None], closure_flag)
    assert got == [True, True, True, False, False]


def test_null_tokens(spark):
    got = one_column(spark, ["", "N/A", "NaN", "null", "#N/A", "<NA>", "x", " N/A"], null_if_token)
    assert got == [None, None, None, None, None, None, "x", " N/A"]


def test_periods_and_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 5, 15, 10, 0), dt.datetime(2024, 5, 16, 9, 59))], "a timestamp_ntz, b timestamp_ntz"
    )
    row = df.select(
        period_start("a", "W").alias("w"),
        period_start("a", "M").alias("m"),
        period_start("a", "Q").alias("q"),
        period_start("a", "Y").alias("y"),
        period_start("a", "D").alias("d"),
        days_between("a", "b").alias("days"),
        days_between("b", "a").alias("back"),
    ).first()
    assert row["w"] == dt.datetime(2024, 5, 13)
    assert row["m"] == dt.datetime(2024, 5, 1)
    assert row["q"] == dt.datetime(2024, 4, 1)
    assert row["y"] == dt.datetime(2024, 1, 1)
    assert row["d"] == dt.datetime(2024, 5, 15)
    assert row["days"] == 0 and row["back"] == -1
    with pytest.raises(ValueError):
        period_start("a", "H")
