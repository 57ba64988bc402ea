"""Streaming jobs on made-up landings: same results as the batch operators."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from revisit.operators.cleaning import clean_records
from revisit.operators.history import establishment_history
from revisit.operators.upsert import latest_versions
from revisit.streaming import BatchVersions, history_stream, late_row_stream, late_rows, read_landing, upsert_stream

D = dt.datetime
SCHEMA = (
    "camis string, inspection_date string, violation_code string, violation_description string, score string, "
    "grade string, action string, zipcode string, record_date string, landed_at timestamp_ntz, "
    "source_page long, source_line long"
)


def made_up_rows(n=300, seed=5):
    """Made-up landed rows: a few establishments, late and republished rows mixed in."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        visit = D(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 700))
        lag = rng.choice([1, 2, 3, 5, 200]) if i % 13 else 400
        landed = visit + dt.timedelta(days=lag, minutes=rng.randint(0, 50))
        rows.append((
            f"{40000000 + rng.randint(0, 12)}",
            visit.strftime("%Y-%m-%dT00:00:00.000") if i % 29 else "not a date",
            rng.choice(["K10A", "K20B", None]),
            rng.choice(["Rodent seen", "Floor worn", None]),
            str(rng.randint(0, 50)),
            rng.choice(["A", "B", " c", None]),
            rng.choice(["Violations cited", "Establishment Closed"]),
            "10001",
            (landed - dt.timedelta(days=1)).strftime("%Y-%m-%dT06:00:00.000"),
            landed,
            i // 50,
            i % 50 + 1,
        ))
    return rows


def land(spark, rows, root, slices=4):
    """Write the rows into a landing folder in landed_at order, one append per slice."""
    df = spark.createDataFrame(rows, SCHEMA)
    ordered = sorted(rows, key=lambda r: r[9])
    cuts = [ordered[len(ordered) * k // slices][9] for k in range(1, slices)]
    edges = [None, *cuts, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("landed_at") >= F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz"))
        if hi is not None:
            cond = cond & (F.col("landed_at") < F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz"))
        df.where(cond).coalesce(1).write.mode("append").parquet(root)
    return df


def brute_force_late(rows, slack=30):
    out = {}
    dated = [(r, D.strptime(r[1][:10], "%Y-%m-%d")) for r in rows if r[1] != "not a date"]
    for r, d in dated:
        earlier = [d2 for r2, d2 in dated if r2[9] < r[9]]
        if earlier and (max(earlier) - d) > dt.timedelta(days=slack):
            out[(r[10], r[11])] = (max(earlier) - d).days
    return out


def test_late_rows_across_batches(spark):
    rows = made_up_rows()
    ordered = sorted(rows, key=lambda r: r[9])
    # Split inside one landing instant to exercise the carried state.
    cut = 150
    ordered.insert(cut, ordered[cut - 1][:10] + (99, 1))
    first, second = ordered[:cut + 1], ordered[cut + 1:]
    late1, state_df = late_rows(spark.createDataFrame(first, SCHEMA), None)
    late2, _ = late_rows(spark.createDataFrame(second, SCHEMA), state_df.first().asDict())
    got = {(r["source_page"], r["source_line"]): r["lateness_days"] for r in late1.union(late2).collect()}
    assert got == brute_force_late(ordered)


def test_late_row_stream_reads_each_batch_twice(spark, tmp_path):
    rows, landing, work = made_up_rows(), str(tmp_path / "landing"), str(tmp_path / "work")
    df = land(spark, rows, landing)
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        read.add(1)
        return text

    counted = read_landing(spark, landing, df.schema, 1).withColumn("inspection_date", seen.asNondeterministic()("inspection_date"))
    late_row_stream(counted, work, os.path.join(work, "ckpt")).awaitTermination()
    late = BatchVersions(os.path.join(work, "late")).all_batches(spark)
    assert {(r["source_page"], r["source_line"]): r["lateness_days"] for r in late.collect()} == brute_force_late(rows)
    assert read.value <= 2 * len(rows)


def test_history_stream_equals_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    df = land(spark, made_up_rows(), landing)
    work = str(tmp_path / "work")
    query = history_stream(read_landing(spark, landing, df.schema, 1), None, work, os.path.join(work, "ckpt"))
    query.awaitTermination()
    streamed = BatchVersions(os.path.join(work, "history")).latest(spark)
    batch = establishment_history(clean_records(df, None))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_upsert_stream_equals_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    df = land(spark, made_up_rows(seed=9), landing, slices=5)
    work = str(tmp_path / "work")
    query = upsert_stream(read_landing(spark, landing, df.schema, 2), os.path.join(work, "current"), os.path.join(work, "ckpt"))
    query.awaitTermination()
    streamed = BatchVersions(os.path.join(work, "current")).latest(spark)
    batch = latest_versions(df)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_page_stream_equals_batch_landing(spark, tmp_path):
    from revisit.sources.pages import land_pages, parse_pages
    from revisit.streaming import export_pages_stream, landed_pages

    from test_pages import PAGE_SCHEMA, PAGES

    landing = str(tmp_path / "landing")
    pages = spark.createDataFrame(PAGES, PAGE_SCHEMA)
    # Each page lands as its own file, oldest first; the resuming runs arrive last.
    for row in PAGES:
        spark.createDataFrame([row], PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    work = str(tmp_path / "work")
    query = export_pages_stream(read_landing(spark, landing, pages.schema, 2), work, os.path.join(work, "ckpt"))
    query.awaitTermination()
    streamed = landed_pages(spark, work)
    batch = land_pages(parse_pages(pages))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_state_keeps_only_replayable_versions(spark, tmp_path):
    versions = BatchVersions(str(tmp_path / "state"))
    df = spark.range(3)
    for batch in (0, 1, 2, 4):
        versions.write(df, batch)
        versions.prune(spark, batch)
    assert versions.versions(spark) == [2, 4]
    assert versions.before(spark, 4).count() == 3
    # Versions left by an earlier run are never removed.
    later = BatchVersions(str(tmp_path / "state"))
    later.write(df, 5)
    later.prune(spark, 5)
    assert versions.versions(spark) == [2, 4, 5]
