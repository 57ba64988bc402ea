"""Structured Streaming versions of the landing jobs.

Landed rows (or export responses) arrive as files in a landing folder and are
read with Spark's file stream source.  Stateless cleaning writes to a file sink,
which Spark commits exactly once per batch.  Stateful jobs use ``foreachBatch``
with ``BatchVersions`` state: each batch writes the next version of its state
from the previous version and its own rows, so restarts neither lose nor
repeat rows, and the result does not depend on how rows were split into
batches.  Every query runs with ``availableNow`` by default: it processes what
has landed, in as many batches as the source allows, and stops.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revisit.functions import days_between, parse_timestamp, period_start
from revisit.operators.cleaning import clean_records
from revisit.operators.history import history_from_partials, merge_partials, visit_partials
from revisit.operators.upsert import latest_versions
from revisit.sources.boundaries import load_boundaries
from revisit.sources.pages import download_roots, land_pages, parse_pages
from revisit.streaming.state import BatchVersions

STREAM_CLEAN_COLUMNS = (
    "source_page",
    "source_line",
    "camis",
    "inspection_date",
    "score",
    "grade",
    "violation_code",
    "is_critical_description",
    "action",
    "zipcode",
)


def read_landing(spark: SparkSession, landing_dir: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the Parquet files landing in ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _start(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def clean_stream(
    rows: DataFrame, boundaries: DataFrame | None, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Clean landed rows as they arrive and append them to the cleaned table once each."""
    feats = None if boundaries is None else load_boundaries(boundaries)
    cleaned = clean_records(rows, feats).select(*STREAM_CLEAN_COLUMNS)
    writer = cleaned.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _start(writer, checkpoint_dir, available_now)


def history_stream(
    rows: DataFrame, boundaries: DataFrame | None, state_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the visit history current: merge each batch's visit partials and renumber.

    A late row that adds an earlier visit renumbers the later visits of its
    establishment; a late violation of a known visit updates its counts.
    """
    partials = BatchVersions(os.path.join(state_dir, "partials"))
    history = BatchVersions(os.path.join(state_dir, "history"))
    feats = None if boundaries is None else load_boundaries(boundaries)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = visit_partials(clean_records(batch, feats))
        prev = partials.before(spark, batch_id)
        merged = merge_partials(fresh if prev is None else prev.unionByName(fresh))
        partials.write(merged, batch_id)
        history.write(history_from_partials(spark.read.parquet(partials.path(batch_id))), batch_id)
        partials.prune(spark, batch_id)
        history.prune(spark, batch_id)

    return _start(rows.writeStream.foreachBatch(step), checkpoint_dir, available_now)


def area_month_count_stream(
    rows: DataFrame, boundaries: DataFrame | None, state_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Running counts of rows and distinct visits per assigned ZIP and month."""
    visits = BatchVersions(os.path.join(state_dir, "visits"))
    counts = BatchVersions(os.path.join(state_dir, "counts"))
    feats = None if boundaries is None else load_boundaries(boundaries)
    keys = ["zipcode", "period", "camis", "inspection_date"]

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cleaned = clean_records(batch, feats).where(F.col("zipcode").isNotNull() & F.col("inspection_date").isNotNull())
        fresh = cleaned.withColumn("period", period_start("inspection_date", "M")).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows")
        )
        prev = visits.before(spark, batch_id)
        merged = (fresh if prev is None else prev.unionByName(fresh)).groupBy(*keys).agg(
            F.sum("rows").cast("long").alias("rows")
        )
        visits.write(merged, batch_id)
        stored = spark.read.parquet(visits.path(batch_id))
        counts.write(
            stored.groupBy("zipcode", "period").agg(
                F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("visits")
            ),
            batch_id,
        )
        visits.prune(spark, batch_id)
        counts.prune(spark, batch_id)

    return _start(rows.writeStream.foreachBatch(step), checkpoint_dir, available_now)


def _ntz(value):
    """A zone-free timestamp literal (a naive ``datetime`` or None)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _dated(batch: DataFrame) -> DataFrame:
    return batch.withColumn("_d", parse_timestamp("inspection_date")).where(F.col("_d").isNotNull())


def landing_maxima(batch: DataFrame) -> DataFrame:
    """``landed_at, _m``: the greatest parsed visit date of each landing instant."""
    return _dated(batch).groupBy("landed_at").agg(F.max("_d").alias("_m"))


def late_rows(
    batch: DataFrame, state: dict | None, slack_days: int = 30, maxima: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Late rows of one batch and the state after it.

    ``high`` of a row is the greatest parsed visit date among rows landed at a
    strictly earlier instant, earlier batches included through ``state``
    (``last_at``, ``high_before_last``, ``high_all``).  A row is late when its
    date lies more than ``slack_days`` days before ``high``.  Per-instant
    maxima are carried forward in two levels (day, then instant within the
    day), so only one row per landing day is ever ordered globally.

    ``maxima`` are the batch's ``landing_maxima``.  They are read several times, so
    store them for a large batch; otherwise each read goes through the batch again.
    """
    dated = _dated(batch)
    instants = (landing_maxima(batch) if maxima is None else maxima).withColumn("_day", F.to_date("landed_at"))
    days = instants.groupBy("_day").agg(F.max("_m").alias("_dm"))
    # One row per landing day in the batch.
    days = days.withColumn(
        "_before_day", F.max("_dm").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    )
    within = Window.partitionBy("_day").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    instants = instants.withColumn("_before_in_day", F.max("_m").over(within)).join(days.drop("_dm"), "_day")
    if state:
        carried = F.when(F.col("landed_at") > _ntz(state["last_at"]), _ntz(state["high_all"])).otherwise(
            _ntz(state["high_before_last"])
        )
    else:
        carried = F.lit(None).cast("timestamp_ntz")
    instants = instants.withColumn("_high", F.greatest(carried, F.col("_before_day"), F.col("_before_in_day")))
    joined = dated.join(instants.select("landed_at", "_high"), "landed_at")
    late = joined.where(
        F.timestamp_diff("MICROSECOND", F.col("_d"), F.col("_high")) > F.lit(slack_days * 86_400_000_000)
    ).select(
        "source_page",
        "source_line",
        "camis",
        "landed_at",
        F.col("_d").alias("inspection_date"),
        days_between("_d", "_high").alias("lateness_days"),
    )
    last = instants.agg(F.max("landed_at").alias("last_at")).first()["last_at"]
    if last is None:
        new_state = state
    else:
        agg = instants.agg(
            F.max("_m").alias("high_all"),
            F.max(F.when(F.col("landed_at") < _ntz(last), F.col("_m"))).alias("high_before_last_batch"),
        ).first()
        high_all = max([v for v in (agg["high_all"], state and state["high_all"]) if v is not None])
        if state and state["last_at"] == last:
            before_last = max([v for v in (state["high_before_last"], agg["high_before_last_batch"]) if v is not None], default=None)
        else:
            earlier = [agg["high_before_last_batch"]] + ([state["high_all"]] if state else [])
            before_last = max([v for v in earlier if v is not None], default=None)
        new_state = {"last_at": last, "high_before_last": before_last, "high_all": high_all}
    spark = batch.sparkSession
    schema = "last_at timestamp_ntz, high_before_last timestamp_ntz, high_all timestamp_ntz"
    state_df = spark.createDataFrame([new_state] if new_state else [], schema)
    return late, state_df


def late_row_stream(
    rows: DataFrame, state_dir: str, checkpoint_dir: str, slack_days: int = 30, available_now: bool = True
) -> StreamingQuery:
    """Route rows that land well after later visits were seen to a side table."""
    marks = BatchVersions(os.path.join(state_dir, "high_water"))
    side = BatchVersions(os.path.join(state_dir, "late"))
    maxima = BatchVersions(os.path.join(state_dir, "landing_maxima"))

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = marks.before(spark, batch_id)
        row = prev.first() if prev is not None else None
        state = row.asDict() if row is not None else None
        maxima.write(landing_maxima(batch), batch_id)
        late, new_state = late_rows(batch, state, slack_days, spark.read.parquet(maxima.path(batch_id)))
        side.write(late, batch_id)
        marks.write(new_state, batch_id)
        marks.prune(spark, batch_id)
        maxima.prune(spark, batch_id)

    return _start(rows.writeStream.foreachBatch(step), checkpoint_dir, available_now)


def export_pages_stream(pages: DataFrame, state_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Parse each successful export page once as it arrives.

    Parsed records and run links are appended per batch; downloads and row
    numbers are resolved when the landed table is read (``landed_pages``), so a
    resuming run that arrives later still continues its interrupted run.
    """
    parsed = BatchVersions(os.path.join(state_dir, "parsed"))
    runs = BatchVersions(os.path.join(state_dir, "runs"))

    def step(batch: DataFrame, batch_id: int) -> None:
        runs.write(batch.select("run_id", "resumes_run_id").distinct(), batch_id)
        parsed.write(parse_pages(batch, resolve_downloads=False), batch_id)

    return _start(pages.writeStream.foreachBatch(step), checkpoint_dir, available_now)


def landed_pages(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The landed rows of every page parsed so far, numbered per logical download."""
    parsed = BatchVersions(os.path.join(state_dir, "parsed")).all_batches(spark)
    links = BatchVersions(os.path.join(state_dir, "runs")).all_batches(spark)
    if parsed is None:
        return None
    roots = download_roots(links)
    resolved = parsed.join(roots, parsed["download_id"] == roots["run_id"]).drop("download_id", "run_id").withColumnRenamed(
        "root", "download_id"
    )
    return land_pages(resolved)


def upsert_stream(rows: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch into the current-version violation table."""
    versions = BatchVersions(table_dir)

    def step(batch: DataFrame, batch_id: int) -> None:
        prev = versions.before(batch.sparkSession, batch_id)
        merged = batch if prev is None else prev.select(*batch.columns).unionByName(batch)
        versions.write(latest_versions(merged), batch_id)
        versions.prune(batch.sparkSession, batch_id)

    return _start(rows.writeStream.foreachBatch(step), checkpoint_dir, available_now)
