"""Event study: how an outcome moves around an event, against each unit's own level and the common trend.

    y = effect of the time since the event + level of the unit + effect of the month + error

Levels are removed by subtracting unit means.  What is left needs only counts:
how often each unit has each event time and month.  One row per unit and term is
summed to a small matrix whose size depends on the calendar, not on the data.
Standard errors are clustered by unit and come from one more pass over the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.sources.storage import RunFolder

# Eigenvalues below this share of a term's own variation count as 0.
SINGULAR = 1e-9


def _moments(terms: DataFrame, place: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Sums over units of ``n_a n_b / rows`` and of ``n_a mean(y)`` for all pairs of terms.

    ``terms`` has one row per unit with its number of rows, mean outcome and counts by term.
    """
    size = len(place)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            for rows, mean, counts in zip(*(batch[c].to_pylist() for c in ("rows", "mean", "counts"))):
                at = np.array([place[c["term"]] for c in counts])
                n = np.array([c["n"] for c in counts], float)
                total[np.ix_(at, at)] += np.outer(n, n) / rows
                total[at, size] += n * mean
        a, b = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total[a, b])], names=["a", "b", "value"])

    out = np.zeros((size, size + 1))
    for a, b, value in terms.mapInArrow(add, "a long, b long, value double").groupBy("a", "b").agg(F.sum("value")).collect():
        out[a, b] = value
    return out[:, :size], out[:, size]


def _inverse(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pseudo-inverse of a symmetric matrix, and the directions it does not determine (as columns)."""
    size = np.sqrt(np.maximum(np.diag(matrix), 1e-300))
    values, vectors = np.linalg.eigh(matrix / np.outer(size, size))
    kept = values > SINGULAR
    inverse = (vectors[:, kept] / values[kept]) @ vectors[:, kept].T
    return inverse / np.outer(size, size), vectors[:, ~kept]


def event_study(rows: DataFrame, run: RunFolder, times: range, base: int = -1) -> DataFrame:
    """``event_time, visits, estimate, std_error`` for every time in ``times``.

    ``rows`` has ``unit, month, y`` (never null) and ``event_time``, null for units
    without the event.  ``month`` is an integer.  Effects are relative to ``base``, whose
    estimate is 0; a time without rows has none.  A time whose effect the other
    terms determine makes the fit fail, naming it.
    """
    spark = rows.sparkSession
    rows = run.keep(rows.select("unit", "month", "event_time", F.col("y").cast("double").alias("y")), "event-rows")
    # Rows per pair of event time and month: as many as the calendar has months.
    cells = rows.groupBy("event_time", "month").agg(F.count("y").alias("n"), F.sum("y").alias("y")).collect()
    visits = {t: sum(c["n"] for c in cells if c["event_time"] == t) for t in times}
    events = [t for t in times if t != base and visits[t]]
    months = sorted({c["month"] for c in cells})
    if not events:
        made = [(t, visits[t], 0.0 if t == base and visits[t] else None, None) for t in times]
        return spark.createDataFrame(made, "event_time int, visits long, estimate double, std_error double")

    # Terms are numbered: event times from 0 on, months after them.
    first = len(times)
    event_term = F.when(F.col("event_time") != base, F.col("event_time") - times.start).cast("long")
    month_term = (F.col("month") - months[0] + first).cast("long")
    place = {t - times.start: i for i, t in enumerate(events)} | {m - months[0] + first: i for i, m in enumerate(months, len(events))}
    size, k = len(place), len(events)
    product, outcome = np.zeros((size, size)), np.zeros(size)
    for cell in cells:
        at = [place[cell["month"] - months[0] + first]]
        if cell["event_time"] in events:
            at.append(place[cell["event_time"] - times.start])
        product[np.ix_(at, at)] += cell["n"]
        outcome[at] += cell["y"]
    units = rows.groupBy("unit").agg(F.count("y").alias("rows"), F.avg("y").alias("mean"))
    counts = rows.select("unit", F.explode(F.array_compact(F.array(event_term, month_term))).alias("term"))
    counts = counts.groupBy("unit", "term").agg(F.count("term").alias("n"))
    counts = counts.groupBy("unit").agg(F.collect_list(F.struct("term", "n")).alias("counts"))
    between, means = _moments(units.join(counts, "unit").select("rows", "mean", "counts"), place)
    product, outcome = product - between, outcome - means

    month_inverse, _ = _inverse(product[k:, k:])
    across = product[:k, k:] @ month_inverse
    own = product[:k, :k] - across @ product[k:, :k]
    # Judged against the variation before other terms were taken out.
    scale = np.sqrt([visits[t] for t in events])
    values, vectors = np.linalg.eigh(own / np.outer(scale, scale))
    free = np.abs(vectors[:, values <= SINGULAR]).max(axis=1, initial=0.0)
    if free.max() > 0:
        named = [str(t) for t, share in zip(events, free) if share > 1e-6]
        raise ValueError(f"the other terms determine the effect of event time(s) {', '.join(named)}; the fit is singular")
    inverse = np.linalg.inv(own)
    slopes = inverse @ (outcome[:k] - across @ outcome[k:])
    month_effects = month_inverse @ (outcome[k:] - product[k:, :k] @ slopes)

    # Each row's fitted effects and its share in every slope, looked up by event time and month.
    shares = np.hstack([inverse, -inverse @ across])
    looked_up = [(term, [float(v) for v in (*slopes, *month_effects)[i : i + 1]] + shares[:, i].tolist()) for term, i in place.items()]
    table = F.broadcast(spark.createDataFrame(looked_up, "term long, effects array<double>"))
    both = rows.withColumns({"event_term": event_term, "month_term": month_term})
    both = both.join(table.toDF("month_term", "of_month"), "month_term").join(table.toDF("event_term", "of_event"), "event_term", "left")
    effect = lambda i: F.col("of_month")[i] + F.coalesce(F.col("of_event")[i], F.lit(0.0))
    rest = F.col("y") - effect(0)
    scores = both.groupBy("unit").agg(*[(F.covar_pop(effect(i + 1), rest) * F.count("y")).alias(f"s{i}") for i in range(k)])
    squares = scores.agg(*[F.sum(F.col(f"s{i}") * F.col(f"s{i}")) for i in range(k)]).first()
    found = {t: (float(slopes[i]), math.sqrt(squares[i])) for i, t in enumerate(events)}
    if visits.get(base):
        found[base] = (0.0, None)
    made = [(t, visits[t], *found.get(t, (None, None))) for t in times]
    return spark.createDataFrame(made, "event_time int, visits long, estimate double, std_error double")
