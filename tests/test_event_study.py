"""The event study against a dense regression with every dummy written out; the panel is made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from revisit.operators.event_study import event_study
from revisit.sources.storage import RunFolder

TIMES = range(-4, 5)
SCHEMA = "unit string, month int, event_time int, y double"


def panel(rng, units=60):
    for unit in range(units):
        event = rng.choice([None, 2, 4, 5]) if unit else None
        for number in range(1, rng.randrange(2, 14)):
            month = 24_200 + number * 2 + rng.randrange(4)
            time = None if event is None else max(-4, min(4, number - event))
            yield f"u{unit}", month, time, rng.gauss(10, 3) + (time or 0) + month % 5


def dense(rows):
    """Slopes and clustered errors of the event times, from the full design matrix."""
    units, months = (sorted({row[i] for row in rows}) for i in (0, 1))
    events = [t for t in TIMES if t != -1 and any(row[2] == t for row in rows)]
    x = np.array([[row[2] == t for t in events] for row in rows], float)
    others = np.array([[row[0] == u for u in units] + [row[1] == m for m in months] for row in rows], float)
    y = np.array([row[3] for row in rows])
    project = others @ np.linalg.pinv(others)
    x, y = x - project @ x, y - project @ y
    inverse = np.linalg.inv(x.T @ x)
    slopes = inverse @ x.T @ y
    left = y - x @ slopes
    scores = [sum(x[i] * left[i] for i, row in enumerate(rows) if row[0] == u) for u in units]
    spread = inverse @ sum(np.outer(s, s) for s in scores) @ inverse
    return {t: (slopes[i], spread[i, i] ** 0.5) for i, t in enumerate(events)}


def test_matches_a_dense_regression(spark):
    rows = [row for row in panel(random.Random(3)) if row[2] != 3]
    expected = dense(rows)
    found = {r.event_time: r for r in event_study(spark.createDataFrame(rows, SCHEMA), RunFolder(spark, "test"), TIMES).collect()}
    assert sorted(found) == list(TIMES)
    for time, row in found.items():
        assert row.visits == sum(r[2] == time for r in rows)
        if time in expected:
            assert (row.estimate, row.std_error) == pytest.approx(expected[time], rel=1e-7)
    assert (found[-1].estimate, found[-1].std_error) == (0.0, None)
    assert (found[3].visits, found[3].estimate, found[3].std_error) == (0, None, None)


def test_undetermined_times_are_named(spark):
    # The only visits at time 2 are one unit's only visits.
    rows = [*panel(random.Random(5)), ("alone", 24_210, 2, 1.0), ("alone", 24_212, 2, 3.0)]
    rows = [row for row in rows if row[2] != 2 or row[0] == "alone"]
    with pytest.raises(ValueError, match=r"event time\(s\) 2;"):
        event_study(spark.createDataFrame(rows, SCHEMA), RunFolder(spark, "test"), TIMES)


def test_without_events_every_estimate_is_null(spark):
    found = event_study(spark.createDataFrame([("a", 1, None, 2.0)], SCHEMA), RunFolder(spark, "test"), TIMES).collect()
    assert [tuple(r) for r in found] == [(t, 0, None, None) for t in TIMES]
