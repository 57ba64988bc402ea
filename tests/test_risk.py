"""The logistic fit against gradient checks in plain NumPy; all examples are made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from revisit.operators.risk import fit_logistic, forecast_quality
from revisit.sources.storage import RunFolder

SCHEMA = "label int, a double, b long, same double, none double"
FEATURES = ("a", "b", "same", "none")


def examples(count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        a, b = rng.choice([None, 1.0, 2.5, 40.0]), rng.randrange(6)
        yield int(rng.random() < 1 / (1 + math.exp(2 - 0.05 * (a or 10) - 0.4 * b))), a, b, 3.3, None


def test_gradient_vanishes_at_the_result(spark):
    rows = list(examples(800, 1))
    fit = fit_logistic(spark.createDataFrame(rows, SCHEMA), FEATURES, RunFolder(spark, "test"), "fit")
    x = np.array([[np.nan if v is None else v for v in row[1:3]] for row in rows], float)
    x = np.nan_to_num((x - np.nanmean(x, axis=0)) / np.nanstd(x, axis=0))
    y = np.array([row[0] for row in rows])
    p = 1 / (1 + np.exp(-(fit.intercept + x @ fit.weights[:2])))
    assert abs((p - y).mean()) < 1e-9
    assert np.abs(x.T @ (p - y) / len(y) + 2 * 0.005 * fit.weights[:2]).max() < 1e-9
    assert fit.weights[2:].tolist() == [0, 0] and fit.slope < 1e-9
    assert fit.weights[0] > 0 and fit.weights[1] > 0


def test_separable_examples_still_have_one_answer(spark):
    rows = [(int(i >= 30), float(i), 0, 1.0, None) for i in range(33)]
    fit = fit_logistic(spark.createDataFrame(rows, SCHEMA), FEATURES, RunFolder(spark, "test"), "fit", penalty=1e-4)
    assert fit.slope < 1e-9 and fit.weights[0] > 1


def test_one_label_fails(spark):
    with pytest.raises(ValueError, match="one label only"):
        fit_logistic(spark.createDataFrame([(1, 1.0, 1, 1.0, None)], SCHEMA), FEATURES, RunFolder(spark, "test"), "fit")


def test_forecast_quality_on_later_examples(spark):
    fit = fit_logistic(spark.createDataFrame(list(examples(800, 1)), SCHEMA), FEATURES, RunFolder(spark, "test"), "fit")
    later = spark.createDataFrame(list(examples(500, 2)), SCHEMA)
    quality = forecast_quality(fit, later)
    rows = later.withColumn("p", fit.probability()).collect()
    pairs = [(a.p > b.p) + (a.p == b.p) / 2 for a in rows for b in rows if a.label > b.label]
    assert quality["examples"] == 500 and quality["log_loss"] < quality["share_log_loss"]
    assert quality["rank_quality"] == pytest.approx(sum(pairs) / len(pairs), abs=2e-3)
    assert forecast_quality(fit, later.limit(0))["rank_quality"] is None
