"""Logistic regression fitted by Newton steps: gradients and curvatures are summed where the rows are.

The loss is the mean log loss plus a penalty on the squared weights.  It is strictly
convex once both labels occur, so the fit has one answer whatever the partitioning.
Equal rows are counted first; only sums of the number of features squared reach
the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.sources.storage import RunFolder

# The fit ends when no slope of the loss is steeper than this.
FLAT = 1e-11
MOST_STEPS = 100
# Bins of the predicted share in which the ranking of held-out rows is judged.
RANK_BINS = 1000


@dataclass
class LogisticFit:
    """Weights of standardised features; ``scales`` holds each feature's mean and deviation (0: constant)."""

    features: tuple[str, ...]
    scales: list[tuple[float, float]]
    intercept: float
    weights: np.ndarray
    slope: float  # the steepest slope of the loss at the result

    def _standard(self, name: str, scale: tuple[float, float]) -> Column:
        mean, deviation = scale
        if not deviation:
            return F.lit(0.0)
        return F.coalesce((F.col(name).cast("double") - mean) / deviation, F.lit(0.0))

    def standardised(self) -> list[Column]:
        """The features as the model sees them; null ones count as average."""
        return [self._standard(name, scale) for name, scale in zip(self.features, self.scales)]

    def probability(self) -> Column:
        """The predicted probability of label 1."""
        score = F.lit(self.intercept)
        for x, w in zip(self.standardised(), self.weights):
            score = score + x * float(w)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))


def _sums(rows: DataFrame, point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean log loss, gradient and curvature at ``point`` over rows with columns ``x0.., label, n``."""
    size = len(point)
    x = [F.col(f"x{i}") for i in range(size)]
    score = sum((x[i] * float(point[i]) for i in range(1, size)), x[0] * float(point[0]))
    staged = rows.withColumn("score", score).withColumn("p", 1 / (1 + F.exp(-F.col("score"))))
    loss = F.log1p(F.exp(-F.abs("score"))) + F.greatest("score", F.lit(0.0)) - F.col("label") * F.col("score")
    n, pairs = F.col("n"), [(i, j) for i in range(size) for j in range(i, size)]
    found = staged.agg(
        F.sum(n),
        F.sum(n * loss),
        *[F.sum(n * (F.col("p") - F.col("label")) * x[i]) for i in range(size)],
        *[F.sum(n * F.col("p") * (1 - F.col("p")) * x[i] * x[j]) for i, j in pairs],
    ).first()
    curve = np.zeros((size, size))
    for (i, j), value in zip(pairs, found[2 + size :]):
        curve[i, j] = curve[j, i] = value
    return found[1] / found[0], np.array(found[2 : 2 + size]) / found[0], curve / found[0]


def fit_logistic(examples: DataFrame, features: Sequence[str], run: RunFolder, name: str, penalty: float = 0.005) -> LogisticFit:
    """Fit ``label`` (0 or 1) on ``features``, standardised by mean and population deviation.

    Minimises the mean log loss plus ``penalty`` times the sum of squared weights,
    the intercept not penalised.  A constant feature has no effect, and neither has
    a null value.  Examples with one label only make the fit fail.
    """
    counted = examples.groupBy("label", *[F.col(f).cast("double").alias(f) for f in features]).agg(F.count("label").alias("n"))
    counted = run.keep(counted, f"{name}-counted")
    weight = lambda f: F.sum(F.when(F.col(f).isNotNull(), F.col("n")))
    stats = counted.agg(
        F.count_distinct("label"),
        *[F.struct(F.min(f), F.max(f), F.sum(F.col(f) * F.col("n")) / weight(f)) for f in features],
    ).first()
    if stats[0] != 2:
        raise ValueError("the examples have one label only, so nothing can be learnt from them")
    means = [s[2] or 0.0 for s in stats[1:]]
    spread = counted.agg(*[F.sum(F.pow(F.col(f) - m, 2) * F.col("n")) / weight(f) for f, m in zip(features, means)]).first()
    scales = [(m, math.sqrt(v) if s[0] != s[1] else 0.0) for m, v, s in zip(means, spread, stats[1:])]

    size = len(features) + 1
    fit = LogisticFit(tuple(features), scales, 0.0, np.zeros(size - 1), math.inf)
    columns = [F.lit(1.0), *fit.standardised()]
    rows = run.keep(counted.select(F.col("label").cast("double").alias("label"), "n", *[c.alias(f"x{i}") for i, c in enumerate(columns)]), f"{name}-rows")
    held = np.array([0.0] + [2 * penalty] * (size - 1))

    def at(point):
        loss, gradient, curve = _sums(rows, point)
        return loss + held @ point**2 / 2, gradient + held * point, curve + np.diag(held)

    point = np.zeros(size)
    loss, gradient, curve = at(point)
    for _ in range(MOST_STEPS):
        if np.abs(gradient).max() <= FLAT:
            break
        step = np.linalg.solve(curve, gradient)
        new = at(point - step)
        # A step that overshoots is halved; near the result, rounding may hide the gain.
        while new[0] > loss + 1e-12:
            step = step / 2
            new = at(point - step)
        done = np.abs(new[1]).max() >= np.abs(gradient).max() and np.abs(step).max() < 1e-9
        if done:
            break
        point, (loss, gradient, curve) = point - step, new
    return LogisticFit(tuple(features), scales, float(point[0]), point[1:], float(np.abs(gradient).max()))


def forecast_quality(fit: LogisticFit, examples: DataFrame) -> dict[str, float | None]:
    """How well ``fit`` predicts other examples: their number, log loss, the loss of always saying
    their own share, and the chance that a random 1 ranks above a random 0.

    Rows whose probabilities fall in the same thousandth count as tied.
    """
    p = F.greatest(F.least("p", F.lit(1 - 1e-15)), F.lit(1e-15))
    loss = -F.when(F.col("label") == 1, F.ln(p)).otherwise(F.ln(1 - p))
    bins = (
        examples.withColumn("p", fit.probability())
        .groupBy(F.floor(F.col("p") * RANK_BINS).alias("bin"))
        .agg(F.sum("label").alias("ones"), F.count("label").alias("n"), F.sum(loss).alias("loss"))
        .collect()
    )
    n, ones = sum(b["n"] for b in bins), sum(b["ones"] for b in bins)
    if not n:
        return {"examples": 0, "log_loss": None, "share_log_loss": None, "rank_quality": None}
    below, above = 0, 0.0
    for b in sorted(bins, key=lambda b: b["bin"]):
        zeros = b["n"] - b["ones"]
        above += b["ones"] * (below + zeros / 2)
        below += zeros
    share = ones / n
    both = 0 < ones < n
    constant = -(share * math.log(share) + (1 - share) * math.log(1 - share)) if both else 0.0
    return {
        "examples": n,
        "log_loss": sum(b["loss"] for b in bins) / n,
        "share_log_loss": constant,
        "rank_quality": above / (ones * (n - ones)) if both else None,
    }
