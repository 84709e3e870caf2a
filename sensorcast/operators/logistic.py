"""Elastic-net logistic regression by Newton steps, each from one pass over the rows.

A pass adds up the loss, its slope and its curvature at the current weights: p x p numbers
for p features, however many rows there are. The penalised problem on these sums is then
solved by coordinate descent. A handful of passes takes the place of the hundred that a
gradient method may need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.operators import moments
from sensorcast.session import ship_package


def _sums(rows: DataFrame, names: list[str], label: str, mean: np.ndarray, scale: np.ndarray, at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Summed log loss over all rows at the weights ``at`` (the intercept last), its gradient and its Hessian."""
    p = len(at)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + p + p * p)
        for batch in batches:
            x = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in names], axis=1)
            z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
            y, margin = batch[label].to_numpy(zero_copy_only=False), z @ at
            chance = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
            total[0] += (np.logaddexp(0, margin) - y * margin).sum()
            total[1 : 1 + p] += z.T @ (chance - y)
            total[1 + p :] += (z.T @ (z * (chance * (1 - chance))[:, None])).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "value"])

    parts = rows.mapInArrow(add, "i bigint, value double").groupBy("i").agg(F.sum("value").alias("value")).collect()
    total = np.array([r.value for r in sorted(parts)])
    return total[0], total[1 : 1 + p], total[1 + p :].reshape(p, p)


def penalised_minimum(at: np.ndarray, slope: np.ndarray, curvature: np.ndarray, l1: float, l2: float, sweeps: int = 1000, tol: float = 1e-10) -> np.ndarray:
    """Weights that minimise the quadratic around ``at`` plus the penalty, which leaves the last one (the intercept) free."""
    new, slope = at.copy(), slope.copy()
    for _ in range(sweeps):
        largest = 0.0
        for j in range(len(new)):
            bend = curvature[j, j]
            if bend <= 0:
                continue
            free = bend * new[j] - slope[j]
            value = free / bend if j == len(new) - 1 else np.sign(free) * max(abs(free) - l1, 0.0) / (bend + l2)
            if value != new[j]:
                slope += (value - new[j]) * curvature[:, j]
                largest = max(largest, abs(value - new[j]))
                new[j] = value
        if largest < tol:
            break
    return new


def fit_logistic(
    rows: DataFrame, features: list[str], label: str, reg: float, l1_ratio: float, max_passes: int = 100, tol: float = 1e-8
) -> tuple[np.ndarray, float, int]:
    """Weights on the original scale, intercept, and the number of passes it took.

    Minimises the mean log loss plus ``reg * (l1_ratio * |w| + (1 - l1_ratio) / 2 * w^2)`` on
    features scaled to a sample deviation of 1; constant features get weight 0. Persist
    ``rows`` first: every pass reads them. Labels are 0 or 1, and no value may be NULL or NaN.
    If all labels are equal the weights are 0 and the intercept is infinite.
    """
    ship_package(rows.sparkSession)
    names = list(features)
    rows = rows.select(*names, label)
    n, mean, m2 = moments.merge_partials(moments.merged_moments(rows, [], [*names, label]).toPandas(), len(names) + 1)
    if not n:
        raise ValueError("no rows to fit a classifier to")
    share, mean = mean[-1], mean[:-1]
    deviation = np.sqrt(np.diag(m2)[:-1] / max(n - 1, 1))
    if m2[-1, -1] == 0:
        return np.zeros(len(names)), float("inf") if share else float("-inf"), 1
    live = deviation > 1e-12 * np.maximum(1, np.abs(mean))
    scale = np.where(live, deviation, np.inf)  # constant features become 0
    l1, l2 = reg * l1_ratio, reg * (1 - l1_ratio)
    penalty = lambda w: l1 * np.abs(w[:-1]).sum() + l2 / 2 * (w[:-1] ** 2).sum()

    at = np.append(np.zeros(len(names)), np.log(share / (1 - share)))
    loss, slope, curvature = (x / n for x in _sums(rows, names, label, mean, scale, at))
    best, passes = loss + penalty(at), 2
    new = penalised_minimum(at, slope, curvature, l1, l2)
    while passes < max_passes and np.abs(new - at).max() > tol:
        loss, slope, curvature = (x / n for x in _sums(rows, names, label, mean, scale, new))
        passes += 1
        value = loss + penalty(new)
        if value > best + 1e-12:  # the step was too long
            new = (at + new) / 2
            continue
        done = best - value < tol * abs(best)
        at, best = new, value
        if done:
            break
        new = penalised_minimum(at, slope, curvature, l1, l2)
    weights = at[:-1] / scale
    return weights, float(at[-1] - weights @ mean), passes
