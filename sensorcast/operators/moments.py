"""Grouped first and second moments, and elastic-net fits solved from them.

The data work is a grouped aggregation: every partition reduces its rows
to (count, mean vector, centred cross-product matrix) per group, and the
partials of a group merge with the pairwise update of Chan et al. A
group's rows never meet in one task, so a sensor holding a third of the
table costs no more than any other; each group then carries only
O(p^2) numbers into the solve. Partials are merged in two steps, so the
last one sees a bounded number of them however many partitions there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Groups whose sums a task holds at once (21 KB each for 51 columns), and the
# number of tasks that merge the partials of one group before the last step.
HELD_GROUPS = 1000
MERGERS = 64


def _merge(a: tuple[int, np.ndarray, np.ndarray], b: tuple[int, np.ndarray, np.ndarray]):
    na, ma, sa = a
    nb, mb, sb = b
    if na == 0:
        return b
    if nb == 0:
        return a
    n = na + nb
    d = mb - ma
    mean = ma + d * (nb / n)
    m2 = sa + sb + np.outer(d, d) * (na * nb / n)
    return n, mean, m2


def _block_moments(x: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    n = x.shape[0]
    mean = x.mean(axis=0)
    c = x - mean
    return n, mean, c.T @ c


def moments_schema(keys: list[T.StructField]) -> T.StructType:
    return T.StructType(
        keys
        + [
            T.StructField("n", T.LongType()),
            T.StructField("mean", T.ArrayType(T.DoubleType())),
            T.StructField("m2", T.ArrayType(T.DoubleType())),
        ]
    )


def _rows(acc: dict, keys: list[str]) -> pd.DataFrame:
    rows = [(*key, n, mean.tolist(), m2.ravel().tolist()) for key, (n, mean, m2) in acc.items()]
    return pd.DataFrame(rows, columns=[*keys, "n", "mean", "m2"])


def partial_moments(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per partition and group: n, means and centred cross-products of ``columns``.

    One output row per group present in a partition, or more where a
    partition holds over ``HELD_GROUPS`` groups; ``m2`` is the p x p matrix
    flattened row-major.
    """
    held = HELD_GROUPS
    key_fields = [df.schema[k] for k in keys]
    schema = moments_schema(key_fields)

    def reduce_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[tuple, tuple[int, np.ndarray, np.ndarray]] = {}
        for pdf in batches:
            if len(acc) > held:
                yield _rows(acc, keys)
                acc = {}
            if pdf.empty:
                continue
            groups = pdf.groupby(keys, dropna=False, sort=False) if keys else [((), pdf)]
            for key, part in groups:
                key = key if isinstance(key, tuple) else (key,)
                block = _block_moments(part[columns].to_numpy(dtype=np.float64))
                acc[key] = _merge(acc[key], block) if key in acc else block
        yield _rows(acc, keys)

    return df.select(*keys, *columns).mapInPandas(reduce_partition, schema)


def merged_moments(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """As :func:`partial_moments`, with at most about ``MERGERS`` rows per group.

    The partials of a group go to up to ``MERGERS`` tasks, by the partition
    they come from, and each task adds up what reaches it.
    """
    p, held = len(columns), HELD_GROUPS
    partials = partial_moments(df, keys, columns)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[tuple, tuple[int, np.ndarray, np.ndarray]] = {}
        for pdf in batches:
            if len(acc) > held:
                yield _rows(acc, keys)
                acc = {}
            for *key, n, mean, m2 in pdf[[*keys, "n", "mean", "m2"]].itertuples(index=False, name=None):
                part = int(n), np.asarray(mean, dtype=np.float64), np.asarray(m2, dtype=np.float64).reshape(p, p)
                acc[tuple(key)] = _merge(acc[tuple(key)], part) if tuple(key) in acc else part
        yield _rows(acc, keys)

    from_part = F.pmod(F.spark_partition_id(), F.lit(MERGERS))
    return partials.withColumn("from", from_part).repartition(*keys, "from").mapInPandas(merge, partials.schema)


def merge_partials(pdf: pd.DataFrame, p: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Merge the partial moments of one group (one row per partition)."""
    acc = (0, np.zeros(p), np.zeros((p, p)))
    for n, mean, m2 in zip(pdf["n"], pdf["mean"], pdf["m2"]):
        acc = _merge(acc, (int(n), np.asarray(mean, dtype=np.float64), np.asarray(m2, dtype=np.float64).reshape(p, p)))
    return acc


def elastic_net_from_moments(
    n: int,
    mean: np.ndarray,
    m2: np.ndarray,
    reg: float = 0.3,
    l1_ratio: float = 0.8,
    max_iter: int = 1000,
    tol: float = 1e-12,
) -> tuple[np.ndarray, float]:
    """Least squares with an elastic-net penalty, from moments of (features..., label).

    Features and label are scaled by their sample standard deviations and
    the penalty is applied in that scale (regularisation divided by the
    label's deviation), the intercept unpenalised. Returns weights on the
    original scale and the intercept. Constant features get weight 0.
    Coordinate descent on the covariance matrix: each sweep costs O(p^2)
    whatever the number of rows.
    """
    p = len(mean) - 1
    if n < 2:
        return np.zeros(p), float(mean[-1]) if n else 0.0
    var = np.diag(m2) / (n - 1)
    std = np.sqrt(np.maximum(var, 0.0))
    sx, sy = std[:p], std[p]
    if sy == 0.0:
        return np.zeros(p), float(mean[p])
    live = sx > 0
    scale = np.where(live, sx, 1.0)
    cov = m2 / n
    g = cov[:p, :p] / np.outer(scale, scale)
    r = cov[:p, p] / (scale * sy)
    lam = reg / sy
    l1, l2 = lam * l1_ratio, lam * (1.0 - l1_ratio)
    w = np.zeros(p)
    q = np.zeros(p)  # g @ w, kept up to date as coordinates move
    every = np.flatnonzero(live)

    def sweep(coords) -> float:
        biggest = 0.0
        for j in coords:
            rho = r[j] - q[j] + g[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (g[j, j] + l2)
            delta = new - w[j]
            if delta != 0.0:
                q[:] += delta * g[:, j]
                w[j] = new
                biggest = max(biggest, abs(delta))
        return biggest

    for _ in range(max_iter):
        # A full sweep, then sweeps over the non-zero weights until they settle.
        if sweep(every) < tol:
            break
        for _ in range(max_iter):
            active = np.flatnonzero(w)
            if active.size == 0 or sweep(active) < tol:
                break
    coef = np.where(live, w * sy / scale, 0.0)
    intercept = float(mean[p] - coef @ mean[:p])
    return coef, intercept


def rmse_from_moments(n: int, mean: np.ndarray, m2: np.ndarray, coef: np.ndarray, intercept: float) -> float:
    """In-sample RMSE of ``intercept + coef . x`` against the label, from moments alone."""
    p = len(coef)
    a = np.append(coef, -1.0)
    bias = intercept + coef @ mean[:p] - mean[p]
    sse = float(a @ m2 @ a) + n * bias * bias
    return float(np.sqrt(max(sse, 0.0) / n))
