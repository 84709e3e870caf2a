"""Model fitting: acceptance against exact minimisers, online steps, scoring arithmetic."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorcast.operators import features, moments, scoring
from sensorcast.plans import training
from sensorcast.sources import models
from sensorcast.sources.tables import read_table
from sensorcast.spec import DEFAULT_SPEC
from sensorcast.streaming.online import gradient_steps


@pytest.fixture(scope="module")
def usable(spark, sf001):
    hist = read_table(spark, sf001, "sensor_history")
    return features.usable_rows(features.training_table(hist)).cache()


def rmse_of(df, w, b):
    model = scoring.LinearWeights(DEFAULT_SPEC.features, tuple(float(x) for x in w), float(b))
    scored = scoring.score(df, model)
    return scored.select(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0]


def penalised_fit(x, y, loss_slope, curvature, reg=0.3, l1=0.8, steps=20_000):
    """Elastic-net minimiser on standardised features by proximal gradient steps; (scores, weights).

    ``loss_slope(score, y)`` is the derivative of a row's loss, ``curvature`` its upper bound.
    """
    spread = x.std(axis=0, ddof=1)
    z = (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1.0)
    w, b, last, momentum = np.zeros(z.shape[1]), 0.0, np.zeros(z.shape[1]), 1.0
    rate = 1 / (curvature * (np.linalg.eigvalsh(z.T @ z / len(z)).max() + 1) + reg * (1 - l1))
    at = w
    for _ in range(steps):
        slope = loss_slope(z @ at + b, y) / len(z)
        w = at - rate * (z.T @ slope + reg * (1 - l1) * at)
        w = np.sign(w) * np.maximum(np.abs(w) - rate * reg * l1, 0)
        b -= rate * slope.sum()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        at = w + (momentum - 1) / following * (w - last)
        if np.abs(w - last).max() < 1e-10 and np.abs(slope.sum()) < 1e-8:
            break
        last, momentum = w, following
    return z @ w + b, w


def test_one_feature_closed_form():
    rng = np.random.default_rng(3)
    x = rng.normal(5, 2, 400)
    y = 1.5 * x + rng.normal(0, 1, 400)
    data = np.column_stack([x, y])
    n, mean, m2 = len(x), data.mean(axis=0), (data - data.mean(axis=0)).T @ (data - data.mean(axis=0))
    coef, b = moments.elastic_net_from_moments(n, mean, m2, 0.3, 0.8)
    sx, sy = x.std(ddof=1), y.std(ddof=1)
    # Coordinate descent on one standardised feature has the closed form below.
    g = (m2[0, 0] / n) / sx**2
    r = (m2[0, 1] / n) / (sx * sy)
    lam = 0.3 / sy
    expect = np.sign(r) * max(abs(r) - lam * 0.8, 0) / (g + lam * 0.2) * sy / sx
    assert coef[0] == pytest.approx(expect, rel=1e-12)
    assert b == pytest.approx(mean[1] - expect * mean[0], rel=1e-12)


def test_forecaster_meets_acceptance(spark, usable):
    model = training.fit_forecaster(usable)
    lr = model.stages[-1]
    got = rmse_of(usable, lr.coefficients.toArray(), lr.intercept)
    rows = usable.select(*DEFAULT_SPEC.features, "label").toPandas().to_numpy(float)
    x, y = rows[:, :-1], rows[:, -1]
    scale = y.std(ddof=1)  # the penalty applies to the label in units of its deviation
    scores, _ = penalised_fit(x, (y - y.mean()) / scale, lambda s, t: s - t, 1.0, reg=0.3 / scale)
    exact = np.sqrt(np.mean((scores * scale + y.mean() - y) ** 2))
    persistence = usable.select(F.sqrt(F.avg((F.col("ethylene") - F.col("label")) ** 2))).first()[0]
    assert got <= 1.02 * exact
    assert got < persistence


def test_classifier_meets_acceptance(spark, usable):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    model = training.fit_classifier(usable)
    out = model.transform(usable.withColumn("labelC", F.col("labelC").cast("double")))
    acc = out.select(F.avg((F.col("predicted_class") == F.col("labelC")).cast("double"))).first()[0]
    share = usable.select(F.avg(F.col("labelC").cast("double"))).first()[0]
    auc = BinaryClassificationEvaluator(labelCol="labelC", rawPredictionCol="rawPrediction").evaluate(out)
    assert acc >= max(share, 1 - share)
    rows = usable.select(*DEFAULT_SPEC.features, F.col("labelC").cast("double")).toPandas().to_numpy(float)
    x, y = rows[:, :-1], rows[:, -1]
    scores, _ = penalised_fit(x, y, lambda s, t: 1 / (1 + np.exp(-s)) - t, 0.25)
    ranks = pd.Series(scores).rank().to_numpy()
    exact = (ranks[y == 1].sum() - (y == 1).sum() * ((y == 1).sum() + 1) / 2) / ((y == 1).sum() * (y == 0).sum())
    assert auc >= 0.98 * exact


def test_per_sensor_fits_are_exact(spark, usable):
    fitted = training.fit_per_key(usable).toPandas()
    counts = {r.sensor: r["count"] for r in usable.groupBy("sensor").count().collect()}
    assert set(fitted.sensor) == {s for s, c in counts.items() if c >= training.MIN_SENSOR_ROWS}
    for sensor, group in fitted.groupby("sensor"):
        rows = usable.filter(F.col("sensor") == sensor)
        group = group.sort_values("position")
        assert list(group.feature) == list(DEFAULT_SPEC.features)
        assert int(group.n_rows.iloc[0]) == counts[sensor]
        direct = rmse_of(rows, group.weight.to_numpy(), group.intercept.iloc[0])
        assert direct == pytest.approx(group.rmse.iloc[0], rel=1e-6)


def test_moments_do_not_depend_on_partitioning(spark, usable):
    cols = list(DEFAULT_SPEC.features) + ["label"]
    a = moments.merge_partials(moments.partial_moments(usable.coalesce(1), [], cols).toPandas(), len(cols))
    b = moments.merge_partials(moments.partial_moments(usable.repartition(13), [], cols).toPandas(), len(cols))
    assert a[0] == b[0]
    np.testing.assert_allclose(a[1], b[1], rtol=1e-9)
    np.testing.assert_allclose(a[2], b[2], rtol=1e-6, atol=1e-3)


def test_many_groups_and_partitions_merge_exactly(spark, monkeypatch):
    monkeypatch.setattr(moments, "HELD_GROUPS", 3)
    monkeypatch.setattr(moments, "MERGERS", 4)
    data = spark.range(3000).selectExpr("CAST(id % 11 AS string) AS k", "CAST(id AS double) AS x", "CAST(id * id % 97 AS double) AS y")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        merged = moments.merged_moments(data.repartition(40), ["k"], ["x", "y"]).toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    local = data.toPandas()
    for k, part in merged.groupby("k"):
        n, mean, m2 = moments.merge_partials(part, 2)
        want = local[local.k == k][["x", "y"]].to_numpy()
        assert n == len(want)
        np.testing.assert_allclose(mean, want.mean(axis=0))
        np.testing.assert_allclose(m2, np.cov(want.T) * (n - 1), rtol=1e-9, atol=1e-6)
    assert set(merged.k) == set(local.k)


def test_online_steps_match_the_recurrence():
    x = np.array([[1.0, 0.0], [0.0, 1.0], [1.0, 1.0]])
    y = np.array([1.0, 2.0, 3.0])
    w = gradient_steps(np.zeros(2), x.T @ x, x.T @ y, 3, step=0.1, n_steps=3, tol=0.0)
    np.testing.assert_allclose(w, [0.280749, 0.355032], atol=1e-6)


def test_dot_products(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [4.0, 5.0]), ([], []), ([1.0, None], [1.0, 1.0])], "x array<double>, y array<double>")
    got = [r.dot for r in scoring.with_dot(df, "x", "y").collect()]
    assert got == [14.0, 0.0, None]


def test_saving_twice_fails(spark, usable, scratch):
    model = training.fit_forecaster(usable.limit(500))
    path = scratch + "/m"
    models.save_model(model, path)
    with pytest.raises(Exception):
        models.save_model(model, path)
    again = models.load_model(path).transform(usable.limit(5)).select("prediction").collect()
    first = model.transform(usable.limit(5)).select("prediction").collect()
    assert again == first
    assert models.next_version_path(spark, scratch + "/versions") .endswith("/v1")


def test_backtest_cut_is_exact(spark, usable):
    from sensorcast.operators.quantile import lower_quantile

    ts = sorted(r.ts for r in usable.select("ts").collect())
    k = int(np.ceil(0.8 * len(ts)))
    assert lower_quantile(usable, "ts", 0.8) == ts[k - 1]
    assert lower_quantile(usable, "ts", 0.8, bins=4) == ts[k - 1]


def test_tuning_chooses_the_smallest_error_and_saves_the_model(spark, sf001, scratch):
    path = os.path.join(scratch, "tuned")
    rows = training.tune_forecaster(spark, sf001, model_path=path).collect()
    best = min(rows, key=lambda r: (r.rmse, -r.reg))
    assert [r.reg for r in rows if r.chosen] == [best.reg]
    saved = models.load_model(path).stages[-1]
    assert saved.getRegParam() == best.reg
    usable = features.usable_rows(features.training_table(spark.read.parquet(f"{sf001}/sensor_history.parquet")))
    assert {r.n_train + r.n_test for r in rows} == {usable.count()}
    assert all(r.n_train >= 0.8 * (r.n_train + r.n_test) for r in rows)


def test_tuning_without_later_readings_keeps_the_default(spark, sf001, scratch):
    history = spark.read.parquet(f"{sf001}/sensor_history.parquet")
    history.limit(0).write.parquet(f"{scratch}/sensor_history.parquet")
    rows = training.tune_forecaster(spark, scratch).collect()
    assert [(r.reg, r.chosen, r.n_train, r.rmse, r.persistence_rmse) for r in rows if r.chosen] == [(0.3, True, 0, None, None)]
