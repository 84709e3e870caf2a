"""Newton steps against proximal gradient steps on small made-up rows."""

import numpy as np
import pytest

from sensorcast.operators import logistic
from tests.test_models import penalised_fit


def table(spark, x, y):
    columns = [f"x{i}" for i in range(x.shape[1])]
    return spark.createDataFrame([tuple(map(float, row)) for row in np.column_stack([x, y])], [*columns, "y"]).repartition(5), columns


@pytest.mark.parametrize("reg", [0.3, 0.03, 0.002])
def test_newton_steps_reach_the_minimum_in_few_passes(spark, reg):
    r = np.random.default_rng(1)
    x = r.normal(size=(600, 6)) * [1, 10, 0.1, 1, 1, 0] + [0, 100, 0, 5, 0, 3]  # the last one is constant
    y = (r.random(600) < 1 / (1 + np.exp(-(3 * x[:, 0] + 0.3 * (x[:, 1] - 100) + 1)))).astype(float)
    rows, names = table(spark, x, y)
    w, b, passes = logistic.fit_logistic(rows.cache(), names, "y", reg, 0.8)
    scores, exact = penalised_fit(x, y, lambda s, t: 1 / (1 + np.exp(-s)) - t, 0.25, reg=reg)
    np.testing.assert_allclose(x @ w + b, scores, atol=1e-3)
    assert passes <= 12 and w[5] == 0
    assert [v != 0 for v in w] == [abs(v) > 1e-7 for v in exact]


def test_equal_labels_and_no_rows(spark):
    rows, names = table(spark, np.arange(6.0).reshape(3, 2), np.ones(3))
    w, b, _ = logistic.fit_logistic(rows, names, "y", 0.3, 0.8)
    assert not w.any() and b == float("inf")
    with pytest.raises(ValueError):
        logistic.fit_logistic(rows.limit(0), names, "y", 0.3, 0.8)
