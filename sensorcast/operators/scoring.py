"""Applying stored linear models: forecasts, class probabilities, dot products.

A stored model is a coefficient table with one row per feature. Its size
is bounded by the feature count, which :func:`load_weights` checks before
the weights become literals of the scoring expression: scoring is then
plain arithmetic inside whole-stage codegen, with no join and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.operators.features import quoted, usable_sql


MAX_WEIGHTS = 10_000


@dataclass(frozen=True)
class LinearWeights:
    """Coefficients by feature name, in feature order, and an intercept."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float


def load_weights(coefficients: DataFrame, model_id: int, features: tuple[str, ...] | None = None) -> LinearWeights:
    """Fetch one stored model's weights ordered by position.

    Repeated coefficient rows are copies and count once. The model must
    hold exactly one weight per position 0..n-1; with ``features`` given,
    n must equal their number. Weights become literals of an expression, so a
    model of over ``MAX_WEIGHTS`` is refused before any row reaches the driver.
    """
    rows = (
        coefficients.filter(F.col("model_id") == F.lit(model_id))
        .select("position", "feature", "weight", "intercept")
        .dropDuplicates(["position"])
    )
    size, most = rows.count(), len(features) if features is not None else MAX_WEIGHTS
    if size > most:
        raise ValueError(f"model {model_id} has {size} weights, expected {'' if features is not None else 'at most '}{most}")
    rows = rows.orderBy("position").collect()
    if not rows:
        raise ValueError(f"model {model_id} has no coefficients")
    positions = [r["position"] for r in rows]
    if positions != list(range(len(rows))):
        raise ValueError(f"model {model_id} has gaps in its positions")
    if features is not None and len(rows) != len(features):
        raise ValueError(f"model {model_id} has {len(rows)} weights, expected {len(features)}")
    names = tuple(features) if features is not None else tuple(r["feature"] for r in rows)
    return LinearWeights(names, tuple(float(r["weight"]) for r in rows), float(rows[0]["intercept"] or 0.0))


def double_sql(value: float) -> str:
    """An exact double literal: the shortest text that reads back as ``value``."""
    return f"CAST('{value!r}' AS DOUBLE)"


def linear_margin(model: LinearWeights) -> Column:
    """``intercept + sum(weight * feature)``, summed in feature order; NULL when any feature is NULL or NaN.

    Built as one SQL expression (one call into the JVM) with exact double
    literals; Spark folds the casts into constants.
    """
    total = double_sql(model.intercept)
    for name, w in zip(model.features, model.weights):
        total = f"({total} + {double_sql(w)} * {quoted(name)})"
    return F.expr(f"CASE WHEN {usable_sql(model.features)} THEN {total} END")


def score(df: DataFrame, model: LinearWeights, output: str = "prediction") -> DataFrame:
    """Add the linear forecast, unclipped (it may be negative)."""
    return df.withColumn(output, linear_margin(model))


def classify(df: DataFrame, model: LinearWeights, threshold: float = 0.5) -> DataFrame:
    """Add ``probability = 1 / (1 + exp(-margin))`` and ``predicted_class``."""
    return with_class(df, linear_margin(model), threshold)


def with_class(df: DataFrame, margin: Column, threshold: float = 0.5) -> DataFrame:
    """:func:`classify` for a margin that is already worked out."""
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return df.withColumn("probability", prob).withColumn(
        "predicted_class", F.when(F.col("probability").isNotNull(), (F.col("probability") > threshold).cast("int"))
    )


def with_dot(df: DataFrame, x: str, y: Column | str, output: str = "dot") -> DataFrame:
    """Inner product of two array columns over their common length.

    The longer array is cut to the shorter; two empty arrays give 0; NULL
    or NaN members propagate.
    """
    xc = F.col(x)
    yc = F.col(y) if isinstance(y, str) else y
    n = F.least(F.size(xc), F.size(yc))
    pairs = F.zip_with(F.slice(xc, 1, n), F.slice(yc, 1, n), lambda a, b: a * b)
    return df.withColumn(output, F.aggregate(pairs, F.lit(0.0), lambda acc, v: acc + v))
