"""Training jobs: the global forecaster and classifier, backtests and per-sensor fits.

The forecaster uses Spark ML's normal-equation
solver: one distributed pass builds the 51 x 51 Gram matrix and the
elastic-net problem is then solved on it, instead of one pass over the
data per optimiser iteration. Per-sensor fits use the same idea through
grouped moments (:mod:`sensorcast.operators.moments`), so every sensor is
fitted in one job without a loop over sensors.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.operators import decode, feed, features, logistic, moments, quantile, scoring
from sensorcast.session import run_dir, ship_package
from sensorcast.streaming.runtime import read_back
from sensorcast.plans.scoring import REGRESSION_V2, stored_model
from sensorcast.sources import models
from sensorcast.sources.history import read_history_csv
from sensorcast.sources.tables import read_table
from sensorcast.spec import DEFAULT_SPEC, SensorSpec

# Elastic-net settings of the forecaster and classifier.
MAX_ITER = 100
REG_PARAM = 0.3
L1_RATIO = 0.8
# Sensors with fewer usable rows get no model of their own.
MIN_SENSOR_ROWS = 100


def regression_pipeline(spec: SensorSpec = DEFAULT_SPEC, reg: float = REG_PARAM) -> Pipeline:
    """Assembler plus elastic-net linear regression, predicting ``label``."""
    assembler = VectorAssembler(inputCols=list(spec.features), outputCol="features")
    lr = LinearRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=MAX_ITER,
        regParam=reg,
        elasticNetParam=L1_RATIO,
        solver="normal",
    )
    return Pipeline(stages=[assembler, lr])


def classifier_model(spark: SparkSession, weights: np.ndarray, intercept: float, spec: SensorSpec = DEFAULT_SPEC) -> PipelineModel:
    """Assembler plus a logistic model with these weights, predicting ``predicted_class``.

    Spark ML makes such a model from given weights in the JVM only.
    """
    sc = spark.sparkContext
    assembler = VectorAssembler(inputCols=list(spec.features), outputCol="features")
    make = sc._jvm.org.apache.spark.ml.classification.LogisticRegressionModel
    model = LogisticRegressionModel(make(f"logistic_{uuid.uuid4().hex[:12]}", _py2java(sc, Vectors.dense(weights)), float(intercept)))
    return PipelineModel(stages=[assembler, model.setFeaturesCol("features").setPredictionCol("predicted_class")])


def fit_forecaster(training: DataFrame, spec: SensorSpec = DEFAULT_SPEC, reg: float = REG_PARAM) -> PipelineModel:
    """Fit the forecaster on usable training rows (repeats count repeatedly).

    No line has a finite distance from an infinite label, so rows with one are left out.
    """
    rows = features.usable_rows(training, spec).filter(F.abs("label") < float("inf")).select(*spec.features, F.col("label").cast("double"))
    return regression_pipeline(spec, reg).fit(rows)


def fit_classifier(training: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> PipelineModel:
    """Fit the elastic-net classifier of ``labelC`` on usable training rows, in about ten passes over them."""
    rows = features.usable_rows(training, spec).select(*spec.features, F.col("labelC").cast("double")).persist()
    try:
        weights, intercept, _ = logistic.fit_logistic(rows, list(spec.features), "labelC", REG_PARAM, L1_RATIO, MAX_ITER)
    finally:
        rows.unpersist()
    return classifier_model(training.sparkSession, weights, intercept, spec)


def model_coefficients(spark: SparkSession, model: PipelineModel, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """(feature, position, weight, intercept) of a fitted linear pipeline."""
    last = model.stages[-1]
    return models.coefficients_frame(spark, spec.features, last.coefficients.toArray(), last.intercept)


def _training(spark: SparkSession, root: str, spec: SensorSpec) -> DataFrame:
    return features.training_table(read_table(spark, root, "sensor_history"), spec)


def train_forecaster(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit the forecaster on the history, save it, and return its coefficients.

    Saving over an existing model fails. Without ``model_path`` the model
    goes to a fresh folder under the session's checkpoint folder.
    """
    model = fit_forecaster(_training(spark, root, DEFAULT_SPEC))
    models.save_model(model, model_path or run_dir(spark, "forecaster"))
    return model_coefficients(spark, model)


def train_classifier(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit the threshold classifier on the history, save it, and return its coefficients."""
    model = fit_classifier(_training(spark, root, DEFAULT_SPEC))
    models.save_model(model, model_path or run_dir(spark, "classifier"))
    return model_coefficients(spark, model)


def train_from_csv(spark: SparkSession, exports: str, forecaster_path: str, classifier_path: str) -> None:
    """Fit both models on a folder of CSV exports and save them. Saving over a model fails."""
    usable = features.usable_rows(features.training_table(read_history_csv(spark, exports))).persist()
    try:
        models.save_model(fit_forecaster(usable), forecaster_path)
        models.save_model(fit_classifier(usable), classifier_path)
    finally:
        usable.unpersist()


def backtest_forecaster(spark: SparkSession, root: str, share: float = 0.8) -> DataFrame:
    """Fit on the earliest ``share`` of usable rows by time, report per-sensor test error.

    The cut is the smallest time with at least that share of usable rows at
    or before it, found exactly by histogram refinement.
    """
    spec = DEFAULT_SPEC
    usable = features.usable_rows(_training(spark, root, spec), spec).persist()
    try:
        cut = quantile.lower_quantile(usable, spec.time_col, share)
        train = usable.filter(F.col(spec.time_col) <= F.lit(cut))
        test = usable.filter(F.col(spec.time_col) > F.lit(cut))
        model = fit_forecaster(train, spec)
        predicted = model.transform(test)
        err = F.col("prediction") - F.col("label")
        pers = F.col(spec.target) - F.col("label")
        report = predicted.groupBy(*spec.keys).agg(
            F.count(F.lit(1)).alias("n_test"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
            F.sqrt(F.avg(pers * pers)).alias("persistence_rmse"),
        )
        return _materialise(spark, report)
    finally:
        usable.unpersist()


def tune_forecaster(
    spark: SparkSession, root: str, regs: tuple[float, ...] = (0.1, 0.3, 1.0, 3.0), share: float = 0.8, model_path: str | None = None
) -> DataFrame:
    """Choose the regularisation by the error on later readings, then fit on all rows and save.

    The earliest ``share`` of usable rows trains. One row per strength tried, with
    its error; ``chosen`` marks the smallest, the stronger one of equals. Without test
    rows the errors are NULL and the default strength is chosen; without usable rows
    no model is saved.
    """
    spec = DEFAULT_SPEC
    usable = features.usable_rows(_training(spark, root, spec), spec).persist()
    try:
        cut = quantile.lower_quantile(usable, spec.time_col, share)
        train, test = usable.filter(F.col(spec.time_col) <= F.lit(cut)), usable.filter(F.col(spec.time_col) > F.lit(cut))
        rmse = lambda c: F.sqrt(F.avg((F.col(c) - F.col("label")) ** 2))
        n_train = train.count()
        n_test, persistence = test.agg(F.count(F.lit(1)), rmse(spec.target)).first()
        errors = {reg: fit_forecaster(train, spec, reg).transform(test).agg(rmse("prediction")).first()[0] if n_test else None for reg in regs}
        chosen = min(regs, key=lambda reg: (errors[reg], -reg)) if n_test else REG_PARAM
        if n_train:
            models.save_model(fit_forecaster(usable, spec, chosen), model_path or run_dir(spark, "tuned-forecaster"))
    finally:
        usable.unpersist()
    rows = [(reg, n_train, n_test, errors[reg], persistence, reg == chosen) for reg in regs]
    return spark.createDataFrame(rows, "reg double, n_train long, n_test long, rmse double, persistence_rmse double, chosen boolean")


def _materialise(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write a small result under the checkpoint folder and read it back, cutting lineage."""
    path = run_dir(spark, "result")
    df.write.parquet(path)
    return read_back(spark, path, df.schema)


PER_SENSOR_SCHEMA = T.StructType(
    [
        T.StructField("sensor", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("rmse", T.DoubleType()),
    ]
)


def fit_per_key(usable: DataFrame, spec: SensorSpec = DEFAULT_SPEC, min_rows: int = MIN_SENSOR_ROWS) -> DataFrame:
    """One elastic-net forecaster per series key, all in one job.

    Moments of (features, label) are summed per partition and merged per key
    in two steps; each key's solve then runs on a 51 x 51 matrix.
    """
    names = list(spec.features)
    cols = names + ["label"]
    p = len(cols)
    partials = moments.merged_moments(usable, list(spec.keys), cols)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        n, mean, m2 = moments.merge_partials(pdf, p)
        if n < min_rows:
            return pd.DataFrame(columns=[f.name for f in PER_SENSOR_SCHEMA.fields])
        coef, b = moments.elastic_net_from_moments(n, mean, m2, REG_PARAM, L1_RATIO)
        rmse = moments.rmse_from_moments(n, mean, m2, coef, b)
        key = pdf[spec.keys[0]].iloc[0]
        return pd.DataFrame(
            {
                "sensor": key,
                "position": np.arange(len(names), dtype=np.int32),
                "feature": names,
                "weight": coef,
                "intercept": b,
                "n_rows": np.int64(n),
                "rmse": rmse,
            }
        )

    # The partials are small but each group's solve is real work: spread the
    # groups over a fixed number of tasks (one per core) so the solves run in
    # parallel; grouping then reuses this partitioning.
    slots = usable.sparkSession.sparkContext.defaultParallelism
    spread_out = partials.repartition(slots, *spec.keys)
    return spread_out.groupBy(*spec.keys).applyInPandas(solve, PER_SENSOR_SCHEMA)


def per_sensor_forecasters(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit and save one forecaster per sensor; one row per sensor and feature.

    The coefficient table is written partitioned by sensor, so each
    sensor's folder is that sensor's model.
    """
    spec = DEFAULT_SPEC
    ship_package(spark)
    usable = features.usable_rows(_training(spark, root, spec), spec)
    fitted = fit_per_key(usable, spec)
    path = model_path or run_dir(spark, "per-sensor-forecasters")
    fitted.write.mode("errorifexists").partitionBy("sensor").parquet(path)
    return read_back(spark, path, PER_SENSOR_SCHEMA)


def retrain_from_feed(spark: SparkSession, root: str, model_base: str | None = None) -> DataFrame:
    """Retrain the forecaster on live readings landed from the feed.

    Repeated records are removed by keeping one reading per (sensor, time),
    the latest arrival; readings without a sensor are skipped. The model is
    saved as the next version under ``model_base``.
    """
    readings = decode.decode_feed(read_table(spark, root, "sensor_feed"))
    hist = feed.current_readings(readings).select("sensor", *DEFAULT_SPEC.reading_columns)
    model = fit_forecaster(features.training_table(hist, DEFAULT_SPEC))
    base = model_base or run_dir(spark, "forecaster-versions")
    models.save_model(model, models.next_version_path(spark, base))
    return model_coefficients(spark, model)


def promote_forecaster(spark: SparkSession, root: str, model_base: str | None = None, incumbent_id: int = REGRESSION_V2) -> DataFrame:
    """Fit a forecaster on the history and put it into service if it beats the stored one on live readings.

    One row per model, with its error on the same rows: the candidate, the incumbent, and
    ``persistence``, which predicts no change. A chosen candidate is saved as the next version
    under ``model_base``; otherwise nothing is saved.
    """
    spec = DEFAULT_SPEC
    model = fit_forecaster(_training(spark, root, spec))
    last = model.stages[-1]
    candidate = scoring.LinearWeights(spec.features, tuple(float(w) for w in last.coefficients.toArray()), float(last.intercept))
    live = feed.current_readings(decode.decode_feed(read_table(spark, root, "sensor_feed"))).select("sensor", *spec.reading_columns)
    rows = features.training_table(live.filter(F.abs(F.col(spec.time_col)) < float("inf")), spec)
    finite = " AND ".join(f"abs({features.quoted(c)}) < double('infinity')" for c in (*spec.features, "label", spec.target))
    forecasts = {
        "candidate": scoring.linear_margin(candidate),
        "incumbent": scoring.linear_margin(stored_model(spark, root, incumbent_id, spec)),
        "persistence": F.col(spec.target),
    }
    errors = rows.filter(finite).select(*[(c - F.col("label")).alias(name) for name, c in forecasts.items()])
    found = errors.agg(F.count(F.lit(1)).alias("n"), *[F.sqrt(F.avg(F.col(c) * F.col(c))).alias(c) for c in forecasts]).first()
    chosen = "candidate" if found["n"] and found["candidate"] < found["incumbent"] else "incumbent"
    if chosen == "candidate":
        models.save_model(model, models.next_version_path(spark, model_base or run_dir(spark, "forecaster-versions")))
    return spark.createDataFrame([(name, found["n"], found[name], name == chosen) for name in forecasts], "model string, n long, rmse double, chosen boolean")


__all__ = [
    "train_forecaster",
    "train_classifier",
    "train_from_csv",
    "backtest_forecaster",
    "tune_forecaster",
    "per_sensor_forecasters",
    "retrain_from_feed",
    "promote_forecaster",
]
