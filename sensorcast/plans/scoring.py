"""Jobs applying stored models to the training rows, and their error reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.operators import decode, evaluation, features, labels, live, scoring, stats
from sensorcast.sources.tables import read_table
from sensorcast.spec import DEFAULT_SPEC, SensorSpec

# Stored model ids: 1 and 2 regression versions, 3 classifier, 4 online.
REGRESSION_V1 = 1
REGRESSION_V2 = 2
CLASSIFIER = 3
ONLINE = 4


def stored_model(spark: SparkSession, root: str, model_id: int, spec: SensorSpec = DEFAULT_SPEC) -> scoring.LinearWeights:
    return scoring.load_weights(read_table(spark, root, "model_coefficients"), model_id, spec.features)


def training_rows(spark: SparkSession, root: str, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    return features.training_table(read_table(spark, root, "sensor_history"), spec)


def _scored_rows(spark: SparkSession, root: str, outputs: dict[str, Column], spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Training rows with predictions in place of the 50 features.

    Predictions need a reading and its bucket only, so they are made before the
    label join and that join moves a few columns.
    """
    history = read_table(spark, root, "sensor_history")
    narrow = stats.with_bucket_stats(history, spec).select(
        *spec.keys, spec.time_col, spec.target, *(c.alias(name) for name, c in outputs.items())
    )
    return labels.join_horizon_label(narrow, spec, source=history)


def score_readings(spark: SparkSession, root: str, model_id: int = REGRESSION_V2) -> DataFrame:
    """Forecast of the target 5 s ahead for every training row, by a stored model."""
    model = stored_model(spark, root, model_id)
    scored = _scored_rows(spark, root, {"prediction": scoring.linear_margin(model)})
    return scored.select("sensor", "ts", "ethylene", "label", "prediction")


def classify_readings(spark: SparkSession, root: str, model_id: int = CLASSIFIER) -> DataFrame:
    """Probability that the target 5 s ahead exceeds the threshold, per training row."""
    model = stored_model(spark, root, model_id)
    out = scoring.with_class(_scored_rows(spark, root, {"_margin": scoring.linear_margin(model)}), F.col("_margin"))
    return out.select("sensor", "ts", "labelC", "probability", "predicted_class")


def forecast_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor error of the stored forecaster next to naive persistence."""
    return evaluation.forecast_error_report(score_readings(spark, root))


def classifier_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor accuracy and ROC AUC of the stored classifier."""
    return evaluation.classifier_metrics(classify_readings(spark, root))


def persistence_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Error of predicting the target 5 s ahead by its current value."""
    return evaluation.persistence_baseline(training_rows(spark, root))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor RMSE of the two stored regression versions on the history."""
    v1 = stored_model(spark, root, REGRESSION_V1)
    v2 = stored_model(spark, root, REGRESSION_V2)
    margins = {"prediction_v1": scoring.linear_margin(v1), "prediction_v2": scoring.linear_margin(v2)}
    return evaluation.compare_models(_scored_rows(spark, root, margins))


def latest_predictions(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """The n latest scored training rows of each sensor."""
    order: list[Column] = [
        F.col("ts").desc(),
        F.col("prediction").asc_nulls_last(),
        F.col("label").asc_nulls_last(),
    ]
    top = evaluation.top_n_per_key(score_readings(spark, root), ["sensor"], order, n)
    return top.select("sensor", F.col("rank").cast("int"), "ts", "ethylene", "label", "prediction")


def dot_with_online_weights(spark: SparkSession, root: str, model_id: int = ONLINE) -> DataFrame:
    """Inner product of each labelled example with the stored online weights."""
    weights = list(scoring.load_weights(read_table(spark, root, "model_coefficients"), model_id).weights)
    examples = decode.decode_labelled(read_table(spark, root, "labelled_drops"))
    w = F.array(*[F.lit(x) for x in weights])
    out = scoring.with_dot(examples, "features", w)
    return out.select("file", "line_no", F.size("features").cast("int").alias("n_features"), "dot")


def forecast_alarms(spark: SparkSession, root: str, model_id: int = REGRESSION_V2, gap_s: float = 5.0) -> DataFrame:
    """Live forecasts that the threshold will be exceeded, joined into alarms, and whether each came true."""
    margin = scoring.linear_margin(stored_model(spark, root, model_id))
    predicted = live.predict_records(read_table(spark, root, "sensor_feed"), {"prediction": margin})
    return live.alarms(live.keep_latest(predicted), gap_s)
