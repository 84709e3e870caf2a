"""Saving and loading fitted models, and their coefficients as a table."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sensorcast.operators.scoring import LinearWeights

COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
    ]
)


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Persist a fitted pipeline; without ``overwrite`` an existing path is an error."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a pipeline saved with :func:`save_model`; feature order travels with it."""
    return PipelineModel.load(path)


def saved_weights(path: str, features: tuple[str, ...]) -> LinearWeights:
    """The weights of a saved linear pipeline, to score with as with a stored model."""
    last = load_model(path).stages[-1]
    return LinearWeights(tuple(features), tuple(float(w) for w in last.coefficients.toArray()), float(last.intercept))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def next_version_path(spark: SparkSession, base: str) -> str:
    """``<base>/v<k>`` for the smallest k above every existing version folder.

    Works on any Hadoop file system, so it is the same on HDFS, object
    stores and local disks.
    """
    fs, hpath = _fs(spark, base)
    latest = 0
    if fs.exists(hpath):
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                latest = max(latest, int(name[1:]))
    return f"{base.rstrip('/')}/v{latest + 1}"


def coefficients_frame(
    spark: SparkSession, features: tuple[str, ...] | list[str], weights, intercept: float
) -> DataFrame:
    """A fitted linear model as rows (feature, position, weight, intercept)."""
    rows = [(f, i, float(w), float(intercept)) for i, (f, w) in enumerate(zip(features, weights))]
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)
