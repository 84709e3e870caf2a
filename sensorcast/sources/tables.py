"""Schemas of the project's tables and a reader that applies them.

Reading with a declared schema skips inference and prunes columns at the
Parquet scan; a later ``select`` narrows ``ReadSchema`` further.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sensorcast.spec import CHANNELS

_D = T.DoubleType()

SCHEMAS: dict[str, T.StructType] = {
    "sensor_history": T.StructType(
        [T.StructField("sensor", T.StringType()), T.StructField("ts", _D), T.StructField("ethylene", _D)]
        + [T.StructField(c, _D) for c in CHANNELS]
    ),
    "sensor_feed": T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("key", T.StringType()),
            T.StructField("value", T.StringType()),
        ]
    ),
    "labelled_drops": T.StructType(
        [
            T.StructField("file", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("modified_at", T.TimestampType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "metric_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("source", T.StringType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "put_receipts": T.StructType(
        [
            T.StructField("receipt_id", T.LongType()),
            T.StructField("batch_id", T.LongType()),
            T.StructField("shard", T.StringType()),
            T.StructField("chunk", T.IntegerType()),
            T.StructField("attempt", T.IntegerType()),
            T.StructField("endpoint", T.StringType()),
            T.StructField("n_points", T.IntegerType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("reply", T.StringType()),
            T.StructField("sent_at", T.TimestampType()),
        ]
    ),
    "sensor_sites": T.StructType(
        [
            T.StructField("sensor", T.StringType()),
            T.StructField("region", T.StringType()),
            T.StructField("site", T.StringType()),
            T.StructField("commissioned_at", T.TimestampType()),
            T.StructField("decommissioned_at", T.TimestampType()),
            T.StructField("extra_tags", T.ArrayType(T.StringType())),
            T.StructField("channels", T.IntegerType()),
        ]
    ),
    "model_coefficients": T.StructType(
        [
            T.StructField("model_id", T.LongType()),
            T.StructField("model", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("version", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("weight", _D),
            T.StructField("intercept", _D),
            T.StructField("trained_at", T.TimestampType()),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the project's Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a table or micro-batch to SQL under ``name`` (a session-scoped view)."""
    df.createOrReplaceTempView(name)
    return df
