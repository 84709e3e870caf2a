"""Labels a fixed horizon ahead, by an exact equi-join on whole ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.time import tick_of
from sensorcast.spec import DEFAULT_SPEC, SensorSpec


def threshold_label(label: Column, threshold: float = DEFAULT_SPEC.threshold) -> Column:
    """1 when the label is strictly above the threshold, else 0 (NULL gives 0, NaN 1)."""
    return F.when(label > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def future_targets(df: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """The narrow label side: key, the tick a label belongs to, and the target.

    A reading at tick t labels the reading at t - horizon, so the join key
    is shifted here and the wide side joins on its own tick. Only three
    columns cross the shuffle.
    """
    return df.filter(F.col(spec.time_col).isNotNull()).select(
        *spec.keys,
        (tick_of(F.col(spec.time_col), spec.resolution) - F.lit(spec.horizon_ticks)).alias("_tick"),
        F.col(spec.target).alias("label"),
    )


def join_label_in_bucket(df: DataFrame, source: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """As :func:`join_horizon_label`, for rows that lie together by key and ``bucket`` already.

    Each label goes to the bucket of the reading it belongs to, so the join can keep the
    rows where their bucket statistics were computed and shuffles the narrow labels only.
    Spark does so with ``spark.sql.requireAllClusterKeysForCoPartition`` off; otherwise it
    shuffles both sides, with the same result. A label on a bucket's first tick goes to the
    bucket before as well: a time just below the border is rounded up to that tick.
    """
    width = int(round(spec.width * spec.resolution))
    bucket = F.floor(F.col("_tick") / F.lit(width)).cast("bigint")
    border = F.pmod(F.col("_tick"), F.lit(width)) == 0
    labels = future_targets(source, spec).withColumn("bucket", F.explode(F.when(border, F.array(bucket, bucket - 1)).otherwise(F.array(bucket))))
    rows = df.withColumn("_tick", tick_of(F.col(spec.time_col), spec.resolution))
    joined = rows.join(labels, [*spec.keys, "bucket", "_tick"], "inner").drop("_tick")
    return joined.withColumn("labelC", threshold_label(F.col("label"), spec.threshold))


def join_horizon_label(df: DataFrame, spec: SensorSpec = DEFAULT_SPEC, source: DataFrame | None = None) -> DataFrame:
    """Inner equi-join giving each row the target its key measured exactly ``horizon`` later.

    Rows with no reading at that instant drop out and repeated readings
    multiply, as an equi-join does. ``source`` supplies the future readings
    (default ``df`` itself). Adds ``label`` and ``labelC``.
    """
    source = df if source is None else source
    left = df.filter(F.col(spec.time_col).isNotNull()).withColumn(
        "_tick", tick_of(F.col(spec.time_col), spec.resolution)
    )
    joined = left.join(future_targets(source, spec), [*spec.keys, "_tick"], "inner").drop("_tick")
    return joined.withColumn("labelC", threshold_label(F.col("label"), spec.threshold))


def horizon_labels(history: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """(key, ts, target, label, labelC) for every reading with a partner ``horizon`` later."""
    narrow = history.select(*spec.keys, spec.time_col, spec.target)
    return join_horizon_label(narrow, spec).select(
        *spec.keys, spec.time_col, spec.target, "label", "labelC"
    )
