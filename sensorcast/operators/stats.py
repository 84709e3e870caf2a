"""Per-group means and sample variances of the channels and the target.

``v<c>`` is the sample variance (divisor n - 1) and ``a<c>`` the mean of
column ``c``, skipping NULLs: a variance is NULL below two values and NaN
propagates. Groups are a series key plus a bucket of event time (history)
or a slice of arrival time (live feed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.functions.time import bucket_of, slice_of
from sensorcast.operators.points import with_region
from sensorcast.spec import DEFAULT_SPEC, SensorSpec


def stat_aggregates(spec: SensorSpec = DEFAULT_SPEC) -> list[Column]:
    """The 34 aggregate expressions, variances first, in feature order."""
    return [F.var_samp(c).alias("v" + c) for c in spec.stat_inputs] + [
        F.avg(c).alias("a" + c) for c in spec.stat_inputs
    ]


def with_bucket(df: DataFrame, spec: SensorSpec = DEFAULT_SPEC, name: str = "bucket") -> DataFrame:
    """Drop rows without time and add the event-time bucket."""
    return df.filter(F.col(spec.time_col).isNotNull()).withColumn(name, bucket_of(F.col(spec.time_col), spec.width))


def group_stats(df: DataFrame, group: list[str], spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per group: the group columns, ``n_rows`` and the 34 statistics.

    A single ``agg`` so Spark computes all 34 in one partial (map-side) and
    one final aggregation; a hot key costs no more than a cold one.
    """
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias("n_rows"), *stat_aggregates(spec))


def attach_group_stats(df: DataFrame, group: list[str], spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Each row plus the 34 statistics of its group, as a window with no order.

    One exchange on the group columns; no join and no second scan. A group
    is one series over one bucket or slice, so it stays small however large
    the table grows.
    """
    w = Window.partitionBy(*group)
    return df.select(
        "*",
        *[F.var_samp(c).over(w).alias("v" + c) for c in spec.stat_inputs],
        *[F.avg(c).over(w).alias("a" + c) for c in spec.stat_inputs],
    )


def bucket_stats(history: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series key and event-time bucket: ``n_rows`` and the 34 statistics."""
    keyed = with_bucket(history, spec)
    return group_stats(keyed, [*spec.keys, "bucket"], spec).select(
        *spec.keys, "bucket", "n_rows", *spec.stat_columns
    )


def region_bucket_stats(history: DataFrame, sites: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Per site region and event-time bucket: ``n_sensors``, ``n_rows`` and the 34 statistics.

    Every reading weighs the same, whichever sensor it comes from. Sensors without a
    region, or not registered, form one group whose region is NULL. Readings without a
    finite time are left out.
    """
    time = F.col(spec.time_col)
    timed = history.filter(F.abs(time) < float("inf"))  # false for NaN, which sorts above infinity
    placed = with_bucket(with_region(timed, sites), spec)
    return placed.groupBy("region", "bucket").agg(
        F.count_distinct(*spec.keys).alias("n_sensors"), F.count(F.lit(1)).alias("n_rows"), *stat_aggregates(spec)
    )


def with_bucket_stats(history: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Each reading with a time plus the statistics of its key and bucket."""
    keyed = with_bucket(history, spec).select(*spec.keys, "bucket", *spec.reading_columns)
    return attach_group_stats(keyed, [*spec.keys, "bucket"], spec)


def batch_stats(df: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Statistics of a whole batch per series key (no key: one row, even when empty)."""
    return df.groupBy(*spec.keys).agg(F.count(F.lit(1)).alias("n_rows"), *stat_aggregates(spec))


def with_batch_stats(df: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Each row plus the statistics of its whole batch (per series key when there are keys).

    With keys this is the keyed window of :func:`attach_group_stats`. Without
    keys the statistics are one row, so they are broadcast to every row by a
    cross join; an empty batch gives no rows.
    """
    if spec.keys:
        return attach_group_stats(df, list(spec.keys), spec)
    one_row = df.agg(*stat_aggregates(spec))
    return df.crossJoin(F.broadcast(one_row))


def with_slice(readings: DataFrame, width_s: int = 5) -> DataFrame:
    """Add the arrival slice ``floor(epoch seconds of broker time / width)``."""
    return readings.withColumn("slice", slice_of(F.col("timestamp"), width_s))


def slice_stats(readings: DataFrame, spec: SensorSpec = DEFAULT_SPEC, width_s: int = 5) -> DataFrame:
    """Per sensor and arrival slice: ``n_rows`` and the 34 statistics.

    A late reading counts in the slice it arrived in, as a scoring job that
    summarises each micro-batch sees it.
    """
    return group_stats(with_slice(readings, width_s), [*spec.keys, "slice"], spec).select(
        *spec.keys, "slice", "n_rows", *spec.stat_columns
    )


def with_slice_stats(readings: DataFrame, spec: SensorSpec = DEFAULT_SPEC, width_s: int = 5) -> DataFrame:
    """Each decoded reading plus the statistics of its sensor over its arrival slice."""
    sliced = with_slice(readings, width_s).select(
        "topic", "partition", "offset", *spec.keys, "slice", *spec.reading_columns
    )
    return attach_group_stats(sliced, [*spec.keys, "slice"], spec)
