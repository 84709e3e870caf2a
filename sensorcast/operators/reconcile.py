"""Recorded points against the points that a time-series database has received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.time import stamp_ms
from sensorcast.operators.points import site_regions, to_points
from sensorcast.spec import DEFAULT_SPEC, SensorSpec


def recorded_instants(readings: DataFrame, received: DataFrame, sites: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per sensor and point time: the recorded values and the metrics ``received`` for it.

    ``received`` holds decoded points. Both sides are brought down to one row per instant
    before they are joined, not one per point. Readings whose time has no timestamp are left out.
    Of different values for one instant the smallest is taken.
    """
    metrics = [spec.target, *spec.channels]
    stamped = readings.withColumn("timestamp", stamp_ms(F.col(spec.time_col), spec.origin_ms, -spec.horizon))
    timed = stamped.filter((F.abs(F.col(spec.time_col)) < float("inf")) & F.col("timestamp").isNotNull())
    recorded = timed.groupBy("sensor", "timestamp").agg(*[F.min(F.when(~F.isnan(c), F.col(c))).alias(c) for c in metrics])
    known = received.select(F.col("tags").getItem("SENSOR").alias("sensor"), "timestamp", "metric").filter(F.col("metric").isin(metrics))
    arrived = known.groupBy("sensor", "timestamp").agg(F.collect_set("metric").alias("received"))
    regions = site_regions(sites).groupBy("sensor").agg(F.min("region").alias("region"))
    return recorded.join(arrived, ["sensor", "timestamp"], "left").join(regions, "sensor", "left")


def recorded_points(instants: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """The recorded points (sensor, region, metric, timestamp, value), each with ``is_received``."""
    points = to_points(instants, [spec.target, *spec.channels], ["sensor", "region", "timestamp", "received"]).filter(F.col("value").isNotNull())
    return points.withColumn("is_received", F.coalesce(F.array_contains("received", F.col("metric")), F.lit(False))).drop("received")


def missing_report(points: DataFrame) -> DataFrame:
    """Per sensor and metric, how many recorded points there are, how many arrived, and when the others were."""
    lost = F.when(~F.col("is_received"), F.col("timestamp"))
    return points.groupBy("sensor", "metric").agg(
        F.count(F.lit(1)).alias("n_recorded"),
        F.count_if("is_received").alias("n_received"),
        F.count(lost).alias("n_missing"),
        F.min(lost).alias("first_missing_ms"),
        F.max(lost).alias("last_missing_ms"),
    )
