"""Live predictions, the readings that later confirm or refute them, and alarms made of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.time import tick_of
from sensorcast.operators import decode, stats
from sensorcast.spec import DEFAULT_SPEC, SensorSpec

ARRIVAL = ("timestamp", "offset", "topic", "partition")  # a later arrival replaces an earlier one


def predict_records(records: DataFrame, outputs: dict[str, Column], spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Decoded readings with a sensor and a finite time, and ``outputs`` worked out from them and their slice's statistics."""
    sliced = stats.attach_group_stats(stats.with_slice(decode.decode_feed(records)), [*spec.keys, "slice"], spec)
    timed = sliced.filter(F.col("sensor").isNotNull() & (F.abs(F.col(spec.time_col)) < float("inf")))
    return timed.select("sensor", *ARRIVAL, spec.time_col, spec.target, *[c.alias(name) for name, c in outputs.items()])


def keep_latest(predicted: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per sensor and time, that of the latest arrival; can be applied to parts first."""
    kept = [c for c in predicted.columns if c not in ("sensor", *ARRIVAL)]
    tick = tick_of(F.col(spec.time_col), spec.resolution)
    latest = predicted.withColumn("tick", tick).filter(F.col("tick").isNotNull())
    latest = latest.groupBy("sensor", "tick").agg(F.max(F.struct(*ARRIVAL, *kept)).alias("_latest"))
    return latest.select("sensor", *[F.col(f"_latest.{c}").alias(c) for c in (*ARRIVAL, *kept)])


def with_outcome(latest: DataFrame, how: str, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Each prediction with ``later_ts`` and ``outcome``: time and target of the reading it was about."""
    tick = tick_of(F.col(spec.time_col), spec.resolution)
    later = latest.select("sensor", (tick - F.lit(spec.horizon_ticks)).alias("_tick"), F.col(spec.time_col).alias("later_ts"), F.col(spec.target).alias("outcome"))
    return latest.withColumn("_tick", tick).join(later, ["sensor", "_tick"], how).drop("_tick")


def accuracy_per_minute(latest: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Error of the predictions whose reading has arrived, per sensor and minute of that reading."""
    pairs = with_outcome(latest, "inner", spec)
    for c in ("prediction", spec.target, "outcome"):
        pairs = pairs.filter(F.abs(F.col(c)) < float("inf"))
    error, unchanged = F.col("prediction") - F.col("outcome"), F.col(spec.target) - F.col("outcome")
    return pairs.groupBy("sensor", F.floor(F.col("later_ts") / 60).cast("bigint").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.sqrt(F.avg(unchanged * unchanged)).alias("persistence_rmse"),
        F.avg(error).alias("bias"),
    )


def alarms(latest: DataFrame, gap_s: float = 5.0, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Warnings of a sensor that are less than ``gap_s`` apart joined into one alarm.

    A warning is a reading whose ``prediction`` is above the threshold. Per alarm: the times of the
    first and last warning, their number, the highest forecast, how many could be checked against
    the reading they were about, how many of these were above the threshold, and the time of
    the first one that was. ``came_true`` is NULL if no such reading has arrived.
    """
    tick = tick_of(F.col(spec.time_col), spec.resolution)
    warned = with_outcome(latest, "left", spec).filter((F.col("prediction") > spec.threshold) & ~F.isnan("prediction") & (F.abs(tick) < F.lit(1 << 62)))
    at = F.timestamp_micros(tick + F.lit(spec.origin_ms * 1000))
    known = F.col("outcome").isNotNull() & ~F.isnan("outcome")
    above = known & (F.col("outcome") > spec.threshold)
    joined = warned.withColumn("_at", at).groupBy("sensor", F.session_window("_at", f"{int(gap_s * 1000)} milliseconds")).agg(
        F.min(spec.time_col).alias("start_ts"),
        F.max(spec.time_col).alias("end_ts"),
        F.count(F.lit(1)).alias("n_warnings"),
        F.max("prediction").alias("peak_prediction"),
        F.count_if(known).alias("n_checked"),
        F.count_if(above).alias("n_true"),
        F.min(F.when(above, F.col("later_ts"))).alias("first_above_ts"),
    )
    return joined.drop("session_window").withColumn("came_true", F.when(F.col("n_checked") > 0, F.col("n_true") > 0))
