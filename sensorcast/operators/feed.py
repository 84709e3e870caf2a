"""Reports and merges over the live reading feed (broker records)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.time import epoch_seconds, tick_of
from sensorcast.operators.decode import decodes
from sensorcast.operators.evaluation import top_n_per_key
from sensorcast.spec import DEFAULT_SPEC, SensorSpec


def feed_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, counts and broker time range.

    Used to check that a landing run and its restarts covered every offset.
    """
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum(F.col("key").isNull().cast("long")).alias("n_null_key"),
        F.sum(F.col("value").isNull().cast("long")).alias("n_null_value"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.sum(F.coalesce(decodes(), F.lit(False)).cast("long")).alias("n_decoded"),
    )


def feed_duplicates(records: DataFrame) -> DataFrame:
    """Values a topic partition holds more than once, under different offsets.

    One row per (topic, partition, value) seen at least twice: the first and
    last offset holding it and the number of records. Grouping aggregates
    partially before the shuffle, so a value repeated many times costs one
    row per task.
    """
    return (
        records.filter(F.col("value").isNotNull())
        .groupBy("topic", "partition", "value")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("n_records"),
        )
        .filter(F.col("n_records") >= 2)
        .select("topic", "partition", "first_offset", "last_offset", "n_records")
    )


def feed_lateness(readings: DataFrame, lateness_s: float = 10.0, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Arrival delay of each decoded reading: broker time minus event time, in seconds."""
    event_s = F.lit(spec.origin_ms / 1000.0) + F.col(spec.time_col)
    delay = epoch_seconds(F.col("timestamp")) - event_s
    return readings.select(
        "topic",
        "partition",
        "offset",
        "sensor",
        spec.time_col,
        delay.alias("delay_s"),
        (delay > F.lit(float(lateness_s))).alias("late"),
    )


def latest_readings(readings: DataFrame, n: int = 1, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Per sensor (NULL its own group) the n readings with the largest time."""
    order = [
        F.col(spec.time_col).desc_nulls_last(),
        F.col("timestamp").desc(),
        F.col("offset").desc(),
        F.col("topic").desc(),
        F.col("partition").desc(),
    ]
    top = top_n_per_key(readings, ["sensor"], order, n)
    return top.select("sensor", F.col("rank").cast("int"), spec.time_col, spec.target, "offset")


def current_readings(readings: DataFrame, spec: SensorSpec = DEFAULT_SPEC, keep_timestamp: bool = False) -> DataFrame:
    """One reading per (sensor, whole tick): the latest arrival wins.

    NaN, Infinity and -Infinity have no tick and are three times of their own.

    Latest is the highest (broker time, offset, topic, partition); a ``max``
    over that struct is associative and commutative, so merging batches
    in any grouping gives the same table.
    """
    cols = list(spec.reading_columns)
    keyed = readings.filter(F.col("sensor").isNotNull()).withColumn(
        "_tick", tick_of(F.col(spec.time_col), spec.resolution)
    ).withColumn("_odd_time", F.when(F.col("_tick").isNull(), F.col(spec.time_col)))
    best = F.max(F.struct("timestamp", "offset", "topic", "partition", *cols)).alias("_best")
    extra = ["_best.timestamp"] if keep_timestamp else []
    return keyed.groupBy("sensor", "_tick", "_odd_time").agg(best).select(
        "sensor", *[F.col(f"_best.{c}").alias(c) for c in cols], "_best.topic", "_best.partition", "_best.offset", *extra
    )


def sensor_coverage(history: DataFrame, readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Sensor ids seen in history, the decoded feed and the site register, reconciled.

    Three per-sensor summaries, full outer joined on the id; each side has
    one row per sensor, so the joins grow with sensors, not readings.
    """
    h = history.groupBy("sensor").agg(F.count(F.lit(1)).alias("history_rows"))
    f = readings.filter(F.col("sensor").isNotNull()).groupBy("sensor").agg(F.count(F.lit(1)).alias("feed_records"))
    s = sites.select("sensor").distinct().withColumn("_site", F.lit(True))
    joined = h.join(f, "sensor", "full_outer").join(s, "sensor", "full_outer")
    return joined.select(
        "sensor",
        F.col("history_rows").isNotNull().alias("in_history"),
        F.col("feed_records").isNotNull().alias("in_feed"),
        F.col("_site").isNotNull().alias("in_sites"),
        F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows"),
        F.coalesce("feed_records", F.lit(0)).cast("bigint").alias("feed_records"),
    )
