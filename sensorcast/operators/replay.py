"""Recorded readings as the broker records that would have carried them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.functions.text import value_text
from sensorcast.functions.time import tick_of
from sensorcast.operators.points import site_regions
from sensorcast.spec import DEFAULT_SPEC, SensorSpec

# Microseconds of the years 1 and 10000, between which broker times lie.
FIRST_US, END_US = -62_135_596_800_000_000, 253_402_300_800_000_000
BLOCK_US = 3_600_000_000


def history_records(history: DataFrame, sites: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """One broker record per reading with a time: topic ``sensor-region``, key ``sensor``, value as sent on the wire.

    A topic has one partition. Its offsets count from 0 in the order of timestamp, key and
    value. They are counted within an hour first, then across hours, so that a topic's
    records never meet in one task. Readings without a sensor have no topic and are left out.
    """
    origin_us = spec.origin_ms * 1000
    tick = tick_of(F.col(spec.time_col), spec.resolution)
    timed = history.withColumn("_tick", tick).filter((F.col("_tick") >= FIRST_US - origin_us) & (F.col("_tick") < END_US - origin_us))
    # One expression for all fields: printing a number takes a large one.
    fields = F.transform(F.array(*spec.reading_columns), lambda v: F.coalesce(value_text(v), F.lit("")))
    region = site_regions(sites).groupBy("sensor").agg(F.min("region").alias("_region"))
    placed = timed.filter(F.col("sensor").isNotNull()).join(region, "sensor", "left").select(
        F.concat_ws("-", "sensor", "_region").alias("topic"),
        F.lit(0).alias("partition"),
        (F.col("_tick") + F.lit(origin_us)).alias("_us"),
        F.col("sensor").alias("key"),
        F.array_join(fields, ",").alias("value"),
    )
    records = placed.withColumn("_block", F.floor(F.col("_us") / F.lit(BLOCK_US)))
    inside = Window.partitionBy("topic", "_block").orderBy("_us", "key", "value")
    earlier = Window.partitionBy("topic").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = records.groupBy("topic", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("topic", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = records.withColumn("_place", F.row_number().over(inside) - 1).join(before, ["topic", "_block"])
    offset = (F.col("_before") + F.col("_place")).cast("bigint").alias("offset")
    return numbered.select("topic", "partition", offset, F.timestamp_micros("_us").alias("timestamp"), "key", "value")
