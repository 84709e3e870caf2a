"""Repairing recorded history: conflicts settled, faulty values replaced from their neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.operators.quality import GLITCH_HIGH, GLITCH_LOW
from sensorcast.spec import DEFAULT_SPEC, SensorSpec

# Seconds of a sensor's readings that are repaired, and so held in memory, together.
REPAIR_BLOCK_S = 300.0


def sound(name: str, spec: SensorSpec = DEFAULT_SPEC) -> Column:
    """The value of a column where it is no fault, else NULL."""
    value = F.col(name)
    finite = F.abs(value) < float("inf")  # false for NaN, which sorts above infinity
    good = value >= 0 if name == spec.target else (value != F.lit(GLITCH_LOW)) & (value < F.lit(GLITCH_HIGH))
    return F.when(finite & good, value)


def _mean(values: Column) -> Column:
    """Mean of an array, summed in ascending order so that it doesn't depend on the order of rows."""
    total = F.aggregate(F.array_sort(values), F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(values) == 1, F.get(values, 0)).when(F.size(values) > 1, total / F.size(values))


def repair_history(history: DataFrame, max_gap_s: float = 5.0, spec: SensorSpec = DEFAULT_SPEC, block_s: float = REPAIR_BLOCK_S) -> DataFrame:
    """One row per sensor and time, with sound values wherever they can be had.

    Different sound values of one time are averaged. Where there is none, the value lies on
    the line between the sensor's nearest sound ones before and after, if these are at most
    ``max_gap_s`` apart, else it is NULL. ``n_filled`` counts a row's values made that way.
    Readings without a finite time are left out.

    Every ``block_s`` seconds of a sensor are repaired by themselves, with the readings up to
    ``max_gap_s`` around them. Rows are shuffled once, by sensor and block.
    """
    keys, values = list(spec.keys), [spec.target, *spec.channels]
    time = F.col(spec.time_col)
    timed = history.filter(F.abs(time) < float("inf")).withColumn("_tick", F.round(time * F.lit(spec.resolution)))
    gap, width = max_gap_s * spec.resolution, max(block_s, max_gap_s) * spec.resolution
    block = lambda shift: F.floor((F.col("_tick") + F.lit(shift)) / F.lit(width))
    around = timed.withColumn("_block", F.explode(F.array_distinct(F.array(block(-gap), block(0.0), block(gap))))).repartition(*keys, "_block")
    # One set of whole readings, as one set per column takes many times the memory.
    readings = around.groupBy(*keys, "_block", "_tick").agg(F.min(time).alias(spec.time_col), F.collect_set(F.array(*[sound(c, spec) for c in values])).alias("_readings"))

    def settled(i: int) -> Column:
        found = F.array_distinct(F.array_compact(F.transform("_readings", lambda reading: F.get(reading, i))))
        return F.when(F.size("_readings") == 1, F.get(F.get("_readings", 0), i)).otherwise(_mean(found))

    rows = readings.select(*keys, "_block", "_tick", spec.time_col, *[settled(i).alias(c) for i, c in enumerate(values)])

    tick = F.col("_tick")

    def with_nearest(table: DataFrame, side: str, order: Column) -> DataFrame:
        """Add value and time of the nearest sound value on one side to rows without one."""
        seen = Window.partitionBy(*keys, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        last = lambda name, what: F.when(F.col(name).isNull(), F.last(what, ignorenulls=True).over(seen))
        return table.select(
            "*",
            *[last(c, F.col(c)).alias(f"_{side}_{c}") for c in values],
            *[last(c, F.when(F.col(c).isNotNull(), tick)).alias(f"_{side}_at_{c}") for c in values],
        )

    sides = with_nearest(with_nearest(rows, "before", tick.asc()), "after", tick.desc())

    def filled(name: str) -> Column:
        a, b, since, until = (F.col(f"_{x}_{name}") for x in ("before", "after", "before_at", "after_at"))
        line = a + (b - a) * (tick - since) / (until - since)
        return F.coalesce(F.col(name), F.when((until > since) & (until - since <= F.lit(gap)), line))

    repaired = sides.filter(F.col("_block") == block(0.0)).select(
        *keys, spec.time_col, F.struct(*values).alias("_known"), *[filled(c).alias(c) for c in values]
    )
    n_filled = sum((F.when(F.col(f"_known.{c}").isNull() & F.col(c).isNotNull(), 1).otherwise(0) for c in values), F.lit(0))
    return repaired.select(*keys, spec.time_col, *values, n_filled.cast("int").alias("n_filled"))
