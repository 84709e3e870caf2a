"""How far the channels of the live feed have moved from the recorded history.

Medians are exact, but most values matter to them only by being smaller or larger. So the
values are counted in bins first, which gives limits for the middle ones, and only those
within the limits are told apart afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.spec import DEFAULT_SPEC, SensorSpec

GROUP = ["sensor", "channel"]
# Bins per doubling of a value: each spans about 0.3%. It changes the cost, never the result.
BINS = 256


def channel_values(readings: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """The finite values of each sensor's channels, one per row."""
    long = readings.select("sensor", *spec.channels).unpivot("sensor", list(spec.channels), "channel", "v")
    return long.filter(F.col("sensor").isNotNull() & (F.abs("v") < float("inf")))


def _middle(bins: DataFrame, least: Column, most: Column, low: str, high: str) -> DataFrame:
    """Add limits of a group's middle value, or of its two middle values, given those of each bin's values."""
    group = Window.partitionBy(*GROUP)
    total, upto = F.sum("n").over(group), lambda limit: F.sum("n").over(group.orderBy(limit))
    found = bins.withColumns({low: F.when(2 * upto(least) >= total, least), high: F.when(2 * upto(most) > total, most)})
    return found.withColumns({c: F.min(c).over(group) for c in (low, high)})


def median_limits(readings: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Per sensor and channel: the median lies from ``low`` to ``high``, and the median distance from it from ``near`` to ``far``."""
    v = F.col("v")
    bins = channel_values(readings, spec).groupBy(*GROUP, F.signum(v), F.floor(F.log2(F.abs(v)) * BINS)).agg(
        F.count(F.lit(1)).alias("n"), F.min(v).alias("least"), F.max(v).alias("most")
    )
    least, most, low, high = (F.col(c) for c in ("least", "most", "low", "high"))
    medians = _middle(bins, least, most, "low", "high")
    spreads = _middle(medians, F.greatest(F.lit(0.0), low - most, least - high), F.greatest(most - low, high - least), "near", "far")
    return spreads.groupBy(*GROUP).agg(*[F.first(c).alias(c) for c in ("low", "high", "near", "far")])


def drift_limits(history: DataFrame, live: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """The limits that :func:`drift_report` needs, one row per sensor and channel seen on both sides."""
    now = median_limits(live, spec).select(*GROUP, F.col("low").alias("live_low"), F.col("high").alias("live_high"))
    return median_limits(history, spec).join(now, GROUP)


def value_counts(readings: DataFrame, limits: DataFrame, value: Column, spec: SensorSpec) -> DataFrame:
    """How often each sensor's channels show each value, where ``value`` makes those alike that need not be told apart."""
    return channel_values(readings, spec).join(limits, GROUP).groupBy(*GROUP, value.alias("v")).agg(F.count(F.lit(1)).alias("n"))


def _within(low: Column, high: Column) -> Column:
    return F.greatest(low, F.least(high, F.col("v")))


def history_counts(history: DataFrame, limits: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Value counts with the median and spread of the history: values that are surely nearer or farther than both are alike."""
    v, low, high = F.col("v"), F.col("low"), F.col("high")
    nearer = F.greatest(v - low, high - v) < F.col("near")
    farther = F.greatest(low - v, v - high) > F.col("far")
    return value_counts(history, limits, F.when(nearer, _within(low, high)).when(farther, F.signum(v - low) * float("inf")).otherwise(v), spec)


def _median(value: Column) -> Column:
    return F.percentile(value, 0.5, F.col("n"))


def drift_report(history: DataFrame, live: DataFrame, limits: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Per sensor and channel seen on both sides: the shift of the median, in units of the usual spread.

    The spread is the median distance of historic values from their median. Where it is
    zero the shift is NULL. Medians are exact. ``limits`` are those of :func:`drift_limits`,
    best stored before, so that the optimizer knows how small they are and need not
    shuffle the values to join them.
    """
    v = F.col("v")
    old = history_counts(history, limits, spec)
    new = value_counts(live, limits, _within(F.col("live_low"), F.col("live_high")), spec)
    known = old.withColumn("history_median", _median(v).over(Window.partitionBy(*GROUP)))
    spread = _median(F.abs(v - F.col("history_median")))
    before = known.groupBy(*GROUP).agg(F.sum("n").alias("n_history"), F.first("history_median").alias("history_median"), spread.alias("spread"))
    now = new.groupBy(*GROUP).agg(F.sum("n").alias("n_live"), _median(v).alias("live_median"))
    shift = F.try_divide(F.col("live_median") - F.col("history_median"), F.col("spread"))
    return before.join(now, GROUP).select(*GROUP, "n_history", "n_live", "history_median", "live_median", "spread", shift.alias("shift"))
