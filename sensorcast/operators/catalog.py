"""Reports over received metric points: series catalogue and forecast alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def series_key(metric, tags):
    """``metric K=V ...`` with tags in ascending byte order of key."""
    entries = F.array_sort(F.map_entries(tags))
    kv = F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"]))
    return F.array_join(F.concat(F.array(metric), F.coalesce(kv, F.array().cast("array<string>"))), " ")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line text (which id survives does not matter to the reports)."""
    return lines.dropDuplicates(["line"])


def metric_series_catalog(points: DataFrame) -> DataFrame:
    """Per series (metric plus tag set): point count, distinct times and time range."""
    keyed = points.withColumn("series_key", series_key(F.col("metric"), F.col("tags")))
    return keyed.groupBy("series_key").agg(
        F.first("metric").alias("metric"),
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct("timestamp").alias("n_timestamps"),
        F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"),
    )


def rollup_points(points: DataFrame, period_ms: int = 60_000) -> DataFrame:
    """Per series and period: count, least, largest, sum and mean of the finite values.

    ``minute_ms`` is where the period starts. Counts and sums of longer periods are the
    sums over their parts, so coarser levels can be built from this one.
    """
    start = F.try_subtract(F.col("timestamp"), F.pmod(F.col("timestamp"), F.lit(period_ms)))
    finite = points.filter(F.abs("value") < float("inf"))
    keyed = finite.select(series_key(F.col("metric"), F.col("tags")).alias("series_key"), "metric", start.alias("minute_ms"), "value")
    return keyed.groupBy("series_key", "metric", "minute_ms").agg(
        F.count("value").alias("n_points"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("sum_value"),
        F.avg("value").alias("mean_value"),
    )


def forecast_alignment(points: DataFrame, forecast: str = "prediction", observed: str = "ethylene") -> DataFrame:
    """Each forecast point paired with the observations of its sensor at the same time."""
    sensor = F.col("tags").getItem("SENSOR")
    f = points.filter((F.col("metric") == forecast) & sensor.isNotNull()).select(
        sensor.alias("sensor"), "timestamp", F.col("value").alias("predicted")
    )
    o = points.filter((F.col("metric") == observed) & sensor.isNotNull()).select(
        sensor.alias("sensor"), "timestamp", F.col("value").alias("observed")
    )
    return f.join(o, ["sensor", "timestamp"], "inner").withColumn(
        "error", F.col("predicted") - F.col("observed")
    )
