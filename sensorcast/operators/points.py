"""Reshaping readings into tagged metric points and rendering them as text.

A point is ``(metric, timestamp epoch ms, value, tags map)``. Observations
are stamped ``horizon`` seconds before the forecast made from the same
row, so a forecast shares its timestamp with the observation it predicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.text import value_text
from sensorcast.functions.time import stamp_ms
from sensorcast.spec import DEFAULT_SPEC, SensorSpec

_WS_EDGES = r"^\s+|\s+$"
_ENTRIES = "array<struct<key:string,value:string>>"


def normalise_region(region: Column) -> Column:
    """Region tag value: white space trimmed, lower case, NULL when empty."""
    r = F.lower(F.regexp_replace(region, _WS_EDGES, ""))
    return F.when(r != "", r)


def site_regions(sites: DataFrame) -> DataFrame:
    """(sensor, region) with the region normalised; one row per registered sensor."""
    return sites.select("sensor", normalise_region(F.col("region")).alias("region"))


def with_region(df: DataFrame, sites: DataFrame, key: str = "sensor") -> DataFrame:
    """Left join the normalised site region onto rows by sensor.

    The register has one row per sensor, so this side grows with the
    number of sensors, not with readings. The join is left to the
    optimizer: broadcast while the register is under the broadcast
    threshold, a shuffle join beyond it.
    """
    return df.join(site_regions(sites).withColumnRenamed("sensor", key), key, "left")


def to_points(df: DataFrame, metrics: list[str], keep: list[str]) -> DataFrame:
    """Unpivot the metric columns into (keep..., metric, value) rows."""
    return df.unpivot(keep, metrics, "metric", "value")


def observation_points(
    readings: DataFrame,
    spec: SensorSpec = DEFAULT_SPEC,
    keep: list[str] | None = None,
) -> DataFrame:
    """One point per reading and metric (target and channels), stamped ``ts - horizon``.

    Readings without a time give nothing; NULL and NaN values are omitted.
    """
    keep = list(keep or [])
    metrics = [spec.target, *spec.channels]
    timed = readings.filter(F.col(spec.time_col).isNotNull()).withColumn(
        "timestamp", stamp_ms(F.col(spec.time_col), spec.origin_ms, -spec.horizon)
    )
    pts = to_points(timed, metrics, [*spec.keys, *keep, "timestamp"])
    return pts.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def forecast_points(
    scored: DataFrame,
    spec: SensorSpec = DEFAULT_SPEC,
    keep: list[str] | None = None,
    prediction: str = "prediction",
) -> DataFrame:
    """Observations stamped ``ts - horizon`` plus the forecast stamped ``ts``.

    Up to 18 points per row; NULL and NaN values are omitted.
    """
    keep = list(keep or [])
    metrics = [spec.target, *spec.channels, prediction]
    timed = scored.filter(F.col(spec.time_col).isNotNull())
    pts = to_points(timed, metrics, [*spec.keys, *keep, spec.time_col])
    stamped = pts.withColumn(
        "timestamp",
        F.when(
            F.col("metric") == prediction, stamp_ms(F.col(spec.time_col), spec.origin_ms, 0.0)
        ).otherwise(stamp_ms(F.col(spec.time_col), spec.origin_ms, -spec.horizon)),
    )
    return stamped.filter(F.col("value").isNotNull() & ~F.isnan("value")).drop(spec.time_col)


def point_tags(sensor: Column, region: Column) -> Column:
    """Tag map SENSOR then REGION, leaving out a tag whose value is NULL."""
    m = F.create_map(F.lit("SENSOR"), sensor, F.lit("REGION"), region)
    return F.map_filter(m, lambda k, v: v.isNotNull())


def points_to_lines(points: DataFrame, sensor: str = "sensor", region: str = "region") -> DataFrame:
    """Add ``line``: metric, ms, value text, ``SENSOR=``, ``REGION=``, single spaces."""
    line = F.concat_ws(
        " ",
        F.col("metric"),
        F.col("timestamp").cast("string"),
        value_text(F.col("value")),
        F.concat(F.lit("SENSOR="), F.col(sensor)),
        F.concat(F.lit("REGION="), F.col(region)),
    )
    return points.withColumn("line", line)


def point_json(metric: Column, timestamp: Column, value: Column, tags: Column) -> Column:
    """The put format: metric, timestamp and value as JSON strings, then tags."""
    return F.to_json(
        F.struct(
            metric.alias("metric"),
            timestamp.cast("string").alias("timestamp"),
            value_text(value).alias("value"),
            tags.alias("tags"),
        )
    )


def points_to_json(points: DataFrame, sensor: str = "sensor", region: str = "region") -> DataFrame:
    """Add ``json``, one object per point with tags SENSOR then REGION."""
    return points.withColumn(
        "json",
        point_json(F.col("metric"), F.col("timestamp"), F.col("value"), point_tags(F.col(sensor), F.col(region))),
    )


def tag_points(points: DataFrame, sensor: str = "sensor", region: str = "region") -> DataFrame:
    """Add the ``tags`` map from the sensor and region columns."""
    return points.withColumn("tags", point_tags(F.col(sensor), F.col(region)))


def sensor_tags(sites: DataFrame) -> DataFrame:
    """Per registered sensor, the tag map its points carry and the number of tags.

    Extra site tags ``K=V`` are split at the first ``=``; entries without
    one are ignored; a repeated key keeps its last entry; SENSOR and
    REGION override extras of the same name.
    """
    extras = F.transform(
        F.filter(F.col("extra_tags"), lambda t: t.contains("=")),
        lambda t: F.struct(
            F.substring_index(t, "=", 1).alias("key"),
            F.substring(t, F.instr(t, "=") + 1, F.lit(1 << 30)).alias("value"),
        ),
    )
    region = normalise_region(F.col("region"))
    own = F.filter(
        F.array(
            F.struct(F.lit("SENSOR").alias("key"), F.col("sensor").alias("value")),
            F.struct(F.lit("REGION").alias("key"), region.alias("value")),
        ),
        lambda e: e["value"].isNotNull(),
    )
    entries = F.concat(F.coalesce(extras, F.array().cast(_ENTRIES)), own)
    last = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries) + 1), lambda x: x["key"] == e["key"]),
    )
    tags = F.map_from_entries(F.array_sort(last))
    return sites.select("sensor", tags.alias("tags")).withColumn("n_tags", F.size("tags").cast("int"))
