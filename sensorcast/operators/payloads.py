"""Batching points into put requests and routing them to endpoints.

A shard is a sensor and a minute of point time; within it points are
ranked by (timestamp, metric, value, line id), so request contents do not
depend on physical partitions. Each request holds at most ``size`` points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.operators.points import point_json

DEFAULT_ENDPOINT = "http://localhost:4242/api/put?details"


def floor_div(c: Column, d: int) -> Column:
    """Exact floor division of a bigint column by a positive constant."""
    return ((c - F.pmod(c, F.lit(d))) / F.lit(d)).cast("bigint")


def shard_of(sensor: Column, timestamp_ms: Column, shard_ms: int = 60_000) -> Column:
    """``<sensor>/<floor(ms / shard_ms)>``; a missing sensor counts as ''."""
    return F.concat(F.coalesce(sensor, F.lit("")), F.lit("/"), floor_div(timestamp_ms, shard_ms).cast("string"))


def request_payloads(
    points: DataFrame,
    size: int = 50,
    shard_ms: int = 60_000,
    order: tuple[str, ...] = ("timestamp", "metric", "value", "line_id"),
    within: tuple[str, ...] = (),
    tasks: int | None = None,
) -> DataFrame:
    """(*within, shard, chunk, n_points, body) for points (metric, timestamp, value, tags, ...).

    ``body`` is a JSON array of point objects in rank order, or the bare
    object for a chunk of one. Every point lands in exactly one body. The
    rank window is per shard, which one sensor-minute bounds. Points that
    differ in a column of ``within`` never share a body. ``tasks`` fixes how many
    tasks the bodies lie in, for senders that wait on replies; by default their
    size decides.
    """
    shard = shard_of(F.col("tags").getItem("SENSOR"), F.col("timestamp"), shard_ms)
    w = Window.partitionBy(*within, "shard").orderBy(*[F.col(c).asc() for c in order])
    sharded = points.withColumn("shard", shard)
    if tasks:
        sharded = sharded.repartition(tasks, *within, "shard")
    ranked = (
        sharded.withColumn("_rank", F.row_number().over(w))
        .select(
            *within,
            "shard",
            F.floor((F.col("_rank") - 1) / F.lit(size)).cast("int").alias("chunk"),
            F.col("_rank"),
            point_json(F.col("metric"), F.col("timestamp"), F.col("value"), F.col("tags")).alias("_obj"),
        )
    )
    grouped = ranked.groupBy(*within, "shard", "chunk").agg(
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.array_sort(F.collect_list(F.struct("_rank", "_obj"))).alias("_objs"),
    )
    objs = F.transform(F.col("_objs"), lambda x: x["_obj"])
    body = F.when(F.col("n_points") == 1, F.get(objs, 0)).otherwise(
        F.concat(F.lit("["), F.array_join(objs, ","), F.lit("]"))
    )
    return grouped.select(*within, "shard", "chunk", "n_points", body.alias("body"))


def route_payloads(payloads: DataFrame, endpoints: list[str] | tuple[str, ...] = (DEFAULT_ENDPOINT,)) -> DataFrame:
    """Add ``endpoint = endpoints[chunk mod len(endpoints)]``, round robin per shard."""
    if not endpoints:
        raise ValueError("at least one endpoint is needed")
    ring = F.array(*[F.lit(e) for e in endpoints])
    return payloads.withColumn("endpoint", F.element_at(ring, (F.pmod(F.col("chunk"), F.lit(len(endpoints))) + 1).cast("int")))
