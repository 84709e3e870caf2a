"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.tables import stored

MAX_ROUNDS = 100


def component_labels(links: DataFrame) -> DataFrame:
    """Every node of the links ``a``, ``b`` (bigint) as ``node``, with the smallest node it reaches as ``component``.

    Each round hangs every node on the smallest node near it, by turns over its
    larger and its smaller neighbours, until the links are stars. The number of
    rounds grows with the logarithm of the longest path. Nothing is gathered on the
    driver or in one group; the smallest neighbours are stored before they are joined
    back, so that a hub's links can be split over tasks.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct())
    seen = None
    for _ in range(MAX_ROUNDS):
        # Larger neighbours of each node hang on the smallest near it.
        both = edges.select("node", F.col("low").alias("other")).union(edges.select(F.col("low"), F.col("node")))
        lowest = stored(both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m")))
        large = edges.join(lowest.toDF("low", "m"), "low").select("node", "m").distinct()
        # Then each node and its smaller neighbours hang on the smallest of those.
        large = stored(large.toDF("node", "low"))
        lowest = stored(large.groupBy("node").agg(F.min("low").alias("m")))
        small = large.join(lowest, "node").select(F.explode(F.array(F.struct(F.col("low").alias("node"), F.col("m").alias("low")), F.struct("node", F.col("m").alias("low")))).alias("e")).select("e.*")
        edges = stored(small.where("node <> low").distinct())
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == seen:
            return edges.select("node", F.col("low").alias("component"))
        seen = state
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
