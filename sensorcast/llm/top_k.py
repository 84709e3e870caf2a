"""Exact top-k inner products by retrieval from buckets of similar vector length.

Vectors are grouped by length. Once a query has k scores, the smallest of them
sets a bar. In a bucket whose longest vector has length L, a vector can only pass
the bar if its cosine to the query is at least bar / (L * |query|). Depending on
that local threshold a bucket is skipped, cut by length, or cut by coordinate:
vectors whose value in the query's largest coordinates makes the cosine
impossible. Inner products are computed for what is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.session import ship_package

QUERY_BLOCK = 4096  # queries that one pass over the vectors answers
BUCKET = 1024  # vectors of one bucket
FOCUS = 2  # coordinates looked at by coordinate pruning
LOCAL_COSINE = 0.5  # from this threshold on, coordinates are worth looking at
_SLACK = 1e-9  # for rounding in the bounds, relative; scores themselves are exact


@dataclass
class Queries:
    ids: np.ndarray
    vectors: np.ndarray
    k: int

    def __post_init__(self):
        self.length = np.linalg.norm(self.vectors, axis=1)
        self.unit = self.vectors / np.maximum(self.length, 1e-300)[:, None]
        self.focus = np.argsort(-np.abs(self.unit), axis=1)[:, :FOCUS]


class Best:
    """The k best (score, id) of each query so far: highest score, then smallest id."""

    def __init__(self, queries: Queries):
        self.scores = np.full((len(queries.ids), queries.k), -np.inf)
        self.ids = np.full((len(queries.ids), queries.k), np.iinfo(np.int64).max)

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        bar = self.scores[query, -1]
        passing = scores >= bar
        ids, scores = np.append(self.ids[query], ids[passing]), np.append(self.scores[query], scores[passing])
        order = np.lexsort((ids, -scores))[: self.scores.shape[1]]
        self.ids[query], self.scores[query] = ids[order], scores[order]


def search_bucket(queries: Queries, best: Best, ids: np.ndarray, vectors: np.ndarray) -> None:
    """Offer the vectors of one bucket, sorted from long to short, to every query."""
    length = np.linalg.norm(vectors, axis=1)
    unit = vectors / np.maximum(length, 1e-300)[:, None]
    bar = best.scores[:, -1]
    reach = queries.length * length[0]
    with np.errstate(divide="ignore", invalid="ignore"):
        local = np.where(reach > 0, bar / reach, np.where(bar > 0, np.inf, -np.inf)) * (1 - _SLACK) - _SLACK
    alive = np.flatnonzero(local <= 1)
    # Low thresholds let most vectors through: these queries share one matrix product.
    wide = alive[local[alive] < LOCAL_COSINE]
    for part in np.array_split(wide, max(1, len(wide) // 256)):
        if len(part):
            scores = queries.vectors[part] @ vectors.T
            offered = (scores >= bar[part, None]) & (ids[None, :] != queries.ids[part, None])
            for row in np.flatnonzero(offered.any(axis=1)):
                best.add(part[row], ids[offered[row]], scores[row, offered[row]])
    for q in np.setdiff1d(alive, wide, assume_unique=True):
        needed = bar[q] / queries.length[q] * (1 - _SLACK)
        rows = np.arange(np.searchsorted(-length, -needed, side="right"))  # long enough to pass at cosine 1
        for f in queries.focus[q]:
            # u.v >= t needs v_f within u_f*t +- sqrt((1 - t^2)(1 - u_f^2)) of the unit sphere, unless v_f lies nearer to u.
            t, u = local[q], queries.unit[q, f]
            spread = np.sqrt(max(0.0, 1 - t * t) * max(0.0, 1 - u * u)) + 1e-7
            low = -1.0 if u < -t else t * u - spread
            high = 1.0 if u > t else t * u + spread
            value = unit[rows, f]
            rows = rows[(value >= low) & (value <= high)]
        rows = rows[ids[rows] != queries.ids[q]]
        if len(rows):
            best.add(q, ids[rows], vectors[rows] @ queries.vectors[q])


def _search(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[pa.RecordBatch]:
    """Batches come sorted from long to short vectors."""
    best = Best(queries)
    for batch in batches:
        flat = batch["vector"].flatten().to_numpy()
        if not len(batch):
            continue
        vectors, ids = flat.reshape(len(batch), -1), batch["id"].to_numpy()
        for at in range(0, len(batch), BUCKET):
            search_bucket(queries, best, ids[at : at + BUCKET], vectors[at : at + BUCKET])
    row, place = np.nonzero(np.isfinite(best.scores))
    yield pa.RecordBatch.from_arrays(
        [pa.array(queries.ids[row]), pa.array(best.ids[row, place]), pa.array(best.scores[row, place])], ["query_id", "id", "score"]
    )


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows as ``id`` and ``vector`` (doubles) whose vector is not null, not empty and has only finite components."""
    out = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return out.where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~odd)


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with vectors of its dimension.

    Both tables have ``id`` (bigint) and ``vector`` (array<double>), as
    :func:`usable_vectors` makes them. Returns ``query_id``, ``rank`` (from 1), ``id``
    and ``score`` (double); ties go to the smaller id, and a vector with the query's
    own id is no candidate. Rows that repeat another one count once; an id with
    several vectors is several candidates, and asks with the first of them in order.

    Vectors are dealt out at random and sorted by length inside each partition, so
    every task meets long vectors first. Queries are passed over all vectors in blocks
    of ``QUERY_BLOCK``; only one block is on the driver at a time.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.distinct().withColumn("n", F.size("vector"))
    asked = queries.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("n", F.size("vector"))
    sizes = asked.groupBy("n").count().collect()  # one row for each dimension
    found = []
    for n, count in sorted((r["n"], r["count"]) for r in sizes):
        blocks = -(-count // QUERY_BLOCK)
        norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
        same = vectors.where(F.col("n") == n).repartition("id").sortWithinPartitions(norm.desc()).select("id", "vector")
        for block in range(blocks):
            mine = asked.where((F.col("n") == n) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).select("id", "vector").toPandas()
            if len(mine):
                shared = spark.sparkContext.broadcast(Queries(mine["id"].to_numpy(np.int64), np.stack(mine["vector"].to_numpy()).astype(float), k))
                found.append(same.mapInArrow(lambda b, s=shared: _search(b, s.value), "query_id bigint, id bigint, score double"))
    if not found:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
