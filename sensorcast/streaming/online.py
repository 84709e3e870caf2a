"""Online linear learning on labelled lines dropped into a landing folder.

A batch is the examples of files sharing a modification time. Each batch
updates a weight vector (no intercept) by gradient steps on its mean
squared error, starting from the weights left by the latest earlier
batch. The data work of a batch is one grouped aggregation giving X'X,
X'y and n per batch; the step recurrence then runs on those p x p numbers
alone, however many examples the batch holds. Weights are stored by
batch, so a replayed micro-batch reads the same earlier weights and
rewrites the same rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.operators import decode
from sensorcast.operators.stats import with_slice
from sensorcast.spec import DEFAULT_SPEC, SensorSpec
from sensorcast.streaming import runtime

# Gradient-descent settings: step size, steps per batch, convergence tolerance.
STEP_SIZE = 0.1
N_STEPS = 50
TOLERANCE = 0.001

WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("batch_modified_at", T.TimestampType()),
        T.StructField("n_examples", T.LongType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]
)


def batch_moments(examples: DataFrame, n_features: int) -> DataFrame:
    """Per batch (modified_at): n, X'X (upper triangle) and X'y of the examples."""
    x = [F.get(F.col("features"), i) for i in range(n_features)]
    y = F.col("label")
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}") for i in range(n_features) for j in range(i, n_features)]
    aggs += [F.sum(x[i] * y).alias(f"xy_{i}") for i in range(n_features)]
    return examples.groupBy("modified_at").agg(*aggs)


def gradient_steps(
    w: np.ndarray,
    xx: np.ndarray,
    xy: np.ndarray,
    n: int,
    step: float = STEP_SIZE,
    n_steps: int = N_STEPS,
    tol: float = TOLERANCE,
) -> np.ndarray:
    """Steps ``w <- w - (step/sqrt(i)) (X'Xw - X'y)/n``, stopping once the change is small.

    The change is measured against the new weights' norm (at least 1).
    """
    w = w.copy()
    for i in range(1, n_steps + 1):
        new = w - (step / np.sqrt(i)) * (xx @ w - xy) / n
        diff = float(np.linalg.norm(new - w))
        w = new
        if diff < tol * max(float(np.linalg.norm(w)), 1.0):
            break
    return w


def _matrices(row, p: int):
    xx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"xx_{i}_{j}"]
            xx[i, j] = xx[j, i] = np.nan if v is None else v
    xy = np.array([np.nan if row[f"xy_{i}"] is None else row[f"xy_{i}"] for i in range(p)])
    return xx, xy


def latest_weights_before(spark: SparkSession, weights_dir: str, before, p: int) -> np.ndarray:
    """Weights stored after the latest batch earlier than ``before`` (zeros if none)."""
    if not runtime.exists(spark, weights_dir):
        return np.zeros(p)
    rows = (
        spark.read.schema(WEIGHTS_SCHEMA)
        .parquet(weights_dir)
        .filter(F.col("batch_modified_at") < F.lit(before))
        .orderBy(F.col("batch_modified_at").desc())
        .limit(1)
        .collect()
    )
    if not rows:
        return np.zeros(p)
    return np.array([np.nan if v is None else v for v in rows[0]["weights"]], dtype=np.float64)


def online_learning(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    n_features: int = 16,
    trigger: str | None = None,
    block: bool = False,
):
    """Learn online weights and score each example with the weights before its batch.

    Writes ``weights`` (batch_modified_at, n_examples, weights) and
    ``scores`` (file, line_no, label, prediction), both partitioned by
    micro-batch id.
    """
    weights_dir = f"{out_dir.rstrip('/')}/weights"

    def step(batch: DataFrame, batch_id: int) -> None:
        if "line_no" not in batch.columns:  # files read as text
            batch = batch.withColumn("line_no", F.lit(None).cast("int"))
        examples = decode.decode_labelled(batch, n_features).persist()
        try:
            w = None
            learned, before = [], []
            # The sums of one batch of lines are needed at a time, so they are fetched in parts.
            for row in batch_moments(examples, n_features).orderBy("modified_at").toLocalIterator():
                if w is None:
                    w = latest_weights_before(spark, weights_dir, row["modified_at"], n_features)
                xx, xy = _matrices(row, n_features)
                before.append((row["modified_at"], [float(v) for v in w]))
                w = gradient_steps(w, xx, xy, int(row["n"]))
                learned.append((row["modified_at"], int(row["n"]), [float(v) for v in w]))
            if not learned:
                return
            runtime.write_batch(spark.createDataFrame(learned, WEIGHTS_SCHEMA), out_dir, "weights", batch_id)
            prior = spark.createDataFrame(before, "modified_at timestamp, _w array<double>")
            scored = examples.join(prior, "modified_at").select(
                "file",
                "line_no",
                "label",
                F.aggregate(
                    F.zip_with("features", "_w", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v
                ).alias("prediction"),
            )
            runtime.write_batch(scored, out_dir, "scores", batch_id)
        finally:
            examples.unpersist()

    writer = lines.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return runtime.wait(runtime.with_trigger(writer, trigger).start(), block)


def channel_scaling(readings: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Per sensor (NULL is one too), the mean ``m_<c>`` and deviation ``s_<c>`` of each channel's finite values."""
    finite = {c: F.when(F.abs(c) < float("inf"), F.col(c)) for c in spec.channels}
    return readings.groupBy("sensor").agg(
        *[F.avg(v).alias(f"m_{c}") for c, v in finite.items()], *[F.stddev_samp(v).alias(f"s_{c}") for c, v in finite.items()]
    )


def weights_by_slice(slices: DataFrame, weights: DataFrame, width_s: int = 5) -> DataFrame:
    """For each arrival slice, the weights after the last batch before its start (NULL if none).

    The ordered window has one narrow row per slice and per training batch, never one per reading.
    """
    starts = slices.select(F.timestamp_seconds(F.col("slice") * width_s).alias("at"), F.lit(0).alias("kind"), "slice", F.lit(None).cast("array<double>").alias("w"))
    learned = weights.select(F.col("batch_modified_at").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("slice"), F.col("weights").alias("w"))
    so_far = Window.orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return starts.unionByName(learned).withColumn("w", F.last("w", ignorenulls=True).over(so_far)).filter("kind = 0").select("slice", "w")


def score_live(
    spark: SparkSession,
    records: DataFrame,
    scaling: DataFrame,
    out_dir: str,
    checkpoint: str,
    spec: SensorSpec = DEFAULT_SPEC,
    trigger: str | None = None,
    block: bool = False,
):
    """Score live readings with the weights learned before their arrival slice, into ``out_dir/live``.

    Weights are those :func:`online_learning` keeps in the same folder; before the first
    batch they are zero. A reading with a NaN or infinite channel has no prediction.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        readings = with_slice(decode.decode_feed(batch))
        weights = weights_by_slice(readings.select("slice").distinct(), stored_weights(spark, out_dir))
        scales = scaling.withColumnRenamed("sensor", "_sensor")
        joined = readings.join(weights, "slice").join(scales, F.col("sensor").eqNullSafe(F.col("_sensor")))
        total, usable = F.lit(0.0), F.lit(True)
        for i, c in enumerate(spec.channels):
            scaled = F.when(F.col(f"s_{c}") > 0, (F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}")).otherwise(0.0)
            total = total + F.when(F.col("w").isNull(), 0.0).otherwise(F.get("w", F.lit(i))) * scaled
            usable = usable & (F.abs(c) < float("inf"))
        scored = joined.select("topic", "partition", "offset", F.col(spec.target).alias("label"), F.when(usable, total).alias("prediction"))
        runtime.write_batch(scored, out_dir, "live", batch_id)

    writer = records.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return runtime.wait(runtime.with_trigger(writer, trigger).start(), block)


LIVE_SCHEMA = "topic string, partition int, offset bigint, label double, prediction double"


def stored_live_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every live reading with its prediction."""
    return runtime.read_back(spark, f"{out_dir.rstrip('/')}/live", T.StructType.fromDDL(LIVE_SCHEMA))


SCORES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)


def stored_weights(spark: SparkSession, out_dir: str) -> DataFrame:
    """Weights after every nonempty batch."""
    return runtime.read_back(spark, f"{out_dir.rstrip('/')}/weights", WEIGHTS_SCHEMA)


def stored_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every example with the prediction of the weights before its batch."""
    return runtime.read_back(spark, f"{out_dir.rstrip('/')}/scores", SCORES_SCHEMA)
