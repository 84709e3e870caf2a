"""Scoring the live feed per slice of broker time and publishing metric points.

Statistics are those of each sensor over its broker-time slice (5 s by default), as in
training but grouped by arrival. A micro-batch may hold several slices. For slices that
triggers or files may split, give the jobs ``slice_lag_s``: see :func:`holding.run_slices`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sensorcast.operators import decode, payloads, points, scoring, stats
from sensorcast.sources.tables import SCHEMAS
from sensorcast.streaming import delivery, holding, runtime
from sensorcast.spec import DEFAULT_SPEC, SensorSpec


def score_batch(records: DataFrame, model: scoring.LinearWeights, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Decoded readings of a batch with slice statistics and the forecast."""
    readings = decode.decode_feed(records)
    return scoring.score(stats.with_slice_stats(readings, spec), model)


def classify_batch(records: DataFrame, model: scoring.LinearWeights, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Decoded readings of a batch with the classifier's probability and class."""
    readings = decode.decode_feed(records)
    out = scoring.classify(stats.with_slice_stats(readings, spec), model)
    return out.select("topic", "partition", "offset", "sensor", spec.time_col, "probability", "predicted_class")


def batch_points(scored: DataFrame, sites: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Observation and forecast points of scored readings, tagged by sensor and region."""
    keep = ["topic", "partition", "offset", "slice"]
    regions = points.with_region(scored.select(*keep, *spec.keys, *spec.reading_columns, "prediction"), sites)
    return points.tag_points(points.forecast_points(regions, spec, keep=[*keep, "region"]))


def forecast_stream(
    spark: SparkSession,
    records: DataFrame,
    model: scoring.LinearWeights,
    sites: DataFrame,
    out_dir: str,
    checkpoint: str,
    transport: delivery.Transport | None = None,
    endpoints: tuple[str, ...] = (payloads.DEFAULT_ENDPOINT,),
    origin_ms: int = DEFAULT_SPEC.origin_ms,
    trigger: str | None = "5 seconds",
    block: bool = False,
    slice_lag_s: float | None = None,
):
    """Score the live feed per micro-batch and publish observations and forecasts.

    Per micro-batch: undecodable records go to ``rejects``; points go to
    ``points``; with a transport, points are sent as JSON bodies of at most
    50, each from one slice of broker time, and one receipt per request goes to
    ``receipts``. Every table is
    partitioned by batch id and rewritten on replay, and a batch whose
    receipts are complete is not sent again; one that failed midway is sent anew. The wall-clock origin is stored
    beside the checkpoint on first start and reused on restart.
    """
    origin = int(runtime.pinned_value(spark, f"{checkpoint.rstrip('/')}.origin_ms", str(int(origin_ms))))
    spec = DEFAULT_SPEC if origin == DEFAULT_SPEC.origin_ms else _with_origin(origin)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            runtime.write_batch(decode.feed_rejects(batch), out_dir, "rejects", batch_id)
            pts = batch_points(score_batch(batch, model, spec), sites, spec)
            pts = pts.select("sensor", "metric", "timestamp", "value", "tags", "topic", "partition", "offset", "slice")
            runtime.write_batch(pts, out_dir, "points", batch_id)
            sent = batch_id != holding.UNFINISHED and runtime.is_complete(spark, runtime.batch_path(out_dir, "receipts", batch_id))
            if transport is not None and not sent:
                stored = runtime.read_back(spark, runtime.batch_path(out_dir, "points", batch_id), pts.schema)
                order = ("timestamp", "metric", "value", "topic", "partition", "offset")
                tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
                bodies = payloads.request_payloads(stored, order=order, within=("slice",), tasks=tasks)
                routed = payloads.route_payloads(bodies, endpoints)
                receipts = delivery.number_receipts(delivery.deliver(routed, transport), batch_id)
                runtime.write_batch(receipts, out_dir, "receipts", batch_id)
        finally:
            batch.unpersist()

    return holding.run_slices(records, publish, checkpoint, slice_lag_s, trigger, block)


def classify_stream(
    records: DataFrame,
    model: scoring.LinearWeights,
    out_dir: str,
    checkpoint: str,
    trigger: str | None = "5 seconds",
    block: bool = False,
    slice_lag_s: float | None = None,
):
    """Probability that the target exceeds the threshold 5 s ahead, per live reading.

    Results go to ``out_dir/classified`` partitioned by batch id, rewritten
    on replay, so a restart from the checkpoint emits no batch twice.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        runtime.write_batch(classify_batch(batch, model), out_dir, "classified", batch_id)

    return holding.run_slices(records, emit, checkpoint, slice_lag_s, trigger, block)


def predict_stream(
    records: DataFrame,
    forecaster: scoring.LinearWeights,
    classifier: scoring.LinearWeights,
    out_dir: str,
    checkpoint: str,
    trigger: str | None = "5 seconds",
    block: bool = False,
    slice_lag_s: float | None = None,
):
    """Forecast and probability of exceeding the threshold, per live reading, from one pass over its slice.

    Results go to ``out_dir/predicted`` partitioned by batch id, rewritten on replay.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        readings = stats.with_slice_stats(decode.decode_feed(batch))
        both = scoring.classify(scoring.score(readings, forecaster), classifier)
        runtime.write_batch(both.select(*PREDICTED_SCHEMA.fieldNames()), out_dir, "predicted", batch_id)

    return holding.run_slices(records, emit, checkpoint, slice_lag_s, trigger, block)


def _with_origin(origin_ms: int) -> SensorSpec:
    from dataclasses import replace

    return replace(DEFAULT_SPEC, origin_ms=origin_ms)


POINTS_SCHEMA = T.StructType(
    [
        T.StructField("sensor", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    ]
)
CLASSIFIED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("ts", T.DoubleType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("predicted_class", T.IntegerType()),
    ]
)
PREDICTED_SCHEMA = T.StructType([*CLASSIFIED_SCHEMA.fields[:5], T.StructField("prediction", T.DoubleType()), T.StructField("probability", T.DoubleType())])


def stored_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All readings with both predictions."""
    return runtime.read_back(spark, f"{out_dir.rstrip('/')}/predicted", PREDICTED_SCHEMA)


def stored_points(spark: SparkSession, out_dir: str) -> DataFrame:
    """All published points, as (sensor, metric, timestamp, value, tags)."""
    return runtime.read_back(spark, f"{out_dir.rstrip('/')}/points", POINTS_SCHEMA)


def stored_receipts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The receipts of all requests, with their slice of broker time."""
    schema = T.StructType([*SCHEMAS["put_receipts"].fields, T.StructField("slice", T.LongType())])
    return runtime.read_back(spark, f"{out_dir.rstrip('/')}/receipts", schema)


def stored_classified(spark: SparkSession, out_dir: str) -> DataFrame:
    """All classified readings."""
    return runtime.read_back(spark, f"{out_dir.rstrip('/')}/classified", CLASSIFIED_SCHEMA)
