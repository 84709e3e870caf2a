"""Streaming jobs over the project's tables, run until the input is drained.

Each job streams a table the way it would stream a broker topic or a
landing folder, keeps progress in a checkpoint folder, and returns what
the stream wrote. Output and checkpoint default to fresh folders under
the session's checkpoint folder; pass the same ones again to resume.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorcast.operators import decode, receipts, replay
from sensorcast.operators.scoring import LinearWeights
from sensorcast.plans import training
from sensorcast.plans.scoring import CLASSIFIER, REGRESSION_V2, stored_model
from sensorcast.session import run_dir, ship_package
from sensorcast.sources.models import next_version_path, saved_weights
from sensorcast.sources.tables import SCHEMAS, read_table, table_path
from sensorcast.spec import DEFAULT_SPEC
from sensorcast.streaming import accuracy, broker_log, event_time, landing, online, runtime, sources
from sensorcast.streaming import scoring as stream_scoring
from sensorcast.streaming.delivery import Transport, dry_run


MAX_RECORDS = 1_000_000  # that a micro-batch of a job reading by offset takes
MAX_SLICES = 500  # files of one slice of broker time each that a micro-batch takes


def stream_path(path: str) -> str:
    """A path the streaming file source accepts: folders as they are, a single file as a one-match glob."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def _folders(spark: SparkSession, name: str, out_dir: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = None if (out_dir and checkpoint) else run_dir(spark, name)
    return out_dir or f"{base}/out", checkpoint or f"{base}/checkpoint"


def feed_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The feed table as a stream.

    Jobs that summarise slices of broker time either take all waiting files in one
    micro-batch (``None``), or a bounded number and hold slices until they are whole.
    """
    return sources.feed_files(spark, stream_path(table_path(root, "sensor_feed")), max_files_per_trigger)


def _model(spark: SparkSession, root: str, model_id: int, model_path: str | None) -> LinearWeights:
    return saved_weights(model_path, DEFAULT_SPEC.features) if model_path else stored_model(spark, root, model_id)


def land_feed(
    spark: SparkSession, root: str, out_dir: str | None = None, checkpoint: str | None = None, max_records_per_trigger: int = MAX_RECORDS
) -> DataFrame:
    """Land the raw feed into a table partitioned by ingest date, exactly once, at most so many records at a time."""
    out, ckpt = _folders(spark, "land-feed", out_dir, checkpoint)
    records = broker_log.log_stream(spark, table_path(root, "sensor_feed"), None, max_records_per_trigger)
    runtime.drain(landing.land_feed(records, out, ckpt, trigger="0 seconds"))
    return landing.landed(spark, out)


def write_replay_log(spark: SparkSession, root: str, log: str) -> None:
    """Write the history as a broker log whose row groups hold few topics and a range of offsets."""
    records = replay.history_records(read_table(spark, root, "sensor_history"), read_table(spark, root, "sensor_sites"))
    # Timestamps of Spark's default Parquet type reach from 1677 to 2262 in other readers.
    with runtime.setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"):
        records.sortWithinPartitions("topic", "offset").write.parquet(log)


def replay_history_as_feed(
    spark: SparkSession,
    root: str,
    log: str | None = None,
    topics: list[str] | None = None,
    max_records_per_trigger: int = MAX_RECORDS,
    out_dir: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Turn the history into a broker log, read the log as a stream, and return the records that arrived.

    A finished log at ``log`` is used as it is. Live jobs take their records from it with
    ``broker_log.log_stream(spark, log)``. With the same output and checkpoint folders
    a later run goes on behind the last record.
    """
    log = log or run_dir(spark, "replay-log")
    if not runtime.is_complete(spark, log):
        write_replay_log(spark, root, log)
    out, ckpt = _folders(spark, "replayed", out_dir, checkpoint)
    records = broker_log.log_stream(spark, log, topics, max_records_per_trigger)
    runtime.drain(landing.append(records, out, ckpt, trigger="0 seconds"))
    return runtime.read_back(spark, out, SCHEMAS["sensor_feed"])


def live_forecast_accuracy(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    trigger: str | None = None,
    max_files_per_trigger: int | None = None,
    slice_lag_s: float | None = None,
) -> DataFrame:
    """Forecast the live feed and report the error per sensor and minute, once the predicted readings have arrived.

    For ``max_files_per_trigger`` and ``slice_lag_s`` see :func:`forecast_stream`.
    """
    out, ckpt = _folders(spark, "live-accuracy", out_dir, checkpoint)
    model = stored_model(spark, root, REGRESSION_V2)
    accuracy.keep_forecasts(feed_stream(spark, root, max_files_per_trigger), model, out, ckpt, trigger=trigger, block=True, slice_lag_s=slice_lag_s)
    return accuracy.accuracy_so_far(spark, out)


def collect_labelled_drops(
    spark: SparkSession, root: str, out_dir: str | None = None, checkpoint: str | None = None, trigger: str | None = None
) -> DataFrame:
    """Decode labelled lines from files as they appear in the landing folder, each file once, into one table."""
    out, ckpt = _folders(spark, "labelled-drops", out_dir, checkpoint)
    lines = sources.drop_files(spark, stream_path(table_path(root, "labelled_drops")), None)
    examples = decode.decode_labelled(lines)
    landing.append(examples, out, ckpt, trigger, block=True)
    return runtime.read_back(spark, out, examples.schema)


def forecast_stream(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    transport: Transport | None = dry_run,
    trigger: str | None = None,
    model_path: str | None = None,
    max_files_per_trigger: int | None = None,
    slice_lag_s: float | None = None,
) -> DataFrame:
    """Score the feed per slice of broker time and publish metric points.

    Files in the order of broker time can be read a few at a time: give
    ``max_files_per_trigger``, and with ``slice_lag_s`` how far topic partitions may be apart.

    The model is stored model 2, or the one that ``train_forecaster`` saved at
    ``model_path``.

    Returns every published point. Points go out as put requests through
    ``transport``, with receipts stored beside them. The default only checks the
    requests; pass ``delivery.HttpTransport()`` to send them, or None for no requests.
    """
    if transport is not None:
        ship_package(spark)
    out, ckpt = _folders(spark, "forecast-stream", out_dir, checkpoint)
    model = _model(spark, root, REGRESSION_V2, model_path)
    sites = read_table(spark, root, "sensor_sites")
    stream_scoring.forecast_stream(
        spark, feed_stream(spark, root, max_files_per_trigger), model, sites, out, ckpt, transport=transport, trigger=trigger, block=True, slice_lag_s=slice_lag_s
    )
    return stream_scoring.stored_points(spark, out)


def publish_receipts_report(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    transport: Transport = dry_run,
) -> DataFrame:
    """Publish the feed's points, then compare what went out with what the endpoint took, per slice of broker time."""
    out, ckpt = _folders(spark, "publish-report", out_dir, checkpoint)
    forecast_stream(spark, root, out, ckpt, transport)
    return receipts.slice_report(stream_scoring.stored_receipts(spark, out))


def classify_stream(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    trigger: str | None = None,
    model_path: str | None = None,
    max_files_per_trigger: int | None = None,
    slice_lag_s: float | None = None,
) -> DataFrame:
    """Score the feed per micro-batch with the stored classifier (model 3), or the one that ``train_classifier`` saved."""
    out, ckpt = _folders(spark, "classify-stream", out_dir, checkpoint)
    model = _model(spark, root, CLASSIFIER, model_path)
    stream_scoring.classify_stream(feed_stream(spark, root, max_files_per_trigger), model, out, ckpt, trigger=trigger, block=True, slice_lag_s=slice_lag_s)
    return stream_scoring.stored_classified(spark, out)


def train_and_predict(
    spark: SparkSession,
    exports: str,
    root: str,
    models_dir: str | None = None,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    trigger: str | None = None,
) -> DataFrame:
    """Train both models on CSV exports of the history, save them, and score the feed with the saved models.

    The models become the next version under ``models_dir``. Where they are is noted
    beside the checkpoint once both are saved, so a restarted stream goes on with the
    models it began with.
    """
    out, ckpt = _folders(spark, "predict-stream", out_dir, checkpoint)
    note = f"{ckpt.rstrip('/')}.models"
    base = next_version_path(spark, models_dir or run_dir(spark, "models"))
    if not runtime.exists(spark, note):
        training.train_from_csv(spark, exports, f"{base}/forecaster", f"{base}/classifier")
    base = runtime.pinned_value(spark, note, base)
    forecaster, classifier = (saved_weights(f"{base}/{name}", DEFAULT_SPEC.features) for name in ("forecaster", "classifier"))
    stream_scoring.predict_stream(feed_stream(spark, root, None), forecaster, classifier, out, ckpt, trigger=trigger, block=True)
    return stream_scoring.stored_predictions(spark, out)


def _online(spark: SparkSession, root: str, out_dir: str | None, checkpoint: str | None, trigger: str | None) -> str:
    out, ckpt = _folders(spark, "online", out_dir, checkpoint)
    lines = sources.drop_files(spark, stream_path(table_path(root, "labelled_drops")), None)
    online.online_learning(spark, lines, out, ckpt, trigger=trigger, block=True)
    return out


def online_learn_stream(
    spark: SparkSession, root: str, out_dir: str | None = None, checkpoint: str | None = None, trigger: str | None = None
) -> DataFrame:
    """Weights after each batch of dropped labelled lines, learned by gradient steps."""
    return online.stored_weights(spark, _online(spark, root, out_dir, checkpoint, trigger))


def online_score_stream(
    spark: SparkSession, root: str, out_dir: str | None = None, checkpoint: str | None = None, trigger: str | None = None
) -> DataFrame:
    """Each dropped example scored with the weights learned before its batch."""
    return online.stored_scores(spark, _online(spark, root, out_dir, checkpoint, trigger))


def online_forecast(
    spark: SparkSession, drops: str, root: str, out_dir: str | None = None, checkpoint: str | None = None, trigger: str | None = None
) -> DataFrame:
    """Learn from labelled text files in folder ``drops`` and score the feed with the weights of its time.

    The feed is not trained on. Its channels are centred and scaled per sensor first,
    as in the training files.
    """
    out, ckpt = _folders(spark, "online-forecast", out_dir, checkpoint)
    online.online_learning(spark, sources.line_files(spark, drops, None), out, f"{ckpt}/learn", trigger=trigger, block=True)
    scaling = f"{out.rstrip('/')}/scaling"
    if not runtime.is_complete(spark, scaling):
        online.channel_scaling(decode.decode_feed(read_table(spark, root, "sensor_feed"))).write.mode("overwrite").parquet(scaling)
    online.score_live(spark, feed_stream(spark, root, None), spark.read.parquet(scaling), out, f"{ckpt}/score", trigger=trigger, block=True)
    return online.stored_live_scores(spark, out)


def merge_feed_readings(
    spark: SparkSession, root: str, out_dir: str | None = None, checkpoint: str | None = None, trigger: str | None = None
) -> DataFrame:
    """Merge the feed into the current readings table micro-batch by micro-batch."""
    out, ckpt = _folders(spark, "merge-readings", out_dir, checkpoint)
    landing.merge_readings(feed_stream(spark, root), out, ckpt, trigger, block=True)
    return landing.current_table(spark, out)


def event_time_bucket_stats(
    spark: SparkSession,
    arrivals: str,
    lateness_s: float = 10.0,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    trigger: str | None = None,
) -> DataFrame:
    """Event-time bucket statistics over feed files arriving in folder ``arrivals``."""
    out, ckpt = _folders(spark, "event-time-stats", out_dir, checkpoint)
    records = sources.feed_files(spark, arrivals, MAX_SLICES, _arrival_schema(spark, arrivals))
    event_time.run_event_time(
        spark, decode.decode_feed(records), out, ckpt, event_time.closed_bucket_stats, lateness_s, trigger=trigger, block=True
    )
    return event_time.emitted(spark, out, event_time.stats_schema())


def forecast_event_time(
    spark: SparkSession,
    root: str,
    arrivals: str,
    lateness_s: float = 10.0,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    trigger: str | None = None,
) -> DataFrame:
    """Forecasts on closed event-time buckets over feed files arriving in ``arrivals``."""
    out, ckpt = _folders(spark, "event-time-forecast", out_dir, checkpoint)
    model = stored_model(spark, root, REGRESSION_V2)
    records = sources.feed_files(spark, arrivals, MAX_SLICES, _arrival_schema(spark, arrivals))
    event_time.run_event_time(
        spark,
        decode.decode_feed(records),
        out,
        ckpt,
        lambda closed: event_time.closed_bucket_forecasts(closed, model),
        lateness_s,
        trigger=trigger,
        block=True,
    )
    return event_time.emitted(spark, out, event_time.forecast_schema())


def _arrival_schema(spark: SparkSession, folder: str):
    """The feed schema plus any partition columns of the arrival folder."""
    found = spark.read.parquet(folder).schema
    base = SCHEMAS["sensor_feed"]
    extra = [f for f in found.fields if f.name not in base.fieldNames()]
    return StructType(list(base.fields) + extra)

