"""Jobs exporting readings and forecasts as tagged metric points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.operators import decode, payloads, points, reconcile, scoring, stats
from sensorcast.plans.scoring import REGRESSION_V2, stored_model
from sensorcast.session import run_dir
from sensorcast.sources.tables import read_table
from sensorcast.streaming import outbox
from sensorcast.streaming.runtime import read_back, small_tasks, write_by_metric
from sensorcast.spec import DEFAULT_SPEC, SensorSpec


def _observations(spark: SparkSession, root: str, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    # The region joins onto readings, before they fan out into 17 points each.
    hist = points.with_region(read_table(spark, root, "sensor_history"), read_table(spark, root, "sensor_sites"))
    return points.observation_points(hist, spec, keep=["region"])


def observation_lines(spark: SparkSession, root: str) -> DataFrame:
    """Recorded readings as text metric lines, 17 per reading, tagged by sensor and region."""
    out = points.points_to_lines(_observations(spark, root))
    return out.select("sensor", "metric", "timestamp", "line")


def line_sensor(line: Column) -> Column:
    """The sensor tag of a metric line, NULL when missing or empty. It ends where the region tag begins."""
    tag = " SENSOR="
    at = F.instr(line, tag)
    return F.when(at > 0, F.nullif(F.substring_index(F.substring(line, at + len(tag), F.lit(1 << 30)), " REGION=", 1), F.lit("")))


def line_timestamp(line: Column) -> Column:
    """The time of a metric line. A reading without a finite time has none: its value, never a whole number, comes second."""
    return F.substring_index(F.substring_index(line, " ", 2), " ", -1).try_cast("bigint")


def write_observation_lines(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the lines as text files, one folder per metric (``metric=<name>``), and return them as read back.

    Without ``path`` they go to a fresh folder under the session's checkpoint folder.
    """
    path = path or run_dir(spark, "observation-lines")
    lines = observation_lines(spark, root)
    write_by_metric(lines.select("metric", "line"), path, "text")
    schema = T.StructType([T.StructField("line", T.StringType()), T.StructField("metric", T.StringType())])
    stored = read_back(spark, path, schema, "text")
    line = F.col("line")
    return stored.select(line_sensor(line).alias("sensor"), "metric", line_timestamp(line).alias("timestamp"), "line")


def observation_json(spark: SparkSession, root: str) -> DataFrame:
    """Recorded readings as JSON put objects with string timestamp and value."""
    out = points.points_to_json(_observations(spark, root))
    return out.select("sensor", "metric", "timestamp", "json")


def sensor_tags(spark: SparkSession, root: str) -> DataFrame:
    """The tag map each registered sensor's points carry."""
    return points.sensor_tags(read_table(spark, root, "sensor_sites"))


def backfill_points(spark: SparkSession, root: str, model_id: int = REGRESSION_V2, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """The whole history scored on its bucket statistics, as observation and forecast points."""
    model = stored_model(spark, root, model_id, spec)
    hist = read_table(spark, root, "sensor_history")
    scored = scoring.score(stats.with_bucket_stats(hist, spec), model)
    regions = points.with_region(
        scored.select(*spec.keys, *spec.reading_columns, "prediction"), read_table(spark, root, "sensor_sites")
    )
    tagged = points.tag_points(points.forecast_points(regions, spec, keep=["region"]))
    return tagged.select("sensor", "metric", "timestamp", "value", "tags")


def write_backfill_points(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the backfilled points partitioned by metric and return them as read back.

    Without ``path`` they go to a fresh folder under the session's checkpoint folder.
    """
    path = path or run_dir(spark, "backfill-points")
    table = backfill_points(spark, root)
    with small_tasks(spark):
        write_by_metric(table, path)
    return read_back(spark, path, table.schema)


def _received_points(spark: SparkSession, root: str) -> DataFrame:
    return decode.decode_metric_lines(read_table(spark, root, "metric_lines"))


def missing_points(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Report the recorded points that were never received, and write them as JSON put objects to ``path``/points.

    Without ``path`` they go to a fresh folder under the session's checkpoint folder.
    """
    path = path or run_dir(spark, "missing-points")
    tables = (read_table(spark, root, "sensor_history"), _received_points(spark, root), read_table(spark, root, "sensor_sites"))
    instants = reconcile.recorded_instants(*tables)
    instants.write.mode("errorifexists").parquet(f"{path}/instants")
    recorded = reconcile.recorded_points(read_back(spark, f"{path}/instants", instants.schema))
    missing = points.points_to_json(recorded.filter(~F.col("is_received")))
    missing.select("sensor", "metric", "timestamp", "json").write.mode("errorifexists").parquet(f"{path}/points")
    return reconcile.missing_report(recorded)


def request_payloads(spark: SparkSession, root: str, size: int = 50) -> DataFrame:
    """Received points batched into put bodies of at most ``size``, per sensor and minute."""
    return payloads.request_payloads(_received_points(spark, root), size)


def deliver_points(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    transport: outbox.AttemptTransport = outbox.unsteady_endpoint,
    endpoints: tuple[str, ...] = (payloads.DEFAULT_ENDPOINT,),
    max_attempts: int = 4,
    backoff_s: float = 0.0,
) -> DataFrame:
    """Send the received points' requests until each has a final answer or no attempts left, and report on each.

    ``folder`` keeps the requests and one receipt per attempt; given again, it goes on where
    the last run stopped. The default endpoint is a rehearsal that sends nothing.
    """
    folder = folder or run_dir(spark, "outbox")
    requests = payloads.route_payloads(payloads.request_payloads(_received_points(spark, root)), endpoints)
    outbox.send_open(spark, requests, folder, transport, max_attempts, backoff_s)
    return outbox.answers(spark, folder)


def route_payloads(
    spark: SparkSession, root: str, endpoints: tuple[str, ...] = (payloads.DEFAULT_ENDPOINT,)
) -> DataFrame:
    """Each put body assigned to an endpoint, round robin by chunk number."""
    out = payloads.route_payloads(payloads.request_payloads(_received_points(spark, root)), endpoints)
    return out.select("shard", "chunk", "n_points", "endpoint")
