"""Jobs over the raw live feed, the landing-folder lines and received metric lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorcast.operators import catalog, decode, drift, feed, stats
from sensorcast.session import run_dir
from sensorcast.sources.tables import read_table
from sensorcast.streaming.runtime import read_back


def readings_from_feed(spark: SparkSession, root: str) -> DataFrame:
    return decode.decode_feed(read_table(spark, root, "sensor_feed"))


def decode_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings from every broker record that decodes; others are left out."""
    return readings_from_feed(spark, root)


def decode_feed_strict(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`decode_feed`, but the job fails on the first undecodable record."""
    return decode.decode_feed(read_table(spark, root, "sensor_feed"), on_error="fail")


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The broker records that do not decode, each with its reason."""
    return decode.feed_rejects(read_table(spark, root, "sensor_feed"))


def quarantine_feed_rejects(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the undecodable records to a quarantine table at ``path``, or a fresh folder, and return it."""
    path = path or run_dir(spark, "feed-rejects")
    rejects = decode.feed_rejects(read_table(spark, root, "sensor_feed"))
    rejects.write.mode("errorifexists").parquet(path)
    return read_back(spark, path, rejects.schema)


def decode_labelled_drops(spark: SparkSession, root: str) -> DataFrame:
    """Labelled examples (label, 16 features) from the landing-folder lines."""
    return decode.decode_labelled(read_table(spark, root, "labelled_drops"))


def decode_metric_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed points with tag maps from the received metric lines."""
    return decode.decode_metric_lines(read_table(spark, root, "metric_lines"))


def quarantine_metric_lines(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write every malformed metric line, raw text and reason, to a reject table at ``path``."""
    rejects = decode.metric_line_rejects(read_table(spark, root, "metric_lines"))
    rejects.write.mode("errorifexists").parquet(path)
    return read_back(spark, path, rejects.schema)


def load_metric_lines(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """The points of the received lines; every line dropped on the way is kept in a table at ``rejects``."""
    quarantine_metric_lines(spark, root, rejects or run_dir(spark, "metric-line-rejects"))
    return decode_metric_lines(spark, root)


def metric_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Malformed metric lines with the reason each fails."""
    return decode.metric_line_rejects(read_table(spark, root, "metric_lines"))


def slice_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 5 s slice of broker arrival time: count, means and variances."""
    return stats.slice_stats(readings_from_feed(spark, root))


def with_slice_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each decoded live reading with its sensor's statistics over its arrival slice."""
    return stats.with_slice_stats(readings_from_feed(spark, root))


def feed_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offsets, counts and broker time range of the feed."""
    return feed.feed_offsets(read_table(spark, root, "sensor_feed"))


def feed_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Record values repeated under new offsets within a topic partition."""
    return feed.feed_duplicates(read_table(spark, root, "sensor_feed"))


def feed_lateness(spark: SparkSession, root: str, lateness_s: float = 10.0) -> DataFrame:
    """How late each decoded reading arrived relative to its event time."""
    return feed.feed_lateness(readings_from_feed(spark, root), lateness_s)


def latest_readings(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """The n most recent decoded readings of each sensor."""
    return feed.latest_readings(readings_from_feed(spark, root), n)


def upsert_feed_readings(spark: SparkSession, root: str) -> DataFrame:
    """The current readings table: one row per (sensor, time), latest arrival winning."""
    return feed.current_readings(readings_from_feed(spark, root))


def sensor_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Sensors in history, feed and site register, with their row counts."""
    return feed.sensor_coverage(
        read_table(spark, root, "sensor_history"),
        readings_from_feed(spark, root),
        read_table(spark, root, "sensor_sites"),
    )


def _distinct_points(spark: SparkSession, root: str) -> DataFrame:
    """Points of the received lines, lines with identical text counted once."""
    return decode.decode_metric_lines(catalog.distinct_lines(read_table(spark, root, "metric_lines")))


def metric_series_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The distinct series in the received metric lines with counts and time range."""
    return catalog.metric_series_catalog(_distinct_points(spark, root))


def rollup_points(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write one-minute aggregates of the received series to a table and return it as read back.

    Without ``path`` the table goes to a fresh folder under the session's checkpoint folder.
    """
    table = catalog.rollup_points(_distinct_points(spark, root))
    path = path or run_dir(spark, "rollup")
    table.write.mode("errorifexists").parquet(path)
    return read_back(spark, path, table.schema)


def feed_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each sensor channel of the live feed has drifted from the history.

    The limits of the medians are kept in a fresh folder under the session's checkpoint folder.
    """
    history, live = read_table(spark, root, "sensor_history"), readings_from_feed(spark, root)
    limits, path = drift.drift_limits(history, live), run_dir(spark, "drift-limits")
    limits.write.mode("errorifexists").parquet(path)
    return drift.drift_report(history, live, read_back(spark, path, limits.schema))


def forecast_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Published forecasts paired with the observed target at the same time and sensor."""
    return catalog.forecast_alignment(_distinct_points(spark, root))
