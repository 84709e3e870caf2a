"""Landing the raw feed exactly once, and merging live readings into a current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from sensorcast.functions.time import utc_date
from sensorcast.sources.tables import SCHEMAS
from sensorcast.spec import READING_COLUMNS
from sensorcast.operators import decode, feed
from sensorcast.streaming import runtime
from sensorcast.streaming.sources import FEED_COLUMNS


def land_feed(records: DataFrame, out_dir: str, checkpoint: str, trigger: str | None = "5 seconds", block: bool = False):
    """Append every broker record unchanged, plus its UTC ``ingest_date``.

    The Parquet file sink records each committed batch in its metadata log
    and the checkpoint holds the source offsets, so after any stop and
    restart the table holds each (topic, partition, offset) exactly once.
    Output is partitioned by ``ingest_date``. Bound batch sizes on the
    source (``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``).
    """
    rows = records.select(*FEED_COLUMNS, utc_date(F.col("timestamp")).alias("ingest_date"))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("ingest_date")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    return runtime.wait(runtime.with_trigger(writer, trigger).start(), block)


def append(rows: DataFrame, out_dir: str, checkpoint: str, trigger: str | None = "5 seconds", block: bool = False):
    """Append a stream's rows to a Parquet table, each exactly once whatever the restarts."""
    writer = rows.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    return runtime.wait(runtime.with_trigger(writer, trigger).start(), block)


def merge_readings(records: DataFrame, table_dir: str, checkpoint: str, trigger: str | None = "5 seconds", block: bool = False):
    """Merge each micro-batch of decoded readings into the current readings table.

    Each batch is reduced to its latest reading per (sensor, time) and
    stored under its batch id; a replayed batch rewrites the same
    partition, so it changes nothing. :func:`current_table` reduces the
    batches with the same associative rule, giving the same table whatever
    the batching.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        reduced = feed.current_readings(decode.decode_feed(batch), keep_timestamp=True)
        runtime.write_batch(reduced, table_dir, "batches", batch_id)

    writer = records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return runtime.wait(runtime.with_trigger(writer, trigger).start(), block)


MERGED_SCHEMA = T.StructType(
    [T.StructField("sensor", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in READING_COLUMNS]
    + [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
LANDED_SCHEMA = T.StructType(list(SCHEMAS["sensor_feed"].fields) + [T.StructField("ingest_date", T.DateType())])


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current readings: latest arrival per (sensor, time) over all merged batches."""
    merged = runtime.read_back(spark, f"{table_dir.rstrip('/')}/batches", MERGED_SCHEMA)
    return feed.current_readings(merged)


def landed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed feed with its ingest date."""
    return runtime.read_back(spark, out_dir, LANDED_SCHEMA)
