"""Running streaming queries and keeping small facts beside their checkpoints."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or ``"available-now"`` drains what is there and stops; else a processing-time interval."""
    if trigger is None or trigger == "available-now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def wait(query: StreamingQuery, block: bool) -> StreamingQuery:
    if block:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def drain(query: StreamingQuery) -> None:
    """Let a query with an interval trigger read all that waits, in as many batches as its limits ask for, and stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting for the queries started inside; they keep it for as long as they run."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """More and smaller tasks behind each shuffle of the queries started inside, as many as the data needs.

    Adaptive execution joins small ones, but never splits what lies in one of too few.
    """
    adaptive = "spark.sql.adaptive"
    with setting(spark, f"{adaptive}.coalescePartitions.initialPartitionNum", "1000"), setting(spark, f"{adaptive}.advisoryPartitionSizeInBytes", "16m"):
        yield


def write_by_metric(rows: DataFrame, path: str, format: str = "parquet") -> None:
    """Write one folder per metric. A task keeps a file open for each, so it doesn't sort its rows by metric first."""
    with setting(rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "64"):
        writer = rows.write.mode("errorifexists").partitionBy("metric").option("parquet.block.size", 16 << 20)
        writer.format(format).save(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def pinned_value(spark: SparkSession, path: str, value: str) -> str:
    """Return the value stored at ``path``, storing ``value`` there first if absent.

    Used to keep a stream's wall-clock origin beside its checkpoint, so a
    restarted query stamps replayed points exactly as before.
    """
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        stream = fs.open(hpath)
        try:
            reader = spark.sparkContext._jvm.java.io.BufferedReader(
                spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            return reader.readLine().strip()
        finally:
            stream.close()
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(value.encode("utf-8")))
    finally:
        out.close()
    return value


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` finished. The folder itself exists from its start."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_back(spark: SparkSession, path: str, schema, format: str = "parquet") -> DataFrame:
    """Read a table a job wrote, with its schema; empty when nothing was written."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(format).load(path).select(*schema.fieldNames())


def batch_path(root: str, name: str, batch_id: int) -> str:
    """Folder of one micro-batch's output in a table partitioned by batch id."""
    return f"{root.rstrip('/')}/{name}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write a micro-batch's rows to their own partition, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, name, batch_id))


def console_preview(stream: DataFrame, n: int = 1, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Print the first ``n`` rows of every micro-batch, for watching a stream by eye."""
    writer = stream.writeStream.format("console").option("numRows", n).option("truncate", False)
    return with_trigger(writer, trigger).start()
