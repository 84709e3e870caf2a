"""Requests that stay in a folder until their endpoint has answered them.

``requests`` holds the bodies to send, written once. ``receipts`` is the log: one row per
attempt, added task by task, so the answers of finished tasks survive a failure of the job.
A restart reads the log and sends only what has no final answer yet.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.operators.receipts import RETRYABLE, is_retryable, reply_counts
from sensorcast.session import ship_package
from sensorcast.streaming import runtime

# Sends a body to an endpoint, saying which attempt this is; returns (status, reply).
AttemptTransport = Callable[[str, str, int], tuple]

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.StringType()),
        T.StructField("chunk", T.IntegerType()),
        T.StructField("n_points", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("endpoint", T.StringType()),
    ]
)
LOG_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.StringType()),
        T.StructField("chunk", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("n_points", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("reply", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)


def unsteady_endpoint(endpoint: str, body: str, attempt: int) -> tuple:
    """Answer as an endpoint that is at times unavailable, for rehearsals; nothing is sent.

    It turns away up to four attempts at a request, by its number of points, and fails
    points without tags or with a value that is no finite number.
    """
    points = json.loads(body)
    points = points if isinstance(points, list) else [points]
    if attempt <= len(points) % 5:
        return 503, ""
    failed = sum(not p.get("tags") or p.get("value") in ("NaN", "Infinity", "-Infinity") for p in points)
    return 200, json.dumps({"failed": failed, "success": len(points) - failed})


def _tried(log: DataFrame) -> DataFrame:
    """Per request, the attempts made and its final answer, if it has one."""
    final = F.max(F.when(~is_retryable(F.col("status")), F.struct("status", "reply")))
    return log.groupBy("shard", "chunk").agg(F.max("attempt").alias("attempts"), final.alias("final"))


def send_open(
    spark: SparkSession,
    requests: DataFrame,
    folder: str,
    transport: AttemptTransport,
    max_attempts: int = 4,
    backoff_s: float = 0.5,
    per_task: int = 500,
) -> None:
    """Send every request (shard, chunk, n_points, body, endpoint) that has no final answer in ``folder``.

    Requests are stored under ``folder`` at first and not taken from ``requests`` again. No answer
    and the statuses 408, 500 and 503 call for another attempt, up to ``max_attempts`` over all
    runs; a later run with a higher number goes on with those left. Only requests of tasks that
    were running when the job broke off can be sent twice.
    """
    ship_package(spark)
    outbox, log = f"{folder.rstrip('/')}/requests", f"{folder.rstrip('/')}/receipts"
    if not runtime.is_complete(spark, outbox):
        requests.select(*REQUEST_SCHEMA.fieldNames()).write.mode("overwrite").parquet(outbox)
    stored = runtime.read_back(spark, outbox, REQUEST_SCHEMA)
    tried = _tried(runtime.read_back(spark, log, LOG_SCHEMA))
    made = F.coalesce("attempts", F.lit(0))
    left = stored.join(tried, ["shard", "chunk"], "left").where(F.col("final").isNull() & (made < max_attempts)).select(*stored.columns, made.alias("attempts"))
    n = left.count()
    if not n:
        return

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                for attempt in range(int(row.attempts) + 1, max_attempts + 1):
                    sent_at = pd.Timestamp.now(tz="UTC")
                    status, reply = transport(row.endpoint, row.body, attempt)
                    out.append((row.shard, row.chunk, attempt, row.endpoint, row.n_points, status, reply, sent_at))
                    if status is not None and status not in RETRYABLE:
                        break
                    if attempt < max_attempts:
                        time.sleep(backoff_s * attempt)
            yield pd.DataFrame(out, columns=LOG_SCHEMA.fieldNames()).astype({"status": "Int32"})

    sent = left.repartition(-(-n // per_task)).mapInPandas(send, LOG_SCHEMA)
    # With this version of the committer a task's receipts are in place once the task ends.
    sent.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").mode("append").parquet(log)


def answers(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: ``attempts``, whether it was ``delivered``, and the points ``accepted`` and ``failed``."""
    requests = runtime.read_back(spark, f"{folder.rstrip('/')}/requests", REQUEST_SCHEMA).select("shard", "chunk", "n_points")
    tried = _tried(runtime.read_back(spark, f"{folder.rstrip('/')}/receipts", LOG_SCHEMA))
    counted, counts = reply_counts(F.col("final.reply"))
    number = lambda name: F.when(counted, counts[name]).otherwise(0).cast("bigint")
    return requests.join(tried, ["shard", "chunk"], "left").select(
        "shard",
        "chunk",
        "n_points",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.col("final").isNotNull().alias("delivered"),
        number("success").alias("accepted"),
        number("failed").alias("failed"),
    )
