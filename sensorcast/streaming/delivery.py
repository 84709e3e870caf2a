"""Sending request bodies to put endpoints and recording one receipt per request.

Delivery is a side effect, so it runs once per micro-batch inside
``foreachBatch`` and its receipts are written straight away; reports
then read the stored receipts instead of re-running the requests.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.operators.receipts import RETRYABLE

# A transport sends one body to one endpoint and returns (status, reply);
# status is None when no response arrived.
Transport = Callable[[str, str], tuple]

RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("slice", T.LongType()),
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


class HttpTransport:
    """POST JSON bodies with urllib; connection errors give status None."""

    def __init__(self, timeout_s: float = 10.0):
        self.timeout_s = timeout_s

    def __call__(self, endpoint: str, body: str) -> tuple:
        req = urllib.request.Request(
            endpoint, data=body.encode("utf-8"), headers={"Content-Type": "application/json"}, method="POST"
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, OSError):
            return None, None


def dry_run(endpoint: str, body: str) -> tuple:
    """Answer a request as a put endpoint would, sending nothing: a transport for rehearsals.

    A point counts as failed if it has no tag, no time (its reading's time is not a
    finite number) or an infinite value.
    """
    points = json.loads(body)
    points = points if isinstance(points, list) else [points]
    failed = sum(not p.get("tags") or "timestamp" not in p or p["value"] in ("Infinity", "-Infinity") for p in points)
    return 200, json.dumps({"failed": failed, "success": len(points) - failed})


def deliver(payloads: DataFrame, transport: Transport, max_attempts: int = 3, backoff_s: float = 0.5) -> DataFrame:
    """Send each (slice, shard, chunk, endpoint, n_points, body) row; one receipt row per attempt.

    Retryable failures (408, 500, 503, no response) are tried again up to
    ``max_attempts``; after the last one the job fails, so that its micro-batch
    counts as unsent and is sent again on restart. Requests run in the executors,
    one partition at a time per task.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                for attempt in range(1, max_attempts + 1):
                    sent_at = pd.Timestamp.now(tz="UTC")
                    status, reply = transport(row.endpoint, row.body)
                    out.append(
                        (int(row.slice), row.shard, int(row.chunk), attempt, row.endpoint, int(row.n_points), status, reply, sent_at)
                    )
                    if status is not None and status not in RETRYABLE:
                        break
                    if attempt == max_attempts:
                        raise RuntimeError(f"{row.endpoint} took no points of {row.shard} in {attempt} attempts, last status {status}")
                    time.sleep(backoff_s * attempt)
            frame = pd.DataFrame(out, columns=[f.name for f in RECEIPT_SCHEMA.fields])
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    return payloads.select("slice", "shard", "chunk", "endpoint", "n_points", "body").mapInPandas(send, RECEIPT_SCHEMA)


def number_receipts(receipts: DataFrame, batch_id: int) -> DataFrame:
    """Add the micro-batch id and a receipt id unique within it."""
    return receipts.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).withColumn(
        "receipt_id", F.lit(int(batch_id)).cast("bigint") * F.lit(1 << 32) + F.monotonically_increasing_id()
    )
