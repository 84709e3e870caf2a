"""Delivery receipts: outcomes, per-batch reports, retries and endpoint health.

Receipts repeat when a delivery log is replayed; rows sharing a receipt id
are copies, so deduplication keys on the id alone. Every report is a
grouped aggregation with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.time import utc_minute

# HTTP statuses a time-series put endpoint answers with, and their outcome.
STATUS_OUTCOMES = {
    200: "success",
    204: "success",
    400: "bad_request",
    404: "not_found",
    405: "method_not_allowed",
    406: "not_acceptable",
    408: "timeout",
    413: "too_large",
    500: "server_error",
    501: "not_implemented",
    503: "unavailable",
}
# Statuses worth sending again; NULL (no response) is retryable too.
RETRYABLE = (408, 500, 503)
SUCCESS = (200, 204)


def distinct_receipts(receipts: DataFrame) -> DataFrame:
    """One row per receipt id (repeated rows are copies)."""
    return receipts.dropDuplicates(["receipt_id"])


def outcome_of(status):
    expr = F.when(status.isNull(), F.lit("no_response"))
    for code, label in STATUS_OUTCOMES.items():
        expr = expr.when(status == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit("unknown"))


def is_retryable(status):
    return status.isNull() | status.isin(*RETRYABLE)


def classify_receipts(receipts: DataFrame) -> DataFrame:
    """(receipt_id, batch_id, status, outcome, retryable) per distinct receipt."""
    st = F.col("status")
    return distinct_receipts(receipts).select(
        "receipt_id", "batch_id", "status", outcome_of(st).alias("outcome"), is_retryable(st).alias("retryable")
    )


def reply_counts(reply):
    """(failed, success) from a JSON object reply whose two fields are whole numbers.

    The reply is read as the only element of an array, which fails if any text
    follows the object.
    """
    objects = F.from_json(F.concat(F.lit("["), reply, F.lit("]")), "array<struct<failed: bigint, success: bigint>>")
    parsed = F.when(F.size(objects) == 1, F.get(objects, 0))
    ok = F.coalesce(reply.rlike(r"^\s*\{"), F.lit(False)) & parsed["failed"].isNotNull() & parsed["success"].isNotNull()
    return ok, parsed


def delivery_report(receipts: DataFrame) -> DataFrame:
    """Per micro-batch: requests, points sent, and the server's failed and success counts."""
    ok, parsed = reply_counts(F.col("reply"))
    return (
        distinct_receipts(receipts)
        .select("batch_id", "n_points", ok.alias("_ok"), parsed.alias("_p"))
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.sum("n_points").cast("bigint").alias("n_points"),
            F.sum(F.when(F.col("_ok"), F.col("_p.failed")).otherwise(F.lit(0))).cast("bigint").alias("failed"),
            F.sum(F.when(F.col("_ok"), F.col("_p.success")).otherwise(F.lit(0))).cast("bigint").alias("success"),
            F.sum(F.when(F.col("_ok"), F.lit(0)).otherwise(F.lit(1))).cast("bigint").alias("n_unparsed"),
        )
    )


def slice_report(receipts: DataFrame) -> DataFrame:
    """Per slice of broker time: points published, acknowledged by the endpoint, and the rest.

    A request that was tried again counts once, by its last attempt.
    """
    requests = (
        distinct_receipts(receipts)
        .groupBy("batch_id", "slice", "shard", "chunk")
        .agg(F.max_by(F.struct("n_points", "reply"), "attempt").alias("last"))
    )
    ok, parsed = reply_counts(F.col("last.reply"))
    counts = requests.groupBy("slice").agg(
        F.sum("last.n_points").cast("bigint").alias("published"),
        F.sum(F.when(ok, parsed["success"]).otherwise(0)).cast("bigint").alias("acknowledged"),
    )
    return counts.withColumn("unacknowledged", F.col("published") - F.col("acknowledged"))


def pending_retries(receipts: DataFrame) -> DataFrame:
    """Request chunks never delivered whose latest attempt failed in a retryable way.

    The latest attempt is the highest attempt, then latest sent_at, then
    highest receipt id: a ``max`` over a struct in that order, which Spark
    aggregates partially before the shuffle.
    """
    latest = F.max(
        F.struct("attempt", "sent_at", "receipt_id", "status", "endpoint")
    ).alias("_latest")
    per_chunk = (
        distinct_receipts(receipts)
        .groupBy("batch_id", "shard", "chunk")
        .agg(latest, F.max(F.col("status").isin(*SUCCESS)).alias("_delivered"))
    )
    return per_chunk.filter(
        ~F.coalesce(F.col("_delivered"), F.lit(False)) & is_retryable(F.col("_latest.status"))
    ).select(
        "batch_id",
        "shard",
        "chunk",
        F.col("_latest.attempt").alias("attempt"),
        F.col("_latest.status").alias("status"),
        F.col("_latest.endpoint").alias("endpoint"),
        F.col("_latest.sent_at").alias("sent_at"),
    )


def endpoint_health(receipts: DataFrame) -> DataFrame:
    """Per endpoint and UTC minute: requests, successes, failures, points, retries."""
    success = F.col("status").isin(*SUCCESS)
    return (
        distinct_receipts(receipts)
        .withColumn("minute", utc_minute(F.col("sent_at")))
        .groupBy("endpoint", "minute")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.sum(F.when(success, 1).otherwise(0)).cast("bigint").alias("n_success"),
            F.sum(F.when(success, 0).otherwise(1)).cast("bigint").alias("n_failed"),
            F.sum("n_points").cast("bigint").alias("n_points"),
            F.sum(F.when(F.col("attempt") > 1, 1).otherwise(0)).cast("bigint").alias("n_retries"),
        )
    )
