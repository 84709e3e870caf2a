"""Jobs over the delivery receipts of put requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorcast.operators import receipts
from sensorcast.sources.tables import read_table


def classify_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct receipt labelled by its HTTP status, and whether to retry."""
    return receipts.classify_receipts(read_table(spark, root, "put_receipts"))


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch: requests, points sent, and the server's failed and success counts."""
    return receipts.delivery_report(read_table(spark, root, "put_receipts"))


def pending_retries(spark: SparkSession, root: str) -> DataFrame:
    """Request chunks whose latest attempt failed retryably and that never succeeded."""
    return receipts.pending_retries(read_table(spark, root, "put_receipts"))


def endpoint_health(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint and minute: requests, successes, failures, points and retries."""
    return receipts.endpoint_health(read_table(spark, root, "put_receipts"))
