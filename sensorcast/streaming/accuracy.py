"""Keeping live forecasts until the readings they predicted have arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorcast.operators import live, scoring
from sensorcast.streaming import holding, runtime

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("sensor", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("ts", T.DoubleType()),
        T.StructField("ethylene", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)


def keep_forecasts(
    records: DataFrame,
    model: scoring.LinearWeights,
    out_dir: str,
    checkpoint: str,
    trigger: str | None = "5 seconds",
    block: bool = False,
    slice_lag_s: float | None = None,
) -> StreamingQuery:
    """Store the forecast of each live reading, a folder per batch that a replay rewrites."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        forecasts = live.predict_records(batch, {"prediction": scoring.linear_margin(model)})
        runtime.write_batch(live.keep_latest(forecasts), out_dir, "forecasts", batch_id)

    return holding.run_slices(records, keep, checkpoint, slice_lag_s, trigger, block)


def accuracy_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """Error per sensor and minute of all forecasts whose reading has arrived; can be asked while the stream runs."""
    stored = runtime.read_back(spark, f"{out_dir.rstrip('/')}/forecasts", FORECAST_SCHEMA)
    return live.accuracy_per_minute(live.keep_latest(stored))
