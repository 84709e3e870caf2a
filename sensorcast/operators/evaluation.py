"""Forecast and classifier error reports, per sensor and overall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.operators.features import is_usable
from sensorcast.spec import DEFAULT_SPEC, SensorSpec


def _rmse(err: Column) -> Column:
    return F.sqrt(F.avg(err * err))


def persistence_baseline(training: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Error of forecasting the label by the current target, per sensor and overall.

    A ``rollup`` adds the all-sensor row (sensor NULL) in the same
    aggregation.
    """
    rows = training.filter(is_usable([spec.target, "label"]))
    err = F.col(spec.target) - F.col("label")
    out = rows.rollup(*spec.keys).agg(
        F.count(F.lit(1)).alias("n"),
        _rmse(err).alias("rmse"),
        F.avg("label").alias("mean_label"),
        F.avg(F.col("labelC").cast("double")).alias("share_above"),
    )
    return out.select(*spec.keys, "n", "rmse", "mean_label", "share_above")


def forecast_error_report(scored: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Per sensor: n, RMSE, MAE and bias of the forecast, next to the persistence RMSE."""
    rows = scored.filter(is_usable(["prediction", "label", spec.target]))
    err = F.col("prediction") - F.col("label")
    return rows.groupBy(*spec.keys).agg(
        F.count(F.lit(1)).alias("n"),
        _rmse(err).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        _rmse(F.col(spec.target) - F.col("label")).alias("persistence_rmse"),
        F.avg(err).alias("bias"),
    )


def compare_models(scored: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Per sensor RMSE of two forecasts ``prediction_v1``/``prediction_v2`` and which is better."""
    rows = scored.filter(is_usable(["prediction_v1", "prediction_v2", "label", spec.target]))
    out = rows.groupBy(*spec.keys).agg(
        F.count(F.lit(1)).alias("n"),
        _rmse(F.col("prediction_v1") - F.col("label")).alias("rmse_v1"),
        _rmse(F.col("prediction_v2") - F.col("label")).alias("rmse_v2"),
        _rmse(F.col(spec.target) - F.col("label")).alias("persistence_rmse"),
    )
    better = (
        F.when(F.col("rmse_v2") < F.col("rmse_v1"), 2).when(F.col("rmse_v1") < F.col("rmse_v2"), 1).otherwise(0)
    )
    return out.withColumn("better", better.cast("int"))


# Probability blocks the ordered negative counts are split into. Scores gather
# near 0 and 1, so blocks are narrow; a sensor's totals of them still fit one task.
AUC_BLOCKS = 1 << 22


def classifier_metrics(classified: DataFrame, spec: SensorSpec = DEFAULT_SPEC, blocks: int = AUC_BLOCKS) -> DataFrame:
    """Per sensor: n, positives, accuracy and ROC AUC (ties count one half).

    AUC is the Mann-Whitney statistic: for each distinct score, positives
    times (negatives scored lower + half the negatives scored equal). Rows
    first collapse to counts per (sensor, score); the running count of
    negatives below each score is then taken in two levels, inside
    (sensor, score block) and across a sensor's block totals, so no sensor's
    scores meet in one task.
    """
    keys = list(spec.keys)
    rows = classified.filter(F.col("probability").isNotNull())
    pos = (F.col("labelC") == 1).cast("long")
    per_score = rows.groupBy(*keys, "probability").agg(
        F.sum(pos).alias("_pos"),
        F.sum(1 - pos).alias("_neg"),
        F.sum((F.col("predicted_class") == F.col("labelC")).cast("long")).alias("_hit"),
    ).withColumn("_block", F.floor(F.col("probability") * F.lit(blocks)).cast("long"))
    inner = Window.partitionBy(*keys, "_block").orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    local = per_score.withColumn("_neg_local", F.coalesce(F.sum("_neg").over(inner), F.lit(0)))
    totals = per_score.groupBy(*keys, "_block").agg(F.sum("_neg").alias("_block_neg"))
    across = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_block_neg").over(across), F.lit(0))).drop("_block_neg")
    ranked = local.join(offsets, [*keys, "_block"]).withColumn("_neg_below", F.col("_offset") + F.col("_neg_local"))
    out = ranked.groupBy(*keys).agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("n"),
        F.sum("_pos").alias("n_positive"),
        F.sum("_neg").alias("_n_negative"),
        F.sum("_hit").alias("_hits"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * F.lit(0.5))).alias("_wins"),
    )
    auc = F.when(
        (F.col("n_positive") > 0) & (F.col("_n_negative") > 0),
        F.col("_wins") / (F.col("n_positive").cast("double") * F.col("_n_negative").cast("double")),
    )
    return out.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        F.col("n_positive").cast("bigint").alias("n_positive"),
        (F.col("_hits") / F.col("n")).alias("accuracy"),
        auc.alias("auc"),
    )


def top_n_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows per key in the given order, with a 1-based rank.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so at most n rows per key and partition cross it.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)


def preview(df: DataFrame, n: int = 1, order_by: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in a repeatable order when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
