"""The training table and the feature layout the models consume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.operators.labels import join_label_in_bucket
from sensorcast.operators.stats import with_bucket_stats
from sensorcast.spec import DEFAULT_SPEC, SensorSpec


def training_table(history: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Readings with their bucket statistics and the target ``horizon`` later.

    Statistics come first and cover every reading, including those the
    label join then drops. Columns: keys, label, labelC, ts, target,
    channels, then the 34 statistics.
    """
    if spec.horizon < spec.width:
        raise ValueError("horizon must be at least the bucket width, or labels leak into features")
    stats = with_bucket_stats(history, spec)
    labelled = join_label_in_bucket(stats, history, spec)
    return labelled.select(
        *spec.keys, "label", "labelC", spec.time_col, spec.target, *spec.channels, *spec.stat_columns
    )


def balanced(items: list[Column], op) -> Column:
    """Combine columns pairwise into a tree of depth log2(n), not a chain of depth n.

    Keeps expression trees shallow when many columns are combined.
    """
    items = list(items)
    while len(items) > 1:
        items = [op(items[i], items[i + 1]) if i + 1 < len(items) else items[i] for i in range(0, len(items), 2)]
    return items[0]


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def usable_sql(columns: list[str] | tuple[str, ...]) -> str:
    """SQL text that is true when every named column is neither NULL nor NaN."""
    return " AND ".join(f"({quoted(c)} IS NOT NULL AND NOT isnan({quoted(c)}))" for c in columns)


def is_usable(columns: list[str] | tuple[str, ...]) -> Column:
    """True when every named column is neither NULL nor NaN.

    Built as one SQL expression: one call into the JVM instead of a few
    hundred when there are 50 columns.
    """
    return F.expr(usable_sql(columns))


def usable_rows(training: DataFrame, spec: SensorSpec = DEFAULT_SPEC, label: str = "label") -> DataFrame:
    """Training rows whose features and label are all present and not NaN."""
    return training.filter(is_usable([*spec.features, label]))


def feature_array(spec: SensorSpec = DEFAULT_SPEC) -> Column:
    """The features as one ordered ``array<double>``; NULL and NaN members kept."""
    return F.array(*[F.col(c) for c in spec.features])


def feature_vectors(training: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """(keys, ts, label, labelC, features) with the 50 features packed in order."""
    return training.select(*spec.keys, spec.time_col, "label", "labelC", feature_array(spec).alias("features"))


def feature_scaling_stats(training: DataFrame, spec: SensorSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean and sample standard deviation of each feature and the label.

    Over usable rows; one output row per column: name, position (features
    0..49, label last), n, mean, stddev. Each usable row is unpivoted into
    (position, value) pairs and aggregated per position, a narrow
    aggregation Spark compiles to one code-generated stage with partial
    aggregation; a 102-aggregate single row exceeds the field limit for
    generated code and runs interpreted.
    """
    names = [*spec.features, "label"]
    usable = usable_rows(training, spec)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).alias("value")) for i, c in enumerate(names)])
    ).alias("p")
    per_position = (
        usable.select(pairs)
        .groupBy(F.col("p.position").alias("position"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("p.value").alias("mean"), F.stddev_samp("p.value").alias("stddev"))
    )
    name_of = F.element_at(F.array(*[F.lit(c) for c in names]), F.col("position") + 1)
    return per_position.select(name_of.alias("name"), "position", "n", "mean", "stddev")
