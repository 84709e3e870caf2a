"""Models trained on CSV exports and used on the stream."""

import pytest
from pyspark.sql import functions as F

from sensorcast.operators import decode, scoring, stats
from sensorcast.plans import streams, training
from sensorcast.sources.history import read_history_csv
from sensorcast.sources.models import saved_weights
from sensorcast.spec import DEFAULT_SPEC


def test_train_on_exports_and_predict_the_feed(spark, sf0001, scratch):
    history = spark.read.parquet(f"{sf0001}/sensor_history.parquet")
    exports, where = f"{scratch}/exports", dict(models_dir=f"{scratch}/models", out_dir=f"{scratch}/out", checkpoint=f"{scratch}/checkpoint")
    history.repartition("sensor").write.partitionBy("sensor").option("header", True).csv(exports)

    back = read_history_csv(spark, exports)
    columns = DEFAULT_SPEC.reading_columns
    assert back.select(*columns).exceptAll(history.select(*columns)).count() == 0
    assert back.count() == history.count()
    assert back.select("sensor").distinct().count() == history.select("sensor").distinct().count()

    got = streams.train_and_predict(spark, exports, sf0001, **where)
    # The same models as from the table with its sensor column.
    forecaster = saved_weights(f"{scratch}/models/v1/forecaster", DEFAULT_SPEC.features)
    direct = training.train_forecaster(spark, sf0001).orderBy("position").collect()
    assert forecaster.weights == pytest.approx([r.weight for r in direct], rel=1e-6, abs=1e-12)

    readings = stats.with_slice_stats(decode.decode_feed(spark.read.parquet(f"{sf0001}/sensor_feed.parquet")))
    expected = scoring.score(readings, forecaster).select("topic", "partition", "offset", F.col("prediction").alias("expected"))
    both = got.join(expected, ["topic", "partition", "offset"])
    assert both.count() == got.count() == expected.count()
    assert both.filter(~F.col("prediction").eqNullSafe(F.col("expected")) & (F.abs(F.col("prediction") - F.col("expected")) > 1e-6)).count() == 0
    assert got.filter(F.col("prediction").isNull() != F.col("probability").isNull()).count() == 0

    again = streams.train_and_predict(spark, exports, sf0001, **where)  # nothing new to score
    assert again.count() == got.count()
