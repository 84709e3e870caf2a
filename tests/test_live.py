"""Live forecasts checked against later readings, alarms, and promoting a forecaster."""

import math
import os
from pyspark.sql import functions as F

from sensorcast.operators import decode, feed, live, scoring, stats
from sensorcast.plans import training
from sensorcast.plans.scoring import REGRESSION_V2
from sensorcast.sources.tables import read_table


def expected_accuracy(records, model):
    """Per sensor and minute: n and the three errors, in plain Python from the scored readings."""
    readings = decode.decode_feed(records)
    scored = scoring.score(stats.with_slice_stats(readings), model)
    made = {(r.topic, r.partition, r.offset): r.prediction for r in scored.select("topic", "partition", "offset", "prediction").collect()}
    kept = {}
    for r in feed.current_readings(readings).collect():
        if math.isfinite(r.ts):
            kept[r.sensor, round(r.ts * 1e6)] = (r.ts, r.ethylene, made[r.topic, r.partition, r.offset])
    groups = {}
    for (sensor, tick), (_, now, forecast) in kept.items():
        ts, later, _ = kept.get((sensor, tick + 5_000_000), (0, None, 0))
        if later is not None and forecast is not None and all(map(math.isfinite, (now, later, forecast))):
            groups.setdefault((sensor, math.floor(ts / 60)), []).append((forecast - later, now - later))
    rmse = lambda xs: math.sqrt(sum(x * x for x in xs) / len(xs))
    return {k: (len(v), rmse([a for a, _ in v]), rmse([b for _, b in v]), sum(a for a, _ in v) / len(v)) for k, v in groups.items()}


def same(got, want):
    got = {(r.sensor, r.minute): tuple(r)[2:] for r in got.collect()}
    assert got.keys() == want.keys() and want
    for key in want:
        assert got[key][0] == want[key][0]
        assert all(math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6) for a, b in zip(got[key][1:], want[key][1:]))


def test_warnings_become_alarms(spark):
    # Made-up forecasts of one sensor: above the threshold from 0 to 2 s, at 9 s, and at 30 s.
    forecast = {0.0: 1.0, 1.0: 3.0, 2.0: 0.02, 3.0: 0.0, 5.0: 0.0, 6.0: None, 7.0: float("nan"), 9.0: 1.0, 14.0: -1.0, 30.0: 5.0}
    measured = {5.0: 0.0, 6.0: 0.5, 7.0: 0.7, 14.0: 0.01}
    rows = [("s", ts, measured.get(ts, 0.0), p) for ts, p in forecast.items()]
    table = spark.createDataFrame(rows, "sensor string, ts double, ethylene double, prediction double")
    got = live.alarms(table).orderBy("start_ts").collect()
    assert [tuple(r)[1:] for r in got] == [
        (0.0, 2.0, 3, 3.0, 3, 2, 6.0, True),
        (9.0, 9.0, 1, 1.0, 1, 0, None, False),
        (30.0, 30.0, 1, 5.0, 0, 0, None, None),
    ]


def test_a_better_forecaster_is_promoted_and_a_worse_one_is_not(spark, sf0001, scratch):
    base = os.path.join(scratch, "models")
    rows = {r.model: r for r in training.promote_forecaster(spark, sf0001, base).collect()}
    assert rows["candidate"].rmse < rows["incumbent"].rmse and [m for m in rows if rows[m].chosen] == ["candidate"]
    assert os.listdir(base) == ["v1"]

    # The fitted model itself as the stored one: no candidate is below it.
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    for name in ("sensor_history", "sensor_feed"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    saved = training.model_coefficients(spark, training.models.load_model(f"{base}/v1"))
    old = read_table(spark, sf0001, "model_coefficients")
    stored = saved.withColumn("model_id", F.lit(REGRESSION_V2).cast("long")).select(*[c if c in ("model_id", *saved.columns) else F.lit(None).cast(old.schema[c].dataType).alias(c) for c in old.columns])
    stored.write.parquet(f"{tables}/model_coefficients.parquet")
    again = {r.model: r for r in training.promote_forecaster(spark, tables, base).collect()}
    assert again["incumbent"].chosen and not again["candidate"].chosen
    assert os.listdir(base) == ["v1"]
