"""The drift report against plain Python medians on small made-up readings."""

import math
import random
from statistics import median

from pyspark.sql import functions as F

from sensorcast.operators import drift
from sensorcast.sources.tables import SCHEMAS
from sensorcast.spec import CHANNELS


def made_up_readings(spark, seed, sensors, n):
    """Each channel has values of another kind: wide, narrow, around zero, few, one, equal, with faults, none."""
    r = random.Random(seed)
    kinds = [
        lambda: round(r.uniform(1000, 20000), 2),
        lambda: round(r.gauss(13000, 5), 2),
        lambda: r.gauss(0, 1) * 10 ** r.randint(-9, 9),
        lambda: r.choice([-2.0, -0.0, 0.0, 2.0, 1e9]),
        lambda: r.choice([None] * 20 + [r.random()]),
        lambda: 7.5,
        lambda: r.choice([None, math.nan, math.inf, -math.inf, -999.0, 1e9, 5.0, r.uniform(-5, 5)]),
        lambda: None,
    ]
    rows = [(r.choice(sensors), 1.0, 1.0, *[kinds[i % len(kinds)]() for i in range(len(CHANNELS))]) for _ in range(n)]
    rows += rows[::9]  # readings may be repeated
    return rows, spark.createDataFrame(rows, SCHEMAS["sensor_history"])


def by_channel(rows):
    found = {}
    for sensor, _, _, *values in rows:
        for channel, v in zip(CHANNELS, values):
            if sensor is not None and v is not None and math.isfinite(v):
                found.setdefault((sensor, channel), []).append(v)
    return found


def test_medians_and_spread_are_exact(spark):
    old_rows, old = made_up_readings(spark, 1, ["a", "b", "b", "b", None, "old"], 900)
    new_rows, new = made_up_readings(spark, 2, ["a", "b", None, "new"], 300)
    few_rows, few = made_up_readings(spark, 3, ["c", "d"], 5)
    old_rows, new_rows, old, new = old_rows + few_rows, new_rows + few_rows[:4], old.union(few), new.union(spark.createDataFrame(few_rows[:4], old.schema))
    want, now = by_channel(old_rows), by_channel(new_rows)
    got = {(r.sensor, r.channel): tuple(r)[2:] for r in drift.drift_report(old, new, drift.drift_limits(old, new)).collect()}
    assert got.keys() == want.keys() & now.keys()
    for key, (n_history, n_live, before, after, spread, shift) in got.items():
        middle = median(want[key])
        distance = median(abs(v - middle) for v in want[key])
        assert (n_history, n_live) == (len(want[key]), len(now[key]))
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in ((before, middle), (after, median(now[key])), (spread, distance)))
        assert shift is None if distance == 0 else math.isclose(shift, (after - before) / spread, rel_tol=1e-12)


def test_only_values_that_may_be_medians_are_told_apart(spark):
    values = lambda n: spark.range(n).select(F.lit("a").alias("sensor"), *[(F.col("id") * 0.5 + 5000).alias(c) for c in CHANNELS])
    history, live = values(20000), values(5000)
    limits = drift.drift_limits(history, live).localCheckpoint()
    report = drift.drift_report(history, live, limits)
    assert report.filter("n_history = 20000 AND n_live = 5000 AND history_median = 9999.75 AND spread = 2500").count() == len(CHANNELS)
    assert drift.history_counts(history, limits).count() < 20000 * len(CHANNELS) / 10
