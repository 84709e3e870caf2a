"""Repaired history and missing points against plain Python on small made-up rows."""

import json
import math
import os
import random

from sensorcast.operators import repair
from sensorcast.plans import export
from sensorcast.sources.tables import SCHEMAS, read_table
from sensorcast.spec import CHANNELS, ORIGIN_MS

VALUES = ("ethylene", *CHANNELS)


def is_sound(name, v):
    if v is None or not math.isfinite(v):
        return False
    return v >= 0 if name == "ethylene" else v != -999.0 and v < 1e9


def repaired(rows):
    times = {}
    for sensor, ts, *values in rows:
        if ts is not None and math.isfinite(ts):
            times.setdefault((sensor, round(ts * 1e6)), []).append((ts, values))
    settled = {}
    for key, found in times.items():
        columns = [sorted({v[i] for _, v in found if is_sound(c, v[i])}) for i, c in enumerate(VALUES)]
        settled[key] = [sum(c) / len(c) if c else None for c in columns]
    out = {}
    for (sensor, tick), values in settled.items():
        row, n = list(values), 0
        for i, v in enumerate(values):
            known = [(t, x[i]) for (s, t), x in settled.items() if s == sensor and x[i] is not None]
            before, after = [k for k in known if k[0] < tick], [k for k in known if k[0] > tick]
            if v is None and before and after:
                (a, va), (b, vb) = max(before), min(after)
                if b - a <= 5_000_000:
                    row[i], n = va + (vb - va) * (tick - a) / (b - a), n + 1
        out[sensor, min(t for t, _ in times[sensor, tick])] = (row, n)
    return out


def made_up_history(spark, seed=1):
    r = random.Random(seed)
    faults = [None, float("nan"), float("inf"), -float("inf"), -999.0, 1e9, -0.01]
    value = lambda: r.choice(faults) if r.random() < 0.4 else round(r.uniform(0, 50), 2)
    rows = [(s, t / 2 - 3, *[value() for _ in VALUES]) for s in "ab" for t in range(60) if r.random() < 0.7]
    rows += [(s, ts + 2e-7, *[value() for _ in VALUES]) for s, ts, *_ in rows[::7]] + rows[::5]
    rows += [("a", t, *[1.0] * 17) for t in (None, float("nan"), float("inf"))]
    return rows, spark.createDataFrame(rows, SCHEMAS["sensor_history"])


def test_repair_matches_plain_python_whatever_the_blocks(spark):
    rows, table = made_up_history(spark)
    want = repaired(rows)
    for block_s in (3600.0, 6.0):
        got = {(r.sensor, r.ts): ([r[c] for c in VALUES], r.n_filled) for r in repair.repair_history(table, block_s=block_s).collect()}
        assert got.keys() == want.keys()
        for key, (values, n) in want.items():
            assert got[key][1] == n
            assert all((a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-12)) for a, b in zip(values, got[key][0]))


def test_missing_points_are_exported_and_then_found(spark, scratch):
    nan = float("nan")
    root = os.path.join(scratch, "tables")
    # Made-up readings: r1 of second 1 was received, the rest was not.
    readings = [("s", 1.0, nan, 7.0), ("s", 1.0, nan, 7.0), ("s", 2.0, 0.5, None), ("t", 1.0, 0.0, 1.0), ("s", nan, 1.0, 1.0), ("s", 1e300, 1.0, 1.0)]
    spark.createDataFrame([(*r, *[None] * 15) for r in readings], SCHEMAS["sensor_history"]).write.parquet(f"{root}/sensor_history.parquet")
    site = spark.createDataFrame([("s", "north"), ("t", None)], "sensor string, region string")
    site.write.parquet(f"{root}/sensor_sites.parquet")
    at = lambda s: ORIGIN_MS + 1000 * (s - 5)
    lines = [f"r1 {at(1)} 99.0 SENSOR=s OTHER=x", f"r1 {at(1)} 7.0 SENSOR=s", f"r1 {at(1)} 7.0 SENSOR=T", f"r9 {at(1)} 7.0 SENSOR=s", "r1 x"]
    table = lambda texts: spark.createDataFrame([(i, None, None, t) for i, t in enumerate(texts)], SCHEMAS["metric_lines"])
    table(lines).write.parquet(f"{root}/metric_lines.parquet")

    out = os.path.join(scratch, "missing")
    got = {(r.sensor, r.metric): tuple(r)[2:] for r in export.missing_points(spark, root, out).collect()}
    assert got == {
        ("s", "r1"): (1, 1, 0, None, None),
        ("s", "ethylene"): (1, 0, 1, at(2), at(2)),
        ("t", "r1"): (1, 0, 1, at(1), at(1)),
        ("t", "ethylene"): (1, 0, 1, at(1), at(1)),
    }
    sent = [json.loads(r.json) for r in spark.read.parquet(f"{out}/points").collect()]
    assert {"metric": "ethylene", "timestamp": str(at(2)), "value": "0.5", "tags": {"SENSOR": "s", "REGION": "north"}} in sent
    assert len(sent) == 3

    resent = [" ".join([p["metric"], p["timestamp"], p["value"], *(f"{k}={v}" for k, v in p["tags"].items())]) for p in sent]
    table(resent).write.mode("append").parquet(f"{root}/metric_lines.parquet")
    assert {r.n_missing for r in export.missing_points(spark, root).collect()} == {0}


def test_missing_points_count_every_recorded_point(spark, sf0001):
    report = export.missing_points(spark, sf0001).collect()
    points = export.observation_json(spark, sf0001).filter("timestamp IS NOT NULL").select("sensor", "metric", "timestamp").distinct()
    assert sum(r.n_recorded for r in report) == points.count()
    assert all(r.n_recorded == r.n_received + r.n_missing for r in report)
    assert read_table(spark, sf0001, "sensor_history").select("sensor").distinct().count() == len({r.sensor for r in report})


def test_readings_of_a_time_are_collected_once_not_per_column(spark):
    _, table = made_up_history(spark)
    plan = repair.repair_history(table)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_set(") == 1


def test_history_is_shuffled_once_by_sensor_and_block(spark):
    _, table = made_up_history(spark)
    plan = repair.repair_history(table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_gaps_across_blocks_and_readings_without_a_sensor(spark):
    nan = float("nan")
    # Made-up readings: a faulty one on either side of second 300, repeated ones, and too wide a gap.
    times = {297.5: 1.0, 299.9: nan, 300.0: nan, 302.5: 2.0, 306.0: None, 308.0: 5.0, -1.0: 3.0, 1.0: nan, 3.0: 7.0}
    rows = [(sensor, ts, *[v] * len(VALUES)) for sensor in ("a", None) for ts, v in times.items()] * 2
    got = {(r.sensor, r.ts): (r.r1, r.n_filled) for r in repair.repair_history(spark.createDataFrame(rows, SCHEMAS["sensor_history"])).collect()}
    want = {key: (values[1], n) for key, (values, n) in repaired(rows).items()}
    assert got.keys() == want.keys() and len(got) == 2 * len(times)
    assert all(n == want[k][1] and (v == want[k][0] or math.isclose(v, want[k][0], rel_tol=1e-12)) for k, (v, n) in got.items())
    assert repair.repair_history(spark.createDataFrame([], SCHEMAS["sensor_history"])).isEmpty()
