"""Metric points: stamping, tags, lines, JSON and request bodies."""

import json
from dataclasses import replace

from pyspark.sql import functions as F

from sensorcast.operators import payloads, points
from sensorcast.spec import CHANNELS, DEFAULT_SPEC


def scored_row(spark):
    cols = ["sensor", "ts", "ethylene", *CHANNELS, "prediction"]
    values = ["sensor1", 10.25, 2.5, 300.0] + [None] * 15 + [3.5]
    schema = ", ".join(f"{c} {'string' if c == 'sensor' else 'double'}" for c in cols)
    return spark.createDataFrame([tuple(values)], schema)


def test_lines_and_json_of_one_forecast_row(spark):
    spec = replace(DEFAULT_SPEC, origin_ms=1700000000000)
    pts = points.forecast_points(scored_row(spark), spec).withColumn("region", F.lit("region1"))
    lines = {r.metric: r.line for r in points.points_to_lines(pts).collect()}
    assert lines == {
        "ethylene": "ethylene 1700000005250 2.5 SENSOR=sensor1 REGION=region1",
        "r1": "r1 1700000005250 300.0 SENSOR=sensor1 REGION=region1",
        "prediction": "prediction 1700000010250 3.5 SENSOR=sensor1 REGION=region1",
    }
    js = {r.metric: r.json for r in points.points_to_json(pts).collect()}
    assert js["prediction"] == (
        '{"metric":"prediction","timestamp":"1700000010250","value":"3.5",'
        '"tags":{"SENSOR":"sensor1","REGION":"region1"}}'
    )


def test_unknown_region_drops_the_tag(spark):
    pts = points.forecast_points(scored_row(spark)).withColumn("region", F.lit(None).cast("string"))
    line = points.points_to_lines(pts).filter("metric = 'r1'").first().line
    assert line.endswith("SENSOR=sensor1")
    tags = points.tag_points(pts).filter("metric = 'r1'").first().tags
    assert tags == {"SENSOR": "sensor1"}


def test_every_history_row_gives_up_to_17_observations(spark, sf001):
    from sensorcast.sources.tables import read_table

    hist = read_table(spark, sf001, "sensor_history").filter("ts IS NOT NULL")
    obs = points.observation_points(hist)
    cells = sum(
        hist.select(F.sum((F.col(c).isNotNull() & ~F.isnan(c)).cast("int"))).first()[0]
        for c in ["ethylene", *CHANNELS]
    )
    assert obs.count() == cells


def point_frame(spark, n, sensor="s1", ts0=1_700_000_000_000):
    rows = [(i, "r1", ts0 + i, float(i), {"SENSOR": sensor}) for i in range(n)]
    return spark.createDataFrame(rows, "line_id bigint, metric string, timestamp bigint, value double, tags map<string,string>")


def test_bodies_hold_every_point_once(spark):
    pts = point_frame(spark, 101)
    routed = payloads.route_payloads(payloads.request_payloads(pts), ["a", "b"]).orderBy("chunk").collect()
    assert [(r.chunk, r.n_points, r.endpoint) for r in routed] == [(0, 50, "a"), (1, 50, "b"), (2, 1, "a")]
    bodies = [json.loads(r.body) for r in routed]
    assert isinstance(bodies[2], dict) and isinstance(bodies[0], list)
    values = [float(p["value"]) for b in bodies for p in (b if isinstance(b, list) else [b])]
    assert sorted(values) == [float(i) for i in range(101)]
    assert all(p["tags"] == {"SENSOR": "s1"} for p in bodies[0])


def test_shards_split_by_sensor_and_minute(spark):
    a = point_frame(spark, 3, "s1", 0)
    b = point_frame(spark, 2, "s1", 60_000)
    c = spark.createDataFrame([(9, "r2", -1, 1.0, {})], "line_id bigint, metric string, timestamp bigint, value double, tags map<string,string>")
    out = {r.shard: r.n_points for r in payloads.request_payloads(a.union(b).union(c)).collect()}
    assert out == {"s1/0": 3, "s1/1": 2, "/-1": 1}


def test_sensor_tags(spark):
    # Made-up site register rows, including junk tags.
    sites = spark.createDataFrame(
        [("s1", " North ", ["FLOOR=1", "VENDOR=a", "FLOOR=2", "junk", "SENSOR=x", "K=v=w"]), ("s2", None, []), ("s3", "  ", None)],
        "sensor string, region string, extra_tags array<string>",
    )
    got = {r.sensor: (r.tags, r.n_tags) for r in points.sensor_tags(sites).collect()}
    assert got["s1"] == ({"FLOOR": "2", "VENDOR": "a", "SENSOR": "s1", "REGION": "north", "K": "v=w"}, 5)
    assert got["s2"] == ({"SENSOR": "s2"}, 1)
    assert got["s3"] == ({"SENSOR": "s3"}, 1)


def test_lines_read_back_as_the_same_points(spark, sf0001):
    from sensorcast.operators import decode
    from sensorcast.plans import export

    lines = export.observation_lines(spark, sf0001)
    framed = lines.select(F.monotonically_increasing_id().alias("line_id"), F.lit("x").alias("source"), F.lit(None).cast("timestamp").alias("received_at"), "line")
    back = decode.decode_metric_lines(framed)
    assert back.count() == lines.count()
    assert decode.metric_line_rejects(framed).count() == 0
    pts = export._observations(spark, sf0001)
    orig = pts.select("metric", "timestamp", "value", F.col("sensor").alias("s"))
    got = back.select("metric", "timestamp", "value", F.col("tags").getItem("SENSOR").alias("s"))
    assert orig.exceptAll(got).count() == 0 and got.exceptAll(orig).count() == 0


def test_batch_statistics_without_keys(spark):
    from dataclasses import replace

    from sensorcast.operators import stats

    spec = replace(DEFAULT_SPEC, keys=())
    cols = ["ts", "ethylene", *CHANNELS]
    rows = [tuple([float(t), float(x)] + [1.0] * 16) for t, x in [(0, 1), (1, 2), (2, 3)]]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    out = stats.with_batch_stats(df, spec).collect()
    assert [(r.aethylene, r.vethylene) for r in out] == [(2.0, 1.0)] * 3
    assert stats.with_batch_stats(df.limit(0), spec).count() == 0
