"""Whole-table jobs checked by round trips and against exact minimisers."""

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorcast.functions.text import value_text
from sensorcast.operators import decode, feed, features, moments
from sensorcast.plans import export, ingest, training
from sensorcast.sources.tables import read_table
from sensorcast.spec import DEFAULT_SPEC


def test_request_bodies_hold_each_decoded_point_once(spark, sf001):
    bodies = export.request_payloads(spark, sf001).collect()
    sent = Counter()
    for row in bodies:
        objs = json.loads(row.body)
        objs = objs if isinstance(objs, list) else [objs]
        assert len(objs) == row.n_points <= 50
        for o in objs:
            sent[(o["metric"], o["timestamp"], o["value"], tuple(sorted(o["tags"].items())))] += 1
    pts = ingest.decode_metric_lines(spark, sf001).select(
        "metric", F.col("timestamp").cast("string").alias("ts"), value_text(F.col("value")).alias("v"), "tags"
    )
    want = Counter((r.metric, r.ts, r.v, tuple(sorted(r.tags.items()))) for r in pts.collect())
    assert sent == want
    chunks = Counter(r.shard for r in bodies)
    assert all(sorted(r.chunk for r in bodies if r.shard == s) == list(range(n)) for s, n in chunks.items())


def exact_rmse(rows):
    cols = list(DEFAULT_SPEC.features) + ["label"]
    n, mean, m2 = moments.merge_partials(moments.partial_moments(rows, [], cols).toPandas(), len(cols))
    coef, b = moments.elastic_net_from_moments(n, mean, m2)
    return coef, b


def test_backtest_against_exact_fit(spark, sf001):
    got = {r.sensor: r for r in training.backtest_forecaster(spark, sf001).collect()}
    usable = features.usable_rows(features.training_table(read_table(spark, sf001, "sensor_history"))).cache()
    ts = sorted(r.ts for r in usable.select("ts").collect())
    cut = ts[int(np.ceil(0.8 * len(ts))) - 1]
    train, test = usable.filter(F.col("ts") <= cut), usable.filter(F.col("ts") > cut)
    coef, b = exact_rmse(train)
    pred = F.lit(b) + sum((F.lit(float(w)) * F.col(c) for w, c in zip(coef, DEFAULT_SPEC.features)), F.lit(0.0))
    exact = {
        r.sensor: r
        for r in test.groupBy("sensor").agg(
            F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg((pred - F.col("label")) ** 2)).alias("rmse"),
            F.sqrt(F.avg((F.col("ethylene") - F.col("label")) ** 2)).alias("pers"),
        ).collect()
    }
    assert set(got) == set(exact)
    for s, r in got.items():
        assert r.n_test == exact[s].n
        assert r.persistence_rmse == pytest.approx(exact[s].pers, rel=1e-9)
        assert r.rmse <= 1.05 * exact[s].rmse + 1e-9


def test_retrain_from_feed_meets_acceptance(spark, sf001):
    coefs = training.retrain_from_feed(spark, sf001).orderBy("position").collect()
    assert [r.feature for r in coefs] == list(DEFAULT_SPEC.features)
    readings = feed.current_readings(decode.decode_feed(read_table(spark, sf001, "sensor_feed")))
    usable = features.usable_rows(features.training_table(readings.select("sensor", *DEFAULT_SPEC.reading_columns)))
    w = [r.weight for r in coefs]
    b = coefs[0].intercept
    pred = F.lit(b) + sum((F.lit(float(x)) * F.col(c) for x, c in zip(w, DEFAULT_SPEC.features)), F.lit(0.0))
    got = usable.select(F.sqrt(F.avg((pred - F.col("label")) ** 2))).first()[0]
    coef, b2 = exact_rmse(usable)
    pred2 = F.lit(b2) + sum((F.lit(float(x)) * F.col(c) for x, c in zip(coef, DEFAULT_SPEC.features)), F.lit(0.0))
    best = usable.select(F.sqrt(F.avg((pred2 - F.col("label")) ** 2))).first()[0]
    persistence = usable.select(F.sqrt(F.avg((F.col("ethylene") - F.col("label")) ** 2))).first()[0]
    assert got <= 1.02 * best and got < persistence


def test_an_infinite_label_does_not_spoil_the_fit(spark, sf0001):
    table = features.training_table(read_table(spark, sf0001, "sensor_history")).cache()
    # A made-up copy of some rows, whose labels are infinite.
    odd = table.limit(5).withColumn("label", F.lit(float("inf")))
    fitted = [training.fit_forecaster(t).stages[-1].coefficients.toArray() for t in (table, table.unionByName(odd))]
    assert np.allclose(*fitted)
