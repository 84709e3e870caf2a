"""Results do not depend on how input is cut into files, nor on a failure midway; odd text is judged strictly."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from sensorcast.operators import catalog, decode, feed, receipts, scoring
from sensorcast.plans import scoring as scoring_jobs
from sensorcast.plans import streams, training
from sensorcast.sources.tables import read_table

LINE = ",".join(["1.5"] * 18)


def test_only_one_line_ending_is_taken_off(spark):
    # Made-up lines with endings that a broken writer leaves.
    records = spark.createDataFrame(
        [(i, LINE + end) for i, end in enumerate(["", "\r", "\n", "\r\n", " \t"])],
        "offset bigint, value string",
    ).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"), F.lit("s").alias("key"), "value")
    assert {r.offset for r in decode.decode_feed(records).collect()} == {0, 1, 4}
    lines = spark.createDataFrame([("f", LINE + end) for end in ("", "\r", "\r\r", "\n")], "file string, line string")
    assert decode.decode_labelled(lines).columns == ["file", "label", "features"]
    assert decode.decode_labelled(lines).count() == 2
    metrics = spark.createDataFrame([(i, "h", "m 1 2" + end) for i, end in enumerate(["", "\r", "\n", " ", " A=b\r"])], "line_id bigint, source string, line string")
    assert {r.line_id for r in decode.decode_metric_lines(metrics).collect()} == {0, 3, 4}


def test_long_tags_decode_quickly(spark):
    line = "m 1 2 A=" + "x" * 32_000 + " bad"
    lines = spark.createDataFrame([(1, "h", line), (2, "h", line.replace(" bad", " B=c=d"))], "line_id bigint, source string, line string")
    decode.decode_metric_lines(lines.limit(1)).collect()  # compile first
    start = time.perf_counter()
    assert [r.line_id for r in decode.decode_metric_lines(lines).collect()] == [2]
    assert time.perf_counter() - start < 5


def test_series_without_tags_and_replies_with_text_after_them(spark):
    row = spark.sql("SELECT map_from_arrays(array('B','A'), array('1','2')) t, CAST(map() AS map<string,string>) e")
    assert tuple(row.select(catalog.series_key(F.lit("m"), F.col("t")), catalog.series_key(F.lit("m"), F.col("e"))).first()) == ("m A=2 B=1", "m")
    good = '{"failed":0,"success":5}'
    replies = spark.createDataFrame([(x,) for x in (good, f" {good}\n", good + "<html>", good + good, f"{good},{good}", "[1]", "", None)], "reply string")
    ok, _ = receipts.reply_counts(F.col("reply"))
    assert [bool(r[0]) for r in replies.select(ok).collect()] == [True, True] + [False] * 6


def test_odd_times_stay_apart_in_current_readings(spark):
    values = ["NaN", "Infinity", "-Infinity", "1", "1"]
    rows = [("t", 0, i, "s", f"{v},{','.join(['1'] * 17)}") for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value string").withColumn("timestamp", F.current_timestamp())
    assert {r.offset for r in feed.current_readings(decode.decode_feed(records)).collect()} == {0, 1, 2, 4}


def test_large_models_are_refused_not_cut(spark):
    model = spark.range(10_050).select(F.lit(9).alias("model_id"), F.col("id").cast("int").alias("position"), F.lit("f").alias("feature"), F.lit(1.0).alias("weight"), F.lit(0.0).alias("intercept"))
    with pytest.raises(ValueError, match="10050"):
        scoring.load_weights(model, 9)
    assert len(scoring.load_weights(model.where("position < 10000"), 9).weights) == 10_000


def in_files(spark, root, scratch, name, n):
    """A copy of a table in ``n`` files, next to links to the other tables."""
    folder = os.path.join(scratch, f"{name}-{n}")
    os.makedirs(folder)
    for other in os.listdir(root):
        if other != f"{name}.parquet":
            os.symlink(os.path.join(root, other), os.path.join(folder, other))
    read_table(spark, root, name).repartition(n).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize(
    "job, table, key",
    [
        (streams.classify_stream, "sensor_feed", ["topic", "partition", "offset"]),
        (streams.online_learn_stream, "labelled_drops", ["batch_modified_at"]),
    ],
)
def test_streams_do_not_depend_on_files(spark, sf0001, scratch, job, table, key):
    rounded = lambda root: [
        tuple(round(v, 6) if isinstance(v, float) else [round(w, 6) for w in v] if isinstance(v, list) else v for v in r)
        for r in job(spark, root).orderBy(*key).collect()
    ]
    assert repr(rounded(in_files(spark, sf0001, scratch, table, 4))) == repr(rounded(in_files(spark, sf0001, scratch, table, 1)))


class FlakyTransport:
    """Answers 200 and notes the points, but breaks off once after some requests while its switch file exists."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, endpoint, body):
        switch, log = os.path.join(self.folder, "broken"), os.path.join(self.folder, f"{os.getpid()}.jsonl")
        if os.path.exists(switch) and os.path.exists(log) and os.path.getsize(log) > 50_000:
            raise OSError("made-up network failure")
        with open(log, "a", encoding="utf-8") as f:
            f.write(json.dumps(json.loads(body)) + "\n")
        return 200, '{"failed":0,"success":1}'


def test_a_failed_delivery_is_made_up_for_on_restart(spark, sf0001, scratch):
    sent = os.path.join(scratch, "sent")
    os.makedirs(sent)
    switch = os.path.join(sent, "broken")
    open(switch, "w").close()
    run = lambda: streams.forecast_stream(spark, sf0001, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"), FlakyTransport(sent))
    with pytest.raises(Exception):
        run()
    os.remove(switch)
    published = run()
    names = [n for n in os.listdir(sent) if n.endswith(".jsonl")]
    points = {(p["metric"], str(p["timestamp"]), p["tags"].get("SENSOR")) for n in names for line in open(os.path.join(sent, n), encoding="utf-8") for b in [json.loads(line)] for p in (b if isinstance(b, list) else [b])}
    wanted = {(r.metric, str(r.timestamp), r.tags.get("SENSOR")) for r in published.collect()}
    assert wanted <= points
    assert spark.read.parquet(os.path.join(scratch, "out", "receipts")).agg(F.sum("n_points")).first()[0] == published.count()


def test_saved_models_score_the_stream(spark, sf0001, scratch):
    path = os.path.join(scratch, "classifier")
    coefficients = training.train_classifier(spark, sf0001, path)
    assert coefficients.count() == 50
    own, stored = streams.classify_stream(spark, sf0001, model_path=path), streams.classify_stream(spark, sf0001)
    assert own.count() == stored.count()
    assert own.select("probability").exceptAll(stored.select("probability")).count() > 0


def test_features_do_not_pass_through_the_label_join(spark, sf0001):
    joined = scoring_jobs.score_readings(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    join = joined.split("Join Inner")[1].split("\n")[1]
    assert "prediction" in join and "ar16" not in join.split("AS prediction")[-1]


def test_receipts_account_for_every_point_per_slice(spark, odd, scratch):
    report = lambda root, out: sorted(map(tuple, streams.publish_receipts_report(spark, root, os.path.join(scratch, out)).collect()))
    whole = report(odd, "whole")
    refused = (F.size("tags") == 0) | F.col("timestamp").isNull() | (F.abs("value") == float("inf"))
    points = spark.read.parquet(os.path.join(scratch, "whole", "points")).groupBy("slice").agg(F.count("*"), F.sum((~F.coalesce(refused, F.lit(False))).cast("long")), F.sum(F.coalesce(refused, F.lit(False)).cast("long")))
    assert whole == sorted(map(tuple, points.collect())) and sum(r[3] for r in whole) > 0
    assert report(in_files(spark, odd, scratch, "sensor_feed", 3), "parts") == whole
