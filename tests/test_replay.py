"""Recorded readings as a broker log, and a log read as a stream by offset."""

import os

from pyspark.sql import functions as F

from sensorcast.operators import decode, replay
from sensorcast.plans import streams
from sensorcast.sources.tables import SCHEMAS, read_table
from sensorcast.spec import READING_COLUMNS
from sensorcast.streaming import broker_log, landing, runtime


def records(spark, rows):
    """Made-up broker records from (topic, partition, offset)."""
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint").select(
        "*", F.timestamp_seconds("offset").alias("timestamp"), F.lit(None).cast("string").alias("key"), F.col("offset").cast("string").alias("value")
    )


def test_a_limit_is_shared_and_never_passed():
    at, ends = {"0:a": 5, "0:b": 0, "1:b": 9}, {"0:a": 105, "0:b": 7, "1:b": 9}
    seen = []
    while at != ends:
        following = broker_log.advance(at, ends, 10)
        seen.append(sum(following.values()) - sum(at.values()))
        assert all(at[k] <= following[k] <= ends[k] for k in ends)
        at = following
    assert seen == [10] * 10 + [7]
    assert broker_log.advance({"0:a": 5}, {"0:a": 105}, 0) == {"0:a": 105}


def test_tasks_cover_the_range_once(monkeypatch):
    monkeypatch.setattr(broker_log, "TASK_RECORDS", 10)
    monkeypatch.setattr(broker_log, "TASK_RANGES", 3)
    start, end = {k: 2 for k in "abcdefgh"}, {**{k: 3 for k in "abcdefgh"}, "c": 30, "h": 2}
    tasks = broker_log.split_ranges(start, end)
    assert sorted((k, i) for task in tasks for k, a, b in task for i in range(a, b)) == sorted((k, i) for k in end for i in range(start[k], end[k]))
    assert all(len(task) <= 3 and sum(b - a for _, a, b in task) <= 10 for task in tasks)


def test_a_log_is_read_in_limited_batches_and_resumed(spark, scratch):
    log, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    rows = [("a", 0, i) for i in range(40)] + [("b:c", 3, i) for i in range(100, 130, 3)] + [("other", 0, 1)]
    more = [("a", 0, i) for i in range(40, 55)] + [("b:c", 4, 0)]
    sizes, seen = [], []

    def take(batch, batch_id):
        got = [(r.topic, r.partition, r.offset) for r in batch.collect()]
        sizes.append(len(got))
        seen.extend(got)

    for part in (rows, more, []):
        if part:
            records(spark, part).write.mode("append").parquet(log)
        stream = broker_log.log_stream(spark, log, ["a", "b:c"], 12)
        query = stream.writeStream.foreachBatch(take).option("checkpointLocation", ckpt).trigger(processingTime="0 seconds").start()
        runtime.drain(query)
    assert sorted(seen) == sorted(r for r in rows + more if r[0] != "other")
    assert max(sizes) <= 12


def test_gaps_between_offsets_take_no_batches(spark, scratch):
    log, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    rows = [("a", 0, k * 10**9 + i) for k in range(4) for i in range(30)] + [("b", 1, 5)]
    sizes, seen = [], []

    def take(batch, batch_id):
        got = [(r.topic, r.partition, r.offset) for r in batch.collect()]
        sizes.append(len(got))
        seen.extend(got)

    for part in (rows[:60], rows[60:]):
        records(spark, part).write.mode("append").parquet(log)
        stream = broker_log.log_stream(spark, log, None, 25)
        runtime.drain(stream.writeStream.foreachBatch(take).option("checkpointLocation", ckpt).trigger(processingTime="0 seconds").start())
    assert sorted(seen) == sorted(rows)
    assert max(sizes) <= 25 and len(sizes) <= 8


def test_replayed_history_decodes_to_the_readings(spark, sf0001, scratch):
    log = os.path.join(scratch, "log")
    out = streams.replay_history_as_feed(spark, sf0001, log, max_records_per_trigger=500).collect()
    history = read_table(spark, sf0001, "sensor_history")
    timed = history.filter(F.abs("ts") < float("inf"))
    assert len(out) == timed.count()
    topics = {}
    for r in out:
        topics.setdefault(r.topic, []).append(r)
    for rows in topics.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == list(range(len(rows)))
        order = [(r.timestamp, r.key, r.value) for r in rows]
        assert order == sorted(order)
    back = decode.decode_feed(spark.read.schema(SCHEMAS["sensor_feed"]).parquet(log)).select("sensor", *READING_COLUMNS)
    whole = timed.filter(" AND ".join(f"{c} IS NOT NULL" for c in READING_COLUMNS))
    text = lambda df: sorted(str(tuple(r)) for r in df.select("sensor", *READING_COLUMNS).collect())
    assert text(back) == text(whole)


def test_odd_times_and_regions(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("s", t, e) for t, e in [(1.0, None), (-0.5, nan), (1.0, 2.5), (1.0, None), (4000.0, -inf), (nan, 1.0), (inf, 1.0), (None, 1.0), (1e12, 1.0)]]
    history = spark.createDataFrame([(*r, *[0.0] * 16) for r in [*rows, ("t", 0.0, 0.0)]], SCHEMAS["sensor_history"])
    sites = spark.createDataFrame([("s", " North "), ("s", " North "), ("t", "")], "sensor string, region string")
    got = replay.history_records(history, sites).orderBy("topic", "offset").collect()
    assert [(r.topic, r.offset, ",".join(r.value.split(",")[:2])) for r in got] == [
        ("s-north", 0, "-0.5,NaN"),
        ("s-north", 1, "1.0,"),
        ("s-north", 2, "1.0,"),
        ("s-north", 3, "1.0,2.5"),
        ("s-north", 4, "4000.0,-Infinity"),
        ("t", 0, "0.0,0.0"),
    ]


def test_landing_from_a_log_keeps_every_record(spark, sf0001, scratch):
    path = os.path.join(sf0001, "sensor_feed.parquet")
    out = os.path.join(scratch, "out")
    runtime.drain(landing.land_feed(broker_log.log_stream(spark, path, None, 300), out, os.path.join(scratch, "ckpt"), "0 seconds"))
    feed = read_table(spark, sf0001, "sensor_feed")
    landed = landing.landed(spark, out).drop("ingest_date")
    assert landed.count() == feed.count() and landed.exceptAll(feed).isEmpty()


def test_a_task_reads_a_log_in_small_pieces(spark, scratch):
    log = os.path.join(scratch, "log")
    spark.range(50_000, numPartitions=1).selectExpr("'a' topic", "0 partition", "id offset", "timestamp_seconds(id) timestamp", "'k' key", "'v' value").write.parquet(log)
    reader = broker_log.LogReader({"path": log, "limit": "0", "runs": "{}"})
    sizes = [batch.num_rows for batch in reader.read(broker_log.InputPartition([("0:a", 10, 50_000)]))]
    assert sum(sizes) == 49_990 and max(sizes) <= 20_000
