"""Decoding broker records, landing-folder lines and metric lines: small cases."""

import pytest
from pyspark.sql import Row

from sensorcast.operators import decode

FEED_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"


def feed(spark, values):
    import datetime as dt

    t = dt.datetime(2026, 3, 2, 6, 0, 0)
    return spark.createDataFrame(
        [("t", 0, i, t, " Enose-1 " if i % 2 else None, v) for i, v in enumerate(values)], FEED_SCHEMA
    )


def test_two_column_lines(spark):
    # Made-up broker values, malformed on purpose.
    cols = ("ts", "ethylene")
    df = feed(spark, ["1,2", "1,2,extra", "1e3, 1.5", "1", "1,", "1,x", "ts,x", None, "NaN,-Infinity", "inf,1", " 1\t,2\r"])
    got = [(r.ts, r.ethylene) for r in decode.decode_feed(df, columns=cols).orderBy("offset").collect()]
    assert got[:3] == [(1.0, 2.0), (1.0, 2.0), (1000.0, 1.5)]
    assert str(got[3][0]) == "nan" and got[3][1] == float("-inf")
    assert got[4] == (1.0, 2.0)
    assert len(got) == 5
    rejects = {r.offset: (r.reason, r.bad_field) for r in decode.feed_rejects(df, columns=cols).collect()}
    assert rejects == {
        3: ("too_few_fields", None),
        4: ("not_a_number", 2),
        5: ("not_a_number", 2),
        6: ("not_a_number", 1),
        7: ("null_value", None),
        9: ("not_a_number", 1),
    }


def test_sensor_key_normalised(spark):
    df = feed(spark, [",".join(["1"] * 18)] * 2)
    sensors = sorted((r.sensor or "") for r in decode.decode_feed(df).collect())
    assert sensors == ["", "enose-1"]


def test_strict_mode_names_the_record(spark):
    df = feed(spark, [",".join(["1"] * 18), "bad"])
    with pytest.raises(Exception, match="offset=1"):
        decode.decode_feed(df, on_error="fail").collect()
    ok = decode.decode_feed(feed(spark, [",".join(["2"] * 19)]), on_error="fail").collect()
    assert len(ok) == 1 and ok[0].r16 == 2.0


def test_rejects_and_decoded_partition_the_feed(spark, sf001):
    from sensorcast.sources.tables import read_table

    records = read_table(spark, sf001, "sensor_feed")
    good, bad = decode.split_feed(records)
    assert good.count() + bad.count() == records.count()
    keys = good.select("topic", "partition", "offset").union(bad.select("topic", "partition", "offset"))
    assert keys.distinct().count() == records.select("topic", "partition", "offset").distinct().count()


def test_labelled_lines(spark):
    # Made-up landing-folder lines: a header, a good line, an empty and a short one.
    rows = [
        Row(file="f", line_no=1, modified_at=None, line="ignored,label," + ",".join(f"f{i}" for i in range(16))),
        Row(file="f", line_no=2, modified_at=None, line="x,1.5," + ",".join(str(i) for i in range(16)) + "\r"),
        Row(file="f", line_no=3, modified_at=None, line=""),
        Row(file="f", line_no=4, modified_at=None, line="x,1.5," + ",".join(str(i) for i in range(15))),
    ]
    df = spark.createDataFrame(rows, "file string, line_no int, modified_at timestamp, line string")
    got = decode.decode_labelled(df).collect()
    assert len(got) == 1 and got[0].line_no == 2 and got[0].label == 1.5
    assert got[0].features == [float(i) for i in range(16)]


# Made-up metric lines, several malformed on purpose.
METRIC_LINES = [
    (1, "m 1 2 A=1 B=x=y A=2"),
    (2, "  ethylene 1700000005250 2.5 SENSOR=sensor1 REGION=region1 "),
    (3, ""),
    (4, "m 1"),
    (5, "put m 1 2"),
    (6, "m 1 NaN"),
    (7, "m 1 1,5"),
    (8, "m 1 2 A"),
    (9, "m  1 2"),
    (10, "m 1 2 =x"),
    (11, "m 1 2 K="),
    (12, "m\t1 2 3"),
    (13, "m 99999999999999999999 2"),
]


def metric_frame(spark):
    return spark.createDataFrame(
        [(i, "src", None, line) for i, line in METRIC_LINES], "line_id bigint, source string, received_at timestamp, line string"
    )


def test_metric_lines(spark):
    got = {r.line_id: r for r in decode.decode_metric_lines(metric_frame(spark)).collect()}
    assert set(got) == {1, 2, 6, 12}
    assert got[12].metric == "m\t1"
    assert got[1].tags == {"A": "2", "B": "x"}
    assert (got[2].metric, got[2].timestamp, got[2].value) == ("ethylene", 1700000005250, 2.5)
    assert got[2].tags == {"REGION": "region1", "SENSOR": "sensor1"}


def test_metric_rejects(spark):
    got = {r.line_id: r.reason for r in decode.metric_line_rejects(metric_frame(spark)).collect()}
    assert got == {
        3: "empty",
        4: "too_few_tokens",
        5: "bad_timestamp",
        7: "bad_value",
        8: "bad_tag",
        9: "bad_timestamp",
        10: "bad_tag",
        11: "bad_tag",
        13: "bad_timestamp",
    }
