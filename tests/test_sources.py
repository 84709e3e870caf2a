"""Readers round-trip the tables they are given."""

import os

from pyspark.sql import functions as F

from sensorcast.sources.history import read_history_csv, read_lines
from sensorcast.sources.tables import read_table


def test_history_csv_round_trip(spark, sf0001, scratch):
    hist = read_table(spark, sf0001, "sensor_history")
    path = os.path.join(scratch, "history_csv")
    hist.withColumn("note", F.lit("extra")).write.option("header", True).csv(path)
    back = read_history_csv(spark, path)
    assert back.columns == hist.columns
    assert back.exceptAll(hist).count() == 0 and hist.exceptAll(back).count() == 0


def test_read_lines(spark, sf0001, scratch):
    feed = read_table(spark, sf0001, "sensor_feed").filter("value IS NOT NULL")
    path = os.path.join(scratch, "lines")
    feed.select("value").write.text(path)
    back = read_lines(spark, path)
    assert sorted(r.line for r in back.collect()) == sorted(r.value for r in feed.collect())
    assert back.filter(F.col("file").isNull()).count() == 0
