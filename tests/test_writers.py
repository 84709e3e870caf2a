"""Jobs that write tables: layout, contents, and refusing to overwrite."""

import os

import pytest
from pyspark.sql import functions as F

from sensorcast.plans import export, ingest, streams
from sensorcast.sources.tables import read_table


def test_backfill_points_partitioned_by_metric(spark, sf0001, scratch):
    path = os.path.join(scratch, "points")
    back = export.write_backfill_points(spark, sf0001, path)
    metrics = {d.split("=", 1)[1] for d in os.listdir(path) if d.startswith("metric=")}
    assert metrics <= {"ethylene", "prediction", *[f"r{i}" for i in range(1, 17)]}
    assert "ethylene" in metrics
    assert back.count() == export.backfill_points(spark, sf0001).count()


def test_observation_lines_one_folder_per_metric(spark, sf0001, odd, scratch):
    path = os.path.join(scratch, "lines")
    export.write_observation_lines(spark, sf0001, path)
    stored, wanted = export.write_observation_lines(spark, odd), export.observation_lines(spark, odd)
    assert stored.columns == wanted.columns
    assert stored.count() == wanted.count() and stored.exceptAll(wanted).count() == 0
    folder = os.path.join(path, "metric=r1")
    lines = spark.read.text(folder)
    assert lines.count() == export.observation_lines(spark, sf0001).filter("metric = 'r1'").count()
    assert lines.filter(~F.col("value").startswith("r1 ")).count() == 0


def test_jobs_keep_what_they_drop_or_pick_up(spark, odd, scratch):
    rejects = os.path.join(scratch, "line_rejects")
    points = ingest.load_metric_lines(spark, odd, rejects)
    assert points.count() + spark.read.parquet(rejects).count() == read_table(spark, odd, "metric_lines").count()
    out, ckpt = os.path.join(scratch, "examples"), os.path.join(scratch, "ckpt")
    wanted = ingest.decode_labelled_drops(spark, odd)
    for _ in range(2):  # the second run finds no new files
        collected = streams.collect_labelled_drops(spark, odd, out, ckpt)
        assert collected.columns == wanted.columns and collected.count() == wanted.count()
        assert collected.exceptAll(wanted).count() == 0


def test_sensor_and_time_are_read_from_lines_without_patterns(spark, sf0001):
    # Made-up lines: without a time or tags, with spaces and tag names inside a sensor's name.
    lines = {
        "r1 5 7.0 SENSOR=a REGION=north": ("a", 5),
        "r1 7.0 SENSOR=a": ("a", None),
        "r1 -5 1.0E9 SENSOR=a b  REGION=c REGION=d": ("a b ", -5),
        "r1 5 7.0 SENSOR=a SENSOR=b": ("a SENSOR=b", 5),
        "r1 -Infinity SENSOR= REGION=north": (None, None),
        "r1 5 Infinity REGION=north": (None, 5),
        "r1 1.0E-4": (None, None),
    }
    line = F.col("line")
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    got = rows.select(line, export.line_sensor(line), export.line_timestamp(line)).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == lines
    assert "regexp" not in export.write_observation_lines(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
