"""Labels joined where training rows lie, whole-batch statistics, and small sources."""

from pyspark.sql import functions as F

from sensorcast.operators import features, labels, stats
from sensorcast.sources.tables import as_view, read_table
from sensorcast.spec import DEFAULT_SPEC, SensorSpec
from sensorcast.streaming import runtime

NARROW = ["sensor", "ts", "ethylene", "r1", "ar1", "label", "labelC"]


def test_training_rows_are_shuffled_once(spark, sf001):
    history = read_table(spark, sf001, "sensor_history")
    with runtime.setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"), runtime.setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        table = features.training_table(history)
        plan = table._jdf.queryExecution().executedPlan().toString()
        exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
        assert len(exchanges) == 2 and "SortMergeJoin" in plan  # the readings, and their narrow labels
        apart = labels.join_horizon_label(stats.with_bucket_stats(history), source=history)
        assert table.count() == apart.count() > 0
        rounded = lambda df: df.select(*[F.round(c, 6).alias(c) if c == "ar1" else c for c in NARROW])
        assert rounded(table).exceptAll(rounded(apart)).count() == 0


def test_labels_meet_readings_at_the_border_of_a_bucket(spark):
    # 4.9999999 rounds to the first tick of the next bucket but belongs to the one before.
    times = [-5.0, -0.0000001, 0.0, 4.9999999, 5.0, 5.0000001, 9.9999999, 10.0]
    rows = [("s", t, t, *[1.0] * 16) for t in times]
    history = spark.createDataFrame(rows, f"sensor string, ts double, ethylene double, {', '.join(f'{c} double' for c in DEFAULT_SPEC.channels)}")
    got = sorted(map(tuple, features.training_table(history).select("ts", "label").collect()))
    tick = lambda t: round(t * 1e6)
    assert got == sorted((x, y) for x in times for y in times if tick(y) == tick(x) + 5_000_000)


def test_statistics_of_a_whole_batch(spark):
    spec = SensorSpec(keys=())
    columns = ", ".join(f"{c} double" for c in spec.stat_inputs)
    batch = spark.createDataFrame([tuple([float(i)] * 17) for i in (1, 2, 6)], columns)
    (row,) = stats.batch_stats(batch, spec).collect()
    assert (row.n_rows, row.ar1, row.vethylene) == (3, 3.0, 7.0)
    (empty,) = stats.batch_stats(batch.limit(0), spec).collect()
    assert (empty.n_rows, empty.ar1) == (0, None)


def test_a_view_answers_sql(spark):
    as_view(spark.range(3).toDF("n"), "three_rows")
    assert spark.sql("select sum(n) from three_rows").first()[0] == 3


class Reader:
    """Stands in for a session's stream reader and notes how it is set up."""

    def __init__(self, records):
        self.options, self.records = {}, records
        self.readStream = self

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self.records
