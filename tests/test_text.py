"""Number parsing and the shortest-text printing of doubles."""

import decimal
import math
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorcast.functions.text import value_text
from sensorcast.sources.tables import read_table


def java_layout(v: float) -> str:
    """Shortest round-tripping decimal laid out as Java prints doubles, from Python's repr."""
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "-0.0" if math.copysign(1.0, v) < 0 else "0.0"
    sign, digits, exp = decimal.Decimal(repr(v)).as_tuple()
    e = len(digits) + exp - 1
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    pre = "-" if sign else ""
    a = abs(v)
    if 1e-3 <= a < 1e7:
        if e >= 0:
            whole = (ds + "0" * (e + 1))[: e + 1] if len(ds) <= e + 1 else ds[: e + 1]
            frac = ds[e + 1 :] or "0"
            return f"{pre}{whole}.{frac}"
        return f"{pre}0.{'0' * (-e - 1)}{ds}"
    return f"{pre}{ds[0]}.{ds[1:] or '0'}E{e}"


def spark_texts(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    return [r[0] for r in df.select(value_text(F.col("v"))).collect()]


def test_known_values(spark):
    values = [0.0, -0.0, 1e9, -999.0, 1e-4, 0.001, 9999999.0, 1e7, 123.45, 2.5, 300.0, 1e23, 2.82879384806159e17,
              float("nan"), float("inf"), -float("inf"), 5e-324, 0.1 + 0.2, -1.25e-5,
              8.860686457773844e17, -(2.0**62), 2.0**-1017, -(2.0**-964)]
    assert spark_texts(spark, values) == [java_layout(v) for v in values]
    assert spark_texts(spark, [1e9, 1e-4, 2.5]) == ["1.0E9", "1.0E-4", "2.5"]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50, max_size=200))
def test_random_doubles(spark, values):
    assert spark_texts(spark, values) == [java_layout(v) for v in values]


def test_random_bit_patterns(spark):
    import random

    rng = random.Random(7)
    values = []
    while len(values) < 5000:
        v = struct.unpack("<d", struct.pack("<Q", rng.getrandbits(64)))[0]
        if not math.isnan(v):
            values.append(v)
    assert spark_texts(spark, values) == [java_layout(v) for v in values]


def test_history_values(spark, sf001):
    hist = read_table(spark, sf001, "sensor_history")
    cols = ["ethylene"] + [f"r{i}" for i in range(1, 17)]
    vals = hist.select(F.explode(F.array(*cols)).alias("v")).filter(F.col("v").isNotNull())
    rows = vals.select("v", value_text(F.col("v")).alias("t")).collect()
    bad = [(r.v, r.t) for r in rows if r.t != java_layout(r.v)]
    assert not bad, bad[:5]
